"""Named jobs over a folder of corpus tables; each is a function of session and folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlens.llm import copied_passages, decontamination, language_id, packing, pii, repeated_text, simhash, token_files, top_k, url_rules, warc
from fleetlens.llm.components import cut
from fleetlens.session import new_run_dir

#: Host, start of path, verdict.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose fingerprints over four-word shingles differ in at most four bits."""
    return simhash.near_duplicates(table(spark, folder, "documents"), words=4, distance=4)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each crawled url by the rules above."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(table(spark, folder, "pages"), rules)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language; a fourth of the documents, by id, is held out of learning."""
    documents = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.learn(documents.where(F.coalesce(~held_out, F.lit(True))))
    return language_id.identify(documents, model, [F.col("doc_id"), held_out.alias("held_out")])


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold benchmark items, each with the items, the share of their words found, and tiles."""
    found = decontamination.find_contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("item", "coverage", "tiles"))).alias("items"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, equal payloads once, and report what the archives hold."""
    archives = new_run_dir(spark, "archives")
    warc.write_archives(table(spark, folder, "pages"), archives)
    return warc.read_archives(spark, archives, with_html=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data in each document; a checksum of the basic kinds' spans guards against changes."""
    basic = ("email", "ip", "card", "phone")
    found = pii.find_personal_data(table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in basic),
        F.sha2(pii.joined(F.filter("spans", lambda s: s["kind"].isin(*basic))).cast("binary"), 256).alias("base_sha256"),
        pii.joined(F.col("spans")).alias("spans"),
    )


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids in order of document, and report what the files hold."""
    files = new_run_dir(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), files, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    read = token_files.read_token_files(spark, files).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    texts = cut(read)  # a few numbers for each text, so that files are read once
    return texts.join(token_files.file_starts(texts), "file").select(
        "doc_id", (F.col("file_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches, by inner product in steps of 1/64, of each twentieth vector."""
    embeddings = table(spark, folder, "embeddings")
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    too_large = F.raise_error(F.lit("a component in steps of 1/64 does not fit a long")).cast("long")
    steps = lambda x: F.when(F.abs(x) < float(1 << 57), F.floor(x.cast("double") * 64)).otherwise(too_large)
    vectors = embeddings.where(usable).select("vec_id", F.transform("embedding", steps).alias("vector"))
    return top_k.top_k(vectors, vectors.where("vec_id % 20 = 0"), 20, "vec_id", "vector")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens; a checksum stands for each piece's ids."""
    pieces = packing.pack_texts(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), 4096, end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from all documents what strings of 400 bytes that occur twice cover, and report what is left."""
    return repeated_text.remove_repeats(table(spark, folder, "documents"), 400).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", F.make_valid_utf8(F.col("kept").cast("string")).alias("text")
    )


def uncopied_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document what windows of 50 words cover that an earlier document holds, and report what is left."""
    return copied_passages.remove_copies(table(spark, folder, "documents"), 50).select(
        "doc_id", "n_words", "n_removed", "kept_sha256", "text"
    )
