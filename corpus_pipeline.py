"""From crawled documents to training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept, and the folder
of corpus tables. All but the last return documents with the same columns. Between stages
the documents are written to the cluster's shared folder, so a lost executor costs at most
the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlens.llm import decontamination, language_id, packing, pii, simhash
from fleetlens.llm.queries import table, tokenizer_file
from fleetlens.session import new_run_dir

#: Documents whose language is less sure than this are rejected.
LEAST_SURE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents without a letter or a sure language; the others get the identified one as ``lang``."""
    model = language_id.learn(docs)
    # the document stays in one column, so that its own columns may have any name
    found = language_id.identify(docs, model, [F.struct(*docs.columns).alias("document")])
    sure = found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_SURE))
    return sure.select(F.col("document").withField("lang", F.col("lang_pred")).alias("document")).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates only the document with the smallest id stays; rows without an id stay."""
    groups = simhash.near_duplicates(docs, words=4, distance=4)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    found = decontamination.find_contaminated(docs, table(spark, folder, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti")


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The kind of data stands in place of each piece of personal data; ``n_chars`` follows the text."""
    found = docs.select(F.struct(*docs.columns).alias("document"), pii.all_spans(F.coalesce("text", F.lit(""))).alias("spans"))
    clean = found.select(F.col("document").withField("text", pii.redacted(F.col("document.text"), F.col("spans"))).alias("document"))
    return clean.select("document.*").withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of at most 4096 tokens, a row for each piece of a document in them."""
    return packing.pack_texts(docs, tokenizer_file("word_bpe_49k.json"), 4096, end_id=2)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs, out = table(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
