"""Operators on texts against brute force, round trips and held-out texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import (decontamination, language_id, packing, pii, repeated_text, simhash, token_files, tokens, word_hashes)
from fleetlens.session import new_run_dir
from tests.llm.helpers import ODD, SCHEMA, documents, words


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# ------------------------------------------------------------- near-duplicates

def plain_fingerprint(text):
    from xxhash import xxh64_intdigest

    own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(own[i:i + 4]) for i in range(len(own) - 3)] or [" ".join(own)]
    if not own:
        return 0
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, distance):
    group = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints[:i]):
                low = min(group[i], group[j])
                if (a ^ b).bit_count() <= distance and (group[i], group[j]) != (low, low):
                    group[i] = group[j] = low
                    changed = True
    return group


def test_near_duplicates(spark):
    base = words(300, 1)
    texts = [*ODD, base, base, base.upper(), base.replace(" a", " b", 1), base + " end", words(300, 2)]
    prints = [plain_fingerprint(t) for t in texts]
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert [got[i + 1].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i + 1].component_id - 1 for i in range(len(texts))] == plain_components(prints, 4)


@pytest.mark.parametrize("dense", [3, 1000])
def test_links_connect_what_is_near(spark, dense):
    # Chains and balls of fingerprints; with few allowed in a group, they meet at values in between.
    rng = np.random.default_rng(7)
    prints = {0, (1 << 64) - 1}
    for centre in rng.integers(0, 1 << 63, 4).tolist():
        for _ in range(12):
            prints.add(centre)
            for bit in rng.integers(0, 64, 3).tolist():
                centre ^= 1 << bit
    prints = sorted(prints)
    signed = [p - (p >> 63 << 64) for p in prints]
    frame = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    links = [(signed.index(r.a), signed.index(r.b)) for r in simhash.links(frame, 4, dense).collect()]
    group = list(range(len(prints)))
    for _ in prints:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert group == plain_components(prints, 4)


# -------------------------------------------------------------------- languages

def test_languages_of_held_out_texts(spark):
    # Invented words over two alphabets' letters, so the languages are told apart by n-grams alone.
    make = lambda lang, seed: words(60, seed) if lang == "en" else words(60, seed).translate(str.maketrans("abcdef", "éèñöüß"))
    rows = [(i, make(lang, i), lang, "x", 1, "y", 0.5) for i in range(80) for lang in ("en", "xx")]
    model = language_id.learn(spark.createDataFrame(rows, SCHEMA))
    test = documents(spark, [make("en", 1000), make("xx", 1001), *ODD, "123 !?", make("xx", 5) * 5000])
    got = [r for r in language_id.identify(test, model, [F.col("doc_id"), F.col("score").alias("own")]).orderBy("doc_id").collect()]
    assert [r.lang_pred for r in got[:2]] == ["en", "xx"] and got[-1].lang_pred == "xx"
    assert [r.lang_pred for r in got[2:6]] == ["und"] * 4 and got[-2].lang_pred == "und"
    assert all(0 <= r.score <= 1 and r.own == 0.5 for r in got)


def test_every_language_is_learned(spark, monkeypatch):
    monkeypatch.setattr(language_id, "SCORES", 1000)
    # invented languages, each with a letter of its own; the last ones are the rarest
    text = lambda i: f"word {chr(0x4E00 + i) * 9} other"
    rows = [(i, text(i), f"l{i:03}", "x", 1, "y", 0.5) for i in range(230) for _ in range(1 + (i < 200))]
    model = language_id.learn(spark.createDataFrame(rows, SCHEMA))
    got = language_id.identify(documents(spark, [text(i) for i in range(230)]), model, [F.col("doc_id")]).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == [f"l{i:03}" for i in range(230)]


def test_no_text_to_learn_from(spark):
    model = language_id.learn(documents(spark, [None, None]))
    assert {r.lang_pred for r in language_id.identify(documents(spark, ["text", None]), model, []).collect()} == {"und"}


# --------------------------------------------------------------- decontamination

def test_contaminated_documents(spark):
    item = words(60, 3).split()
    benchmark = spark.createDataFrame([(7, " ".join(item)), (7, None), (8, "three short words"), (10, " - "), (9, words(40, 4))], "item_id long, text string")
    reordered = " ".join([*item[30:], words(20, 5), *item[:30]])
    changed = " ".join("changed" if i % 20 == 10 else w for i, w in enumerate(item))
    marks = ", ".join(item).upper()
    clean = [words(400, 6), " ".join(item[:20]) + words(50, 7), *ODD]
    texts = [f"{words(50, 8)} {t} {words(50, 9)}" for t in (" ".join(item), reordered, changed, marks, "Three short words!")] + clean
    found = decontamination.find_contaminated(documents(spark, texts), benchmark).collect()
    assert {r.doc_id: (r.item, r.tiles) for r in found} == {1: ("7", 1), 2: ("7", 2), 3: ("7", 4), 4: ("7", 1), 5: ("8", 1)}
    assert decontamination.find_contaminated(documents(spark, texts), benchmark.limit(0)).isEmpty()


def plain_tiles(text: list[str], item: list[str], words: int) -> tuple[int, int]:
    """Tiles and words covered when every pair of places is compared for each tile."""
    in_text, in_item, tiles = [False] * len(text), [False] * len(item), 0
    while True:
        best = (words - 1, 0, 0)
        for a in range(len(text)):
            for b in range(len(item)):
                n = 0
                while a + n < len(text) and b + n < len(item) and text[a + n] == item[b + n] and not in_text[a + n] and not in_item[b + n]:
                    n += 1
                if n > best[0]:
                    best = (n, a, b)
        n, a, b = best
        if n < words:
            return tiles, sum(in_item)
        in_text[a : a + n] = in_item[b : b + n] = [True] * n
        tiles += 1


def test_tiles_agree_with_a_plain_search(monkeypatch):
    rng = random.Random(11)
    for pairs in (7, 1 << 21):
        monkeypatch.setattr(decontamination, "PAIRS", pairs)
        for _ in range(150):
            letters = rng.choice(["ab", "abcd", "abcdefghijkl"])
            item, text = (rng.choices(letters, k=rng.randint(3, n)) for n in (25, 60))
            text[5:5] = item[rng.randint(0, 10) :] + item[:12]
            [index] = decontamination.index_items(["x"], [" ".join(item)], 3).values()
            found = [decontamination.tile(m[:, 2:], 3, len(item)) for m in decontamination.shared_runs([" ".join(text)], index, 3)]
            assert [f[1] for f in found or [(0, 0)]] == [plain_tiles(text, item, 3)[1]]


def test_a_very_long_text_of_one_word(spark):
    item = "same " * 60
    found = decontamination.find_contaminated(documents(spark, ["same " * 1_800_000]), spark.createDataFrame([("x", item)], "item_id string, text string"))
    assert [(r.item, r.coverage, r.tiles) for r in found.collect()] == [("x", 1.0, 1)]


def test_items_without_blanks_or_with_other_marks_are_found(spark):
    chinese = "水在标准大气压下的沸点是多少摄氏度？"
    thai = "เมืองหลวงของประเทศไทยคือที่ใด"
    plain = """He said: "it's a well-known fact" - isn't it, that all of Zoë's co-workers left"""
    typeset = "He said:\u00a0“it’s a well‑known fact”—isn’t it…that all of Zoë’s co‐wor\u00adkers left"
    benchmark = spark.createDataFrame([("zh", chinese), ("th", thai), ("en", plain)], "item_id string, text string")
    texts = [f"问题如下，{chinese}答案是一百。", f"คำถาม{thai}ครับ", f"«{typeset}»", "北京是中国的首都，也是一座有三千多年历史的城市。"]
    found = decontamination.find_contaminated(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item, r.coverage, r.tiles) for r in found} == {(1, "zh", 1.0, 1), (2, "th", 1.0, 1), (3, "en", 1.0, 1)}


def test_long_texts_are_cut_between_words():
    for text in ("水的沸点" * 300_000, "naïve words, " * 100_000):
        whole = np.concatenate([h for part in (text[:520_000], text[520_000:]) for h, _ in word_hashes.hash_words([part])])
        (hashes, counts), = word_hashes.hash_words([text])
        assert counts.tolist() == [len(hashes)] and (hashes == whole).all()


# ------------------------------------------------------------------ personal data

#: Made up for the test; none belongs to anyone.
PRIVATE = [
    "write a.b@c-d.example.com_x@y.example or a@b, x@y@z.example.org",
    "hosts 10.0.0.1 1.2.3.4.5.6.7.8 256.1.1.1 0001.02.3.255 1.2.3",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112, 41111111111111111111111111",
    "call +1 (555) 010-9999 or +12 34 or +1234567890123456",
    "pay to GB82 WEST 1234 5698 7654 32 not GB82 WEST 1234 5698 7654 33",
    "ssn 078-05-1120, part 078-05-1121 of a list that goes on and on, far from any such word, with 123-45-6789",
    "é日本 😀 mail é@b.example x@b.example +49 30 1234567",
    "1 2 " * 3000,
]


def plain_spans(text):
    digits = lambda s: re.sub("[^0-9]", "", s)

    def luhn(d):
        return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(d[::-1])) % 10 == 0

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    }
    return [(k, m.start(), m.end()) for k, (p, ok) in kinds.items() for m in re.finditer(p, text or "") if ok(m[0])]


def test_personal_data(spark):
    texts = [*PRIVATE, *ODD]
    found = {r.doc_id: r for r in pii.find_personal_data(documents(spark, texts)).collect()}
    spans = [[(s.kind, s.start, s.end) for s in found[i + 1].spans] for i in range(len(texts))]
    basic = ("email", "ip", "card", "phone")
    assert [[s for s in own if s[0] in basic] for own in spans] == [plain_spans(t) for t in texts]
    assert [s[0] for s in spans[4] if s[0] not in basic] == ["iban"]
    assert [PRIVATE[5][a:b] for k, a, b in spans[5] if k == "ssn"] == ["078-05-1120", "078-05-1121"]
    clean = pii.find_personal_data(documents(spark, texts)).select("doc_id", pii.redacted(F.col("text"), F.col("spans")).alias("t"))
    clean = {r.doc_id: r.t for r in clean.collect()}
    assert clean[7] == "é日本 😀 mail é@b.example <EMAIL> <PHONE>" and clean[16] == "x " * 2000


# --------------------------------------------------------------- repeated strings

def plain_removal(texts, length):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if count[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(c for c, g in zip(d, gone) if not g)
        out.append((len(d), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("common", [1, 100_000])
def test_repeated_strings(spark, common):
    shared = words(40, 11)
    texts = [*ODD, shared, shared, f"{words(20, 12)} {shared} {words(20, 13)}", f"é{shared[5:205]}é", f"{shared[100:199]}.",
             f"{words(9, 14)} {shared[:150]} {words(9, 15)} {shared[:150]}", "ab" * 120, "line of text\n" * 30]
    got = {r.doc_id: r for r in repeated_text.remove_repeats(documents(spark, texts), 100, common=common).collect()}
    assert [(r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for _, r in sorted(got.items())] == plain_removal(texts, 100)


# ---------------------------------------------------------------------- token ids

@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_in_cuts_is_encoding_whole(name):
    own = tokens.encoder(tokenizer(name))
    for text in [*filter(None, ODD), "a  b", "it's it'S.", "x \n", "\n x", "İstanbul Σας", "éa ́b", "a, b. c! d.. e .. ,", "\ta b\r\n", "ä̈. x"]:
        assert own.encode(text) == own.whole(text), text


def test_token_files_round_trip(spark):
    texts = [*ODD, *(words(n, n) for n in (1, 50, 3000))]
    folder = new_run_dir(spark, "test_tokens")
    path = tokenizer("byte_bpe_50k.json")
    token_files.write_token_files(documents(spark, texts).repartition(3), folder, path, end_id=0)
    read = token_files.read_token_files(spark, folder)
    read = read.join(token_files.file_starts(read), "file")
    rows, at = read.orderBy("doc_id").collect(), 0
    for text, row in zip(texts, rows, strict=True):
        want = tokens.encoder(path).whole(text or "") + bytes(4)
        assert (row.file_start + row.offset, row.n_tokens, bytes(row.ids)) == (at, len(want) // 4, want)
        at += row.n_tokens


def test_planes_of_many_blocks():
    ids = np.random.default_rng(1).integers(0, 1 << 32, 3 * token_files.BLOCK_IDS + 5, dtype=np.uint32)
    texts = [(5, ids[:10].tobytes()), (6, b""), (7, ids[10:].tobytes())]
    task, place, index, back = token_files.unpack(token_files.pack(texts, 3, 4))
    assert (task, place, index.tolist()) == (3, 4, [[5, 10], [6, 0], [7, len(ids) - 10]]) and (back == ids).all()


def test_packing(spark):
    texts = [*ODD, *(". ".join(words(12, 100 * n + i) for i in range(n)) for n in (1, 30, 80, 5, 200))]
    path = tokenizer("word_bpe_49k.json")
    rows = packing.pack_texts(documents(spark, texts).repartition(2), path, 512, end_id=2).collect()
    sequences, total = {}, 0
    for i, text in enumerate(texts, 1):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        want = tokens.encoder(path).whole(text or "") + (2).to_bytes(4, "little")
        assert b"".join(bytes(r.ids) for r in own) == want and {r.doc_tokens for r in own} == {len(want) // 4}
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        total += len(want) // 4
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    sizes = []
    for pieces in map(sorted, sequences.values()):
        assert [p[0] for p in pieces] == np.cumsum([0, *(p[1] for p in pieces)])[:-1].tolist()
        sizes.append(sum(p[1] for p in pieces))
    assert max(sizes) <= 512 and sum(packing.padding(s, 512) for s in sizes) < 0.05 * total


def test_cuts_cost_least():
    # Every place may follow every earlier one that is near enough.
    ends, stops = np.array([3, 7, 12, 19, 20]), np.array([5, 10, 15, 17])
    places, cost = [0, *sorted({*ends.tolist(), *stops.tolist()})], {p: packing.SENTENCE for p in stops.tolist()} | dict.fromkeys(ends.tolist(), 0)
    price = lambda cuts: sum(8 - b + a + cost[b] + packing.WINDOW for a, b in zip([0, *cuts], cuts))
    best = {0: 0}
    for p in places[1:]:
        best[p] = min(best[q] + 8 - (p - q) + cost[p] + packing.WINDOW for q in places if q < p <= q + 8)
    assert price(packing.cut(ends, stops, 8)) == best[20]


# ------------------------------------------------------------------- empty tables

def test_empty_tables(spark):
    none = documents(spark, ["x"]).limit(0)
    folder = new_run_dir(spark, "test_empty")
    assert simhash.near_duplicates(none).isEmpty() and repeated_text.remove_repeats(none).isEmpty()
    assert pii.find_personal_data(none).isEmpty() and packing.pack_texts(none, tokenizer("word_bpe_49k.json"), 512, 2).isEmpty()
    assert language_id.identify(none, language_id.learn(none), []).isEmpty()
    token_files.write_token_files(none, folder, tokenizer("byte_bpe_50k.json"), 0)
    assert token_files.read_token_files(spark, folder).isEmpty()
