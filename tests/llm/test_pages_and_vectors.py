"""Url rules, archives and vector search against brute force."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import queries, top_k, url_rules, warc
from fleetlens.llm.binary_files import read_files
from fleetlens.session import new_run_dir

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/es/", "allow"), ("a.example.org", "/", "allow"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"), ("", "/x", "block"), ("org", "/", "allow")]
URLS = ["http://Example.ORG/es/1", "https://a.example.org/es/", "http://b.a.example.org", "http://myexample.org/es/", "http://org/", "x", None, "",
        "ftp://w.com/fr/?q=://z/", "http://com-x/de/", "http://w.com/de", "http://w.com/de/#a", "http://w.com:80/de/", "://q.org?/", "http://u/x/y"]


def plain_verdict(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    before = rest.split("?")[0].split("#")[0]
    host, slash, path = before.partition("/")
    host, path = host.lower(), slash + path
    fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in RULES if (not h or host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, 0, None, "allow"))
    return host, path, best[3], best[4]


def test_url_rules(spark):
    # Most rows share a host, so that it fills several ranges.
    urls = URLS + [f"http://hot.example.org/{'es/' if i % 3 else ''}{i}" for i in range(300)]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, range string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(pages, rules).collect()}
    assert [got[i] for i in range(len(urls))] == [plain_verdict(u) for u in urls]
    assert url_rules.judge_urls(pages.limit(0), rules).isEmpty()
    assert {r.verdict for r in url_rules.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_many_rules_on_one_host():
    rules = url_rules._Rules("org.", "org")
    for i in range(100_000):
        rules.add("/" + "x" * (i % 50) + str(i), "block")
    assert rules.longest("/xx52/y") == "/xx52" and rules.longest("/y") is None
    rules.add("/y", "allow")
    assert rules.longest("/y") == "/y"


def test_archives_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "FRAME", 2000)
    html = ["<p>one</p>", None, "", "<p>é\r\n\r\nWARC/1.1</p>", "<p>one</p>", "x" * 50_000, "<p>one</p>"]
    rows = [(i, "http://a/ b\r\nc", h) for i, h in enumerate(html)] + [(None, None, "lost"), (9, "u", "twice"), (9, "u", "twice")]
    folder = new_run_dir(spark, "test_warc")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = warc.read_archives(spark, folder).collect()
    assert len(got) == len(rows)
    largest = {}
    for i, _, h in rows:
        largest[h or ""] = max(largest.get(h or "", -1), -1 if i is None else i)
    for i, _, h in rows:
        row = next(r for r in got if r.page_id == i)
        data = (h or "").encode()
        keeper = largest[h or ""]
        is_kept = keeper in (i, -1)
        assert (row.payload_bytes, row.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (row.record_type, row.refers_to) == (("response", None) if is_kept else ("revisit", keeper))
        assert row.html == ((h or "") if is_kept else None)
    files = [bytes(r.content) for r in read_files(spark, folder).collect()]
    found = [r for f in files if (r := warc.find_record(f, 5))]
    assert len(found) == 1 and found[0].endswith(b"x" * 50_000 + b"\r\n\r\n")


@pytest.mark.parametrize("size", [10, 3000, 2_000_000])
def test_top_k(spark, size):
    rng = np.random.default_rng(size)
    vectors = rng.integers(-size, size, (300, 8))
    vectors[50:90] = vectors[50]  # ties
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(None, [1] * 8, 1), (1000, None, 1), (1001, [1, 2], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<int>, score int").repartition(3)
    full = {i: np.array([*v, *[0] * (8 - len(v))]) for i, v, _ in rows if i is not None and v is not None}
    got = {}
    for r in top_k.top_k(frame, frame.where("vec_id % 20 = 0 or vec_id = 1001"), 7, "vec_id", "vector").orderBy("rank").collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    for q in [*range(0, 300, 20), 1001]:
        want = sorted((-int(full[q] @ v), i) for i, v in full.items() if i != q)[:7]
        assert got[q] == [(n, i, -s) for n, (s, i) in enumerate(want, 1)]
    few = frame.where(F.col("vec_id") < 3)
    assert top_k.top_k(few, few, 7, "vec_id", "vector").count() == 6
    assert top_k.top_k(frame.limit(0), frame.limit(0), 7, "vec_id", "vector").isEmpty()


def test_reading_stops_early(monkeypatch):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-9, 9, (2000, 8))
    vectors[np.arange(2000), rng.integers(0, 8, 2000)] *= rng.integers(1, 200, 2000)
    ids, queries = np.arange(2000), vectors[::20]
    want = {q: sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5] for q in ids[::20].tolist()}
    settled = []
    for depths in ((1 / 4,), (1 / 4, 9 / 10), (1 / 4, 9 / 10, 1)):
        monkeypatch.setattr(top_k, "DEPTHS", depths)
        got = {int(q[0]): list(zip((-s).tolist(), i.tolist())) for q, i, s in top_k.best(ids[::20], queries, ids, vectors, 5)}
        assert got == {q: want[q] for q in got}
        settled.append(len(got))
    assert 0 < settled[0] <= settled[1] <= settled[2] == 100


@pytest.mark.parametrize("size", [1, 40])
def test_vectors_in_several_parts(spark, monkeypatch, size):
    monkeypatch.setattr(top_k, "VECTORS", size)
    monkeypatch.setattr(top_k, "QUERIES", 3)
    vectors = np.random.default_rng(size).integers(-50, 50, (120, 4))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<int>").repartition(5)
    got = {(r.query_id, r["rank"]): (-r.score, r.vec_id) for r in top_k.top_k(frame, frame.where("vec_id % 10 = 0"), 4, "vec_id", "vector").collect()}
    for q in range(0, 120, 10):
        want = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors.tolist()) if i != q)[:4]
        assert [got.pop((q, n)) for n in range(1, 5)] == want
    assert not got


def test_large_components_take_part(spark):
    folder = new_run_dir(spark, "vectors")
    rows = [(0, [1.0, 0.5]), (1, [2.0**22, 0.0]), (2, [-(2.0**40), 1.0]), (3, [3.0, 0.0]), (4, [float("inf"), 0.0]), (5, [None, 1.0]),
            (6, [float("nan"), 1.0]), (20, [2.0**10, -1.0])]
    write = lambda more, name: spark.createDataFrame(rows + more, "vec_id long, embedding array<float>").write.parquet(f"{folder}/{name}/embeddings.parquet")
    write([], "fit")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in queries.nearest_vectors(spark, f"{folder}/fit").collect()}
    assert got == {
        (0, 1): (1, 2**34), (0, 2): (20, 2**22 - 2**11), (0, 3): (3, 3 * 2**12), (0, 4): (2, 2**11 - 2**52),
        (20, 1): (1, 2**44), (20, 2): (3, 3 * 2**22), (20, 3): (0, 2**22 - 2**11), (20, 4): (2, -(2**62) - 2**12),
    }
    for name, large in (("score", 2.0**50), ("component", 2.0**60)):
        write([(40, [large, 0.0])], name)
        with pytest.raises(Exception, match="does not fit a long"):
            queries.nearest_vectors(spark, f"{folder}/{name}").collect()
