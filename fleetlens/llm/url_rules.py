"""Allow and block rules for urls, matched by a sorted sweep.

A rule names a host, with all its subdomains, and the start of a path. With the labels
of hosts reversed (``www.example.org`` becomes ``org.example.www.``) the hosts of a rule
are those whose key starts with the rule's: an interval of the sorted keys. Two such
intervals are nested or apart. One pass over urls and rules in key order therefore
needs only a stack of the rules that enclose the current key, however many rules exist.

Sorted ranges are dealt to tasks between bounds taken from a sample of keys, which
serves balance alone. A host that fills several ranges is spread over all of them, and
a rule goes to each range that its interval touches.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Keys that are sampled to find even bounds, about.
SAMPLED_KEYS = 20_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, from behind the first ``://``, and path; both empty for a null or other string."""
    pattern = "(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def host_key(host: Column) -> Column:
    """Labels from last to first, each followed by a dot; empty for an empty host."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def _bounds(keys: DataFrame, ranges: int) -> list[str]:
    share = min(1.0, SAMPLED_KEYS / max(1, keys.count()))
    sample = sorted(r[0] for r in keys.sample(share, seed=1).collect())
    return [sample[i * len(sample) // ranges] for i in range(1, ranges)] if sample else []


def _ranges(bounds: list[str]):
    """Range numbers of a url's key, one of those it may go to, or of all keys that a rule covers."""

    @F.udf("array<int>", useArrow=True)
    def ranges(key: str, is_rule: bool, spread: int) -> list[int]:
        if is_rule:
            return list(range(bisect_left(bounds, key), bisect_right(bounds, key[:-1] + "/" if key else "\U0010ffff") + 1))
        low, high = bisect_left(bounds, key), bisect_right(bounds, key)
        return [low + spread % (high - low + 1)]

    return ranges


class _Rules:
    """The rules of one host, by path."""

    def __init__(self, key: str, host: str):
        self.key, self.host, self.verdicts, self.lengths = key, host, {}, None

    def add(self, path: str, verdict: str) -> None:
        if self.verdicts.get(path) != "block":
            self.verdicts[path] = verdict
        self.lengths = None

    def longest(self, path: str) -> str | None:
        if self.lengths is None:  # a host's rules come before its urls, so this is done once
            self.lengths = sorted({len(p) for p in self.verdicts}, reverse=True)
        return next((path[:n] for n in self.lengths if path[:n] in self.verdicts), None)


def _sweep(batches: Iterator[pa.RecordBatch], default: str) -> Iterator[pa.RecordBatch]:
    stack: list[_Rules] = []
    at = None
    for batch in batches:
        ids, hosts, paths, rules, verdicts = [], [], [], [], []
        columns = [batch.column(n).to_pylist() for n in ("range", "key", "is_rule", "host", "path", "verdict")]
        for row, (part, key, is_rule, host, path, verdict) in enumerate(zip(*columns)):
            if part != at:
                at, stack = part, []
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if is_rule:
                if not stack or stack[-1].key != key:
                    stack.append(_Rules(key, host))
                stack[-1].add(path, verdict)
                continue
            fits = [(len(r.host) + len(p), len(r.host), r, p) for r in stack if (p := r.longest(path)) is not None]
            _, _, best, start = max(fits, key=lambda f: f[:2], default=(0, 0, None, None))
            ids.append(row)
            hosts.append(host)
            paths.append(path)
            rules.append(best and best.host + start)
            verdicts.append(best.verdicts[start] if best else default)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(ids, pa.int64())), *(pa.array(x, pa.string()) for x in (hosts, paths, rules, verdicts))],
            ["id", "host", "path", "rule", "verdict"],
        )


def judge_urls(
    urls: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url", default: str = "allow"
) -> DataFrame:
    """Id, ``host``, ``path``, ``rule`` and ``verdict`` of each row of ``urls``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all its
    subdomains if the url's path starts with the rule's. The longest fitting rule decides,
    of equally long ones that with the longer host, of equal ones ``block``. Without a
    fitting rule, ``rule`` is null and the verdict is ``default``. A rule with an empty
    host fits every url. Repeated rows are judged each.
    """
    spark = urls.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    host, path = url_parts(urls[url_column])
    judged = urls.select(
        urls[id_column].cast("long").alias("id"), host_key(host).alias("key"), F.lit(False).alias("is_rule"),
        host.alias("host"), path.alias("path"), F.lit(None).cast("string").alias("verdict"),
    )
    given = [F.coalesce(rules[c], F.lit("")).alias(c) for c in ("host", "path", "verdict")]
    ruling = rules.select(*given).distinct().select(
        F.lit(None).cast("long").alias("id"), host_key(F.col("host")).alias("key"), F.lit(True).alias("is_rule"),
        "host", "path", "verdict",
    )
    ranges = _ranges(_bounds(judged.select("key"), parts))
    spread = F.pmod(F.xxhash64("id", "path"), F.lit(1 << 20)).cast("int")
    dealt = judged.unionByName(ruling).withColumn("range", F.explode(ranges("key", "is_rule", spread)))
    return (
        dealt.repartitionById(parts, F.col("range"))
        .sortWithinPartitions("range", "key", F.desc("is_rule"))
        .mapInArrow(lambda b: _sweep(b, default), "id long, host string, path string, rule string, verdict string")
        .withColumnRenamed("id", id_column)
    )
