"""Allow and block rules for URLs, kept in cascades of Bloom filters.

A rule is a host with a path: it fits the host and its subdomains, for URLs
whose path starts with the rule's.  The longest rule that fits decides.

A Bloom filter alone would take some other keys for listed ones.  The keys it
will be asked about are known, though: they are those of the pages.  So the
second filter holds the pages' keys that the first one wrongly accepts, the
third the listed keys that the second accepts, and so on until nothing is
wrong.  The first filter that rejects a key then tells exactly whether it is
listed, and pages are judged in one pass without a join.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir

BITS_PER_KEY = 12
HASHES = 3
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased): after the first ``://`` up to ``/``, ``?``, ``#``
    or the end; path: from there up to ``?``, ``#`` or the end.  Both are empty
    for null and for URLs without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def keys_of(host: Column, path: Column, path_lengths: Iterable[int]) -> Column:
    """All keys that could fit a URL: its host and every parent domain, each
    with the beginnings of its path that have one of the lengths."""
    labels = F.split(host, "\\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in sorted(set(path_lengths))]), lambda x: x.isNotNull())
    return F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda p: F.concat(h, p))))


def _positions(key: Column, level: int, bits: Column) -> list[Column]:
    first, second = F.xxhash64(key, F.lit(level)), F.xxhash64(F.lit(level), key)
    return [F.pmod(first.bitwiseXOR(F.shiftrightunsigned(second, 7 * i)), bits) for i in range(HASHES)]


def _bloom(keys: DataFrame, level: int) -> Column:
    """The filter of a key table as an array of longs.  Its size is known from
    the number of keys: ``BITS_PER_KEY`` bits for each."""
    words = max(1, -(-keys.count() * BITS_PER_KEY // 64))
    set_bits = keys.select(F.explode(F.array(*_positions(F.col("key"), level, F.lit(64 * words)))).alias("at"))
    cells = set_bits.select(F.expr("at div 64").alias("word"), F.expr("shiftleft(1L, cast(at % 64 as int))").alias("bits"))
    full = cells.union(keys.sparkSession.range(words).select("id", F.lit(0).cast("long")))
    packed = full.groupBy("word").agg(F.bit_or("bits").alias("bits")).agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("all"))
    return packed.select(F.col("all.bits")).scalar()


class Cascade:
    """Exact membership of a list for every key of ``universe`` (column key)."""

    def __init__(self, listed: DataFrame, universe: DataFrame) -> None:
        ensure_checkpoint_dir(listed.sparkSession)
        self.filters: list[Column] = []
        inside, outside = listed.select("key").distinct().checkpoint(), universe
        while not inside.isEmpty():
            self.filters.append(_bloom(inside, len(self.filters)))
            name = f"filter{len(self.filters) - 1}"
            accepted = outside.withColumn(name, self.filters[-1]).where(self._accepts(F.col("key"), len(self.filters) - 1, F.col(name))).select("key").distinct()
            # Of the keys that belong to the other side, those that pass come next.
            inside, outside = accepted.join(inside, "key", "left_anti").checkpoint(), inside

    @staticmethod
    def _accepts(key: Column, level: int, bits: Column) -> Column:
        at = _positions(key, level, (64 * F.size(bits)).cast("long"))
        hits = [F.get(bits, F.floor(p / 64).cast("int")).bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(p, F.lit(64)).cast("int"))) != 0 for p in at]
        return hits[0] & hits[1] & hits[2]

    def attach(self, rows: DataFrame, name: str) -> DataFrame:
        """Adds the filters as columns, for ``contains``."""
        return rows.withColumns({f"{name}{i}": x for i, x in enumerate(self.filters)})

    def contains(self, key: Column, name: str) -> Column:
        found = F.lit(len(self.filters) % 2 == 1)
        for i in reversed(range(len(self.filters))):
            found = F.when(~self._accepts(key, i, F.col(f"{name}{i}")), F.lit(i % 2 == 1)).otherwise(found)
        return found


def _listed(spark: SparkSession, keys: Iterable[str]) -> DataFrame:
    return spark.createDataFrame([(k,) for k in keys], "key string")


def judge_urls(pages: DataFrame, allow: Iterable[tuple[str, str]], block: Iterable[tuple[str, str]], blocked_hosts: Iterable[str] = (),
               key: str = "page_id", url: str = "url") -> DataFrame:
    """One row per page: its key, ``host``, ``path``, ``rule`` (the longest rule
    that fits, else null) and ``verdict``.  Pages that no rule fits are blocked
    if their host or a parent domain is one of ``blocked_hosts``, else allowed."""
    allow, block = list(allow), list(block)
    lengths = {0} | {len(rule_path) for _, rule_path in allow + block}
    host, path = host_and_path(F.col(url))
    rows = pages.select(key, host.alias("host"), path.alias("path")).withColumn("keys", keys_of(F.col("host"), F.col("path"), lengths))
    universe = rows.select(F.explode("keys").alias("key"))
    lists = {"allowing": map("".join, allow), "blocking": map("".join, block), "hosts": blocked_hosts}
    cascades = {name: Cascade(_listed(pages.sparkSession, keys), universe) for name, keys in lists.items()}
    for name, cascade in cascades.items():
        rows = cascade.attach(rows, name)
    fits = lambda name: F.filter("keys", lambda k: cascades[name].contains(k, name))
    longest = lambda keys: F.reduce(keys, F.lit("").cast("string"), lambda a, k: F.when(F.length(k) > F.length(a), k).otherwise(a))
    rows = rows.select(key, "host", "path", longest(fits("allowing")).alias("allowed"), longest(fits("blocking")).alias("blocked"), (F.size(fits("hosts")) > 0).alias("on_list"))
    rule = F.when(F.length("blocked") >= F.length("allowed"), F.col("blocked")).otherwise(F.col("allowed"))
    verdict = F.when(rule == "", F.col("on_list")).otherwise(F.length("blocked") >= F.length("allowed"))
    return rows.select(key, "host", "path", F.nullif(rule, F.lit("")).alias("rule"), F.when(verdict, "block").otherwise("allow").alias("verdict"))
