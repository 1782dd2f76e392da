"""Mixes sources to target weights: how often each document is read, and where.

Documents of a source fall into at most ``BLOCKS`` blocks by a hash.  A source
is read whole as often as its target allows, and the rest is covered by blocks
in a random order; of the last one, documents are taken in a random order up to
the target, and only the one that crosses it is cut.  The drawn blocks then go to the
output shards through a tree: the shards are halved again and again, and at
each node the blocks of every source are divided between the halves by a
multivariate hypergeometric draw, so each shard gets the same number of blocks
(to within one for each level) with the sources in proportion.  Only the small
block table is ever ordered; documents meet it in one join.

All draws come from hashes of a seed: reruns give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir

BLOCKS = 1024
#: Runs of these are words.
WORD = "[^ \\t-\\r]+"
WORD_START = "(?<=[ \\t-\\r])(?=[^ \\t-\\r])"


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _uniform(*parts: Column | str) -> Column:
    """A number in [0, 1) that depends on the parts alone."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / float(1 << 53)


def _let(value: Column, then) -> Column:
    """``then(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def hypergeometric(total: Column, marked: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``marked`` balls are among ``drawn`` from ``total``: the
    quantile at ``chance``, found among the values within ten deviations of the
    most likely one (what lies beyond has no weight in double precision)."""

    def span(x: Column) -> Column:
        n, k, m = (x[c].cast("double") for c in ("n", "k", "m"))
        deviation = F.sqrt(F.greatest(F.lit(0.0), m * k / n * (1 - k / n) * (n - m) / F.greatest(n - 1, F.lit(1.0))))
        mode = F.floor((m + 1) * (k + 1) / (n + 2))
        reach = F.ceil(10 * deviation) + 10
        return F.struct(x["n"].alias("n"), x["k"].alias("k"), x["m"].alias("m"), x["u"].alias("u"),
                        F.greatest(F.lit(0), x["m"] + x["k"] - x["n"], mode - reach).cast("long").alias("low"),
                        F.least(x["m"], x["k"], mode + reach).cast("long").alias("high"))

    def quantile(x: Column) -> Column:
        steps = F.when(x["high"] > x["low"], F.sequence(x["low"], x["high"] - 1)).otherwise(F.array().cast("array<bigint>"))
        # Weight of the next value from that of value i.
        grow = lambda w, i: w * (x["k"] - i) * (x["m"] - i) / ((i + 1.0) * (x["n"] - x["k"] - x["m"] + i + 1))
        start = F.struct(F.lit(1.0).alias("weight"), F.lit(1.0).alias("sum"))
        whole = F.aggregate(steps, start, lambda a, i: F.struct(grow(a["weight"], i).alias("weight"), (a["sum"] + grow(a["weight"], i)).alias("sum")), lambda a: a["sum"])
        pick = F.struct(F.lit(1.0).alias("weight"), F.lit(1.0).alias("sum"), x["low"].alias("value"))
        return _let(whole * x["u"], lambda mark: F.aggregate(steps, pick, lambda a, i: F.struct(
            grow(a["weight"], i).alias("weight"), (a["sum"] + grow(a["weight"], i)).alias("sum"), F.when(a["sum"] <= mark, i + 1).otherwise(a["value"]).alias("value")), lambda a: a["value"]))

    given = F.struct(total.alias("n"), marked.alias("k"), drawn.alias("m"), chance.alias("u"))
    return F.when(total <= 0, F.lit(0).cast("long")).otherwise(_let(_let(given, span), quantile))


def _left_half(level: int, seed: int) -> Column:
    """Blocks of each source in ``quotas`` that go to the left half of the
    shards: half of all blocks, source after source from what is left."""
    total = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, q: a + q["quota"])
    odd = F.pmod(F.xxhash64(F.lit(seed), F.lit(level), "shard"), F.lit(2))
    start = F.struct(total.alias("blocks"), F.floor((total + odd) / 2).cast("long").alias("room"), F.array().cast("array<bigint>").alias("taken"))

    def take(state: Column, q: Column) -> Column:
        drawn = hypergeometric(state["blocks"], q["quota"], state["room"], _uniform(F.lit(seed), F.lit(level), F.col("shard"), q["source"]))
        return _let(drawn, lambda x: F.struct((state["blocks"] - q["quota"]).alias("blocks"), (state["room"] - x).alias("room"), F.concat(state["taken"], F.array(x)).alias("taken")))

    return F.aggregate("quotas", start, take, lambda a: a["taken"])


def split_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """``shard``, ``source`` and ``quota`` for 2 ** levels shards, from the
    number of blocks (``quota``) that each ``source`` number gives in all."""
    nodes = quotas.agg(F.array_sort(F.collect_list(F.struct("source", F.col("quota").cast("long").alias("quota")))).alias("quotas")).select(F.lit(0).alias("shard"), "quotas")
    for level in range(levels):
        nodes = nodes.withColumn("left", _left_half(level, seed))
        halves = [F.struct((2 * F.col("shard") + side).alias("shard"), F.zip_with("quotas", "left", quota).alias("quotas")) for side, quota in enumerate((
            lambda q, x: F.struct(q["source"].alias("source"), x.alias("quota")),
            lambda q, x: F.struct(q["source"].alias("source"), (q["quota"] - x).alias("quota"))))]
        nodes = nodes.select(F.explode(F.array(*halves)).alias("node")).select("node.*")
    return nodes.select("shard", F.explode("quotas").alias("each")).select("shard", "each.*")


def targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Adds ``number`` (by code point, null last) and ``target`` to one row per
    source with its ``source_size``.  The weights repeat over the numbers and
    divide ``share`` of all sizes; no target exceeds ``most`` times its source,
    and what is cut off goes to the others by weight."""
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("number") - 1, F.lit(len(weights))) + 1).cast("int"))
    rows = sources.withColumn("number", F.row_number().over(everything)).withColumn("weight", weight).withColumn("most", most * F.col("source_size"))
    # Sources reach their limit in this order; the level rises up to the first that does not, and falls after it.
    reached = Window.orderBy(F.col("most") / F.col("weight"), "number")
    before, rest = reached.rowsBetween(Window.unboundedPreceding, -1), reached.rowsBetween(0, Window.unboundedFollowing)
    every = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (share * F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    return rows.withColumn("level", level).withColumn("target", F.least("most", F.max("level").over(every) * F.col("weight"))).drop("weight", "most", "level")


def _sized(docs: DataFrame, key: str, text: str, source: str, seed: int) -> DataFrame:
    return docs.select(F.col(key).alias("key"), F.col(source).alias("source"), n_words(F.col(text)).alias("size"), F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(BLOCKS)).cast("int").alias("block"), _turn(key, text, seed).alias("turn"))


def _turn(key: str, text: str, seed: int) -> Column:
    """A document's place in the order in which its block is taken."""
    return F.xxhash64(key, text, F.lit(seed + 1))


def _cuts(sized: DataFrame, rows: DataFrame) -> DataFrame:
    """``number``, ``edge`` and ``rest`` of each source with a block drawn in
    part: the turn of the document that crosses the target, and its words up to
    there.  Rows equal in key and text share them."""
    cut = rows.where("left > 0 and left < block_size").select(F.col("source").alias("from"), F.col("block").alias("cut"), "number", "left")
    turns = sized.join(F.broadcast(cut), F.col("source").eqNullSafe(F.col("from")) & (F.col("block") == F.col("cut"))).groupBy("number", "left", "turn").agg(F.sum("size").alias("words"), F.count("*").alias("n"))
    before = F.sum("words").over(Window.partitionBy("number").orderBy("turn")) - F.col("words")
    return turns.withColumn("before", before).where("before < left and left <= before + words").select("number", F.col("turn").alias("edge"), F.floor((F.col("left") - F.col("before")) / F.col("n")).alias("rest"))


def plan_draws(sized: DataFrame, weights: tuple[float, ...], share: float, most: float, levels: int, seed: int) -> DataFrame:
    """One row per source and block: ``source_size``, ``target`` and ``draws``,
    an array of shard, copy, edge and rest (see ``_cuts``; null: the whole block)."""
    blocks = sized.groupBy("source", "block").agg(F.sum("size").alias("block_size")).checkpoint()
    sources = targets(blocks.groupBy("source").agg(F.sum("block_size").alias("source_size")), weights, share, most).checkpoint()
    order = Window.partitionBy("number").orderBy(F.xxhash64("block", "number", F.lit(seed)), "block")
    before = F.sum("block_size").over(order) - F.col("block_size")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rows = blocks.join(sources, blocks["source"].eqNullSafe(sources["source"])).drop(sources["source"]).withColumn("whole", whole)
    rows = rows.withColumn("left", F.round(F.col("target") - F.col("whole") * F.col("source_size") - before).cast("long"))
    times = F.col("whole") + F.when((F.col("left") > 0) & (F.col("block_size") > 0), 1).otherwise(0)
    drawn = rows.where(times > 0).select("number", "block", F.explode(F.sequence(F.lit(0), (times - 1).cast("int"))).alias("copy"), (F.col("left") < F.col("block_size")).alias("partly"), "whole")
    drawn = drawn.join(F.broadcast(_cuts(sized, rows)), "number", "left")
    in_part = F.col("partly") & (F.col("copy") == F.col("whole"))
    drawn = drawn.select("number", "block", "copy", *[F.when(in_part, F.col(c)).alias(c) for c in ("edge", "rest")])
    drawn = drawn.withColumn("place", F.row_number().over(Window.partitionBy("number").orderBy(F.xxhash64("block", "copy", "number", F.lit(seed)), "block", "copy"))).checkpoint()
    quotas = split_quotas(drawn.groupBy(F.col("number").alias("source")).agg(F.count("*").alias("quota")), levels, seed)
    ends = quotas.groupBy(F.col("source").alias("number")).agg(F.array_sort(F.collect_list(F.struct("shard", "quota"))).alias("quotas"))
    # The shards take their quotas of a source's permuted blocks one after the other.
    shard = F.aggregate("quotas", F.struct(F.col("place").cast("long").alias("left"), F.lit(-1).alias("shard")),
                        lambda a, q: F.struct((a["left"] - q["quota"]).alias("left"), F.when(a["left"] > 0, q["shard"]).otherwise(a["shard"]).alias("shard")), lambda a: a["shard"])
    draws = drawn.join(ends, "number").groupBy("number", "block").agg(F.array_sort(F.collect_list(F.struct("copy", shard.alias("shard"), "edge", "rest"))).alias("draws"))
    return rows.join(draws, ["number", "block"], "left").select("source", "block", "source_size", "target", F.coalesce("draws", F.array().cast("array<struct<copy: int, shard: int, edge: bigint, rest: bigint>>")).alias("draws"))


def taken_words(size: Column, turn: Column, draw: Column) -> Column:
    """Words that a draw takes from a document: all, or in a block drawn in part
    none after the edge."""
    return F.when(draw["edge"].isNull() | (turn < draw["edge"]), size).when(turn == draw["edge"], draw["rest"]).otherwise(0).cast("long")


def draw_documents(docs: DataFrame, weights: tuple[float, ...], share: float = 1.0, most: float = 2.0, levels: int = 4, seed: int = 1,
                   key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """One row per document: ``key``, ``size`` (words), ``source_size``,
    ``target`` and ``takes``, an array with shard, copy and words of each time
    that the mix reads the document.  Null texts have no words."""
    ensure_checkpoint_dir(docs.sparkSession)
    sized = _sized(docs, key, text, source, seed).checkpoint()
    plan = plan_draws(sized, weights, share, most, levels, seed)
    rows = sized.join(plan, sized["source"].eqNullSafe(plan["source"]) & (sized["block"] == plan["block"]))
    takes = F.transform("draws", lambda d: F.struct(d["shard"].alias("shard"), d["copy"].alias("copy"), taken_words(F.col("size"), F.col("turn"), d).alias("words")))
    return rows.select(F.col("key").alias(key), "size", "source_size", "target", F.filter(takes, lambda t: t["words"] > 0).alias("takes"))


def mix(docs: DataFrame, weights: tuple[float, ...], share: float = 1.0, most: float = 2.0, levels: int = 4, seed: int = 1,
        key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mix itself: the columns of ``docs``, each document as often as it is
    read; at most one text of each source is cut, where its target is reached.  Rows are partitioned by output
    shard and in random order within it."""
    ensure_checkpoint_dir(docs.sparkSession)
    plan = plan_draws(_sized(docs, key, text, source, seed).checkpoint(), weights, share, most, levels, seed)
    plan = plan.select(F.struct("source", "block", "draws").alias("__plan"))
    block = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(BLOCKS)).cast("int")
    rows = docs.join(plan, docs[source].eqNullSafe(F.col("__plan.source")) & (block == F.col("__plan.block"))).select(*[docs[c] for c in docs.columns], F.explode("__plan.draws").alias("__draw"))
    edge, rest, turn = F.col("__draw.edge"), F.col("__draw.rest"), _turn(key, text, seed)
    start = F.slice(F.split(text, WORD_START), F.lit(1), rest.cast("int") + F.when(F.rlike(text, F.lit("^[ \\t-\\r]")), 1).otherwise(0))
    kept = rows.where(edge.isNull() | (turn < edge) | ((turn == edge) & (rest > 0))).withColumn(text, F.when(turn == edge, F.array_join(start, "")).otherwise(F.col(text)))
    order = F.xxhash64(key, "__draw.copy", F.lit(seed + 2))
    return kept.repartitionByRange(1 << levels, "__draw.shard", order).sortWithinPartitions("__draw.shard", order).drop("__draw")
