"""Batch-by-batch fold of deliveries into the daily (or monthly) sales mart.

State lives in a folder:

* ``seen/batch=<id>``   distinct lines first delivered by that batch, by month;
* ``parts/<grain>/batch=<id>`` and ``parts/invoice/batch=<id>`` partial sums
  and per-invoice last sale time of the lines the batch added;
* ``done/batch=<id>``   a marker written last: the durable record that the
  batch is merged.

A batch is merged by leaving out the lines seen in *earlier* batches, so merging the same batch again yields the same partials
and overwrites them with identical data: re-delivery changes nothing, and a
run stopped inside a batch is repaired by re-running that batch.  The
published table sums the additive partials and recounts distinct orders from
the per-invoice partials.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.text import month_of
from ledgerlens.operators.lines import distinct_lines, meet, normalise
from ledgerlens.sources.lines import LINE_COLUMNS, LINE_SCHEMA
from ledgerlens.streaming.landing import line_stream


def grain_of_line(grain: str) -> Column:
    """Time bucket of a line: its day, its 'yyyy-MM' month or its hour."""
    c = F.col("invoice_date")
    return {"day": lambda: F.to_date(c), "month": lambda: month_of(c),
            "hour": lambda: F.date_trunc("hour", c)}[grain]()


def grain_of_time(col: str, grain: str) -> Column:
    """Day or 'yyyy-MM' month of a timestamp column, named after the grain."""
    c = F.col(col)
    expr = {"day": F.to_date(c), "month": month_of(c)}[grain]
    return expr.alias(grain)


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def merged_batches(spark: SparkSession, state_dir: str) -> list[int]:
    """Batches with a durable completion marker."""
    done = f"{state_dir}/done"
    if not exists(spark, done):
        return []
    return sorted(int(r["batch"]) for r in spark.read.parquet(done).select("batch").distinct().collect())


def month_number() -> Column:
    return F.year("invoice_date") * 100 + F.month("invoice_date")


def without_known_lines(batch: DataFrame, known: DataFrame) -> DataFrame:
    """The distinct lines of ``batch`` that ``known``, stored by month, lacks.

    Identical lines share their time, so of each month only the span that the
    batch has lines for is read.  Both sides meet in the one aggregation that
    finds the distinct lines, which compares them whole."""
    spans = batch.groupBy(month_number().alias("m")).agg(F.min("invoice_date").alias("first"), F.max("invoice_date").alias("last")).collect()
    in_span = F.lit(False)
    for month, first, last in spans:
        in_span = in_span | ((F.col("month") == month) & F.col("invoice_date").between(first, last))
    columns = ["sheet_id", *LINE_COLUMNS]
    both = batch.select(*columns, F.lit(False).alias("known")).unionByName(known.filter(in_span).select(*columns, F.lit(True).alias("known")))
    found = meet(both).groupBy(*LINE_COLUMNS).agg(F.min("sheet_id").alias("sheet_id"), F.max("known").alias("known"))
    return found.filter(~F.col("known")).drop("known")


def store_new_lines(spark: SparkSession, lines: DataFrame, batch_id: int, state_dir: str) -> DataFrame:
    """Stores and returns the distinct lines that no earlier batch delivered."""
    delivered = lines.filter(F.col("sheet_id") == batch_id)
    if exists(spark, f"{state_dir}/seen"):
        seen = spark.read.parquet(f"{state_dir}/seen").filter(F.col("batch") < batch_id)
        new = without_known_lines(delivered, seen.withColumn("sheet_id", F.col("batch").cast("bigint")))
    else:
        new = distinct_lines(delivered)
    (new.select(*LINE_COLUMNS, month_number().alias("month"))
     .write.mode("overwrite").partitionBy("month").parquet(f"{state_dir}/seen/batch={batch_id}"))
    return spark.read.schema(LINE_SCHEMA).parquet(f"{state_dir}/seen/batch={batch_id}").withColumns(
        {"sheet_id": F.lit(batch_id).cast("bigint"), "copies": F.lit(1).cast("bigint")})


def merge_batch(spark: SparkSession, lines: DataFrame, batch_id: int, state_dir: str, grain: str,
                on_step=None) -> None:
    """Fold one delivered batch into the state (idempotent)."""
    step = on_step or (lambda *_: None)
    fresh = store_new_lines(spark, lines, batch_id, state_dir)
    step(batch_id, "seen")
    sale = normalise(fresh).filter(F.col("is_sale")).withColumn("_g", grain_of_line(grain))
    (sale.groupBy("_g").agg(F.sum("line_value").alias("revenue"), F.sum("quantity").alias("units"),
                            F.count(F.lit(1)).alias("lines"))
     .write.mode("overwrite").parquet(f"{state_dir}/parts/{grain}/batch={batch_id}"))
    step(batch_id, "sums")
    (sale.groupBy("invoice").agg(F.max("invoice_date").alias("last_date"))
     .write.mode("overwrite").parquet(f"{state_dir}/parts/invoice/batch={batch_id}"))
    step(batch_id, "invoices")
    spark.createDataFrame([(batch_id,)], "b bigint").write.mode("overwrite").parquet(f"{state_dir}/done/batch={batch_id}")


def published(spark: SparkSession, state_dir: str, grain: str) -> DataFrame:
    """The mart as of the merged batches (only batches with a marker count)."""
    done = [b for b in merged_batches(spark, state_dir)]
    parts = spark.read.parquet(f"{state_dir}/parts/{grain}").filter(F.col("batch").isin(*done))
    sums = parts.groupBy(F.col("_g").alias(grain)).agg(
        F.sum("revenue").cast("double").alias("sales_revenue"),
        F.sum("units").alias("sales_units"), F.sum("lines").alias("sales_lines"))
    inv = (spark.read.parquet(f"{state_dir}/parts/invoice").filter(F.col("batch").isin(*done))
           .groupBy("invoice").agg(F.max("last_date").alias("d")))
    orders = inv.groupBy(grain_of_time("d", grain)).agg(F.count(F.lit(1)).alias("sales_orders"))
    return sums.join(orders, grain, "left").select(grain, "sales_revenue", "sales_units", "sales_lines", "sales_orders")


def run(spark: SparkSession, lines: DataFrame, order: list[int], state_dir: str, grain: str = "day",
        max_batches: int | None = None, on_step=None) -> list[int]:
    """Merge, in order, every batch of ``order`` without a completion marker.

    Resumes after the last finished batch; ``max_batches`` bounds how many are
    merged in this run.  Returns the batches merged now.
    """
    finished = set(merged_batches(spark, state_dir))
    merged = []
    for b in order:
        if b in finished:
            continue
        if max_batches is not None and len(merged) >= max_batches:
            break
        merge_batch(spark, lines, b, state_dir, grain, on_step)
        merged.append(b)
    return merged


def run_first_arrivals(spark: SparkSession, landing_dir: str, state_dir: str, out_dir: str, on_batch=None) -> None:
    """Takes newly landed lines and stores each distinct one at its first arrival.

    The stored lines are the only state; those of the times concerned are compared
    with the new ones.  Every micro-batch has a folder of its own, which it
    overwrites if it is repeated after a failure.
    ``on_batch`` is called with a micro-batch's number once it is stored."""

    def store(batch: DataFrame, number: int) -> None:
        fresh = without_known_lines(batch, first_arrivals(batch.sparkSession, out_dir).filter(F.col("batch") < number)) if number else distinct_lines(batch)
        (fresh.select("sheet_id", *LINE_COLUMNS, month_number().alias("month"))
         .write.mode("overwrite").partitionBy("month").parquet(f"{out_dir}/batch={number}"))
        if on_batch:
            on_batch(number)

    query = (line_stream(spark, landing_dir).writeStream.foreachBatch(store)
             .option("checkpointLocation", f"{state_dir}/arrivals-checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def first_arrivals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The distinct lines stored so far, with their micro-batch and month."""
    schema = T.StructType([*LINE_SCHEMA, T.StructField("batch", T.IntegerType()), T.StructField("month", T.IntegerType())])
    return spark.read.schema(schema).parquet(out_dir)
