"""How likely customers are to buy soon, learnt from how they bought before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.lines import sale_lines

RECENT_DAYS = (90, 180, 365)


def _months_before(day: dt.date, months: int) -> dt.date:
    number = day.year * 12 + day.month - 1 - months
    return dt.date(number // 12, number % 12 + 1, day.day)


def buying_habits(days: DataFrame, dates: list[dt.date], months: int) -> DataFrame:
    """Measures of each customer as known on each of the ``dates``, and whether it
    bought in the ``months`` from then on.  ``days`` has a row for each customer and
    day of purchase.  Customers without a purchase before a date have no row for it."""
    as_of = F.explode(F.array(*[F.lit(d) for d in dates])).alias("as_of")
    since = F.datediff("as_of", "day")
    known = days.select("customer_id", "day", as_of).groupBy("customer_id", "as_of").agg(
        F.min(F.when(since > 0, since)).alias("last"), F.max(F.when(since > 0, since)).alias("first"),
        F.count_if(since > 0).alias("n"), *[F.count_if(since.between(1, w)).alias(f"n{w}") for w in RECENT_DAYS],
        F.max((since <= 0) & (F.col("day") < F.add_months("as_of", months))).alias("bought"))
    # Purchases a day, as though the customer had been watched for 30 days more: one
    # purchase yesterday is no daily habit.
    rate = F.col("n") / (F.col("first") + 30)
    return known.filter(F.col("n") > 0).select(
        "customer_id", "as_of", "bought", F.log1p("last").alias("recency"), rate.alias("rate"),
        F.log1p(F.col("last") * rate).alias("missed"), *[F.log1p(f"n{w}").alias(f"recent_{w}") for w in RECENT_DAYS])


MEASURES = ["recency", "rate", "missed", *[f"recent_{w}" for w in RECENT_DAYS]]


def _model(examples: DataFrame) -> tuple[LogisticRegression | None, Column]:
    """The fitted model and its probability; without examples of both outcomes, no
    model and the share of buyers, drawn towards one half."""
    seen = examples.agg(F.count(F.lit(1)).alias("n"), F.count_if("bought").alias("buyers")).first()
    if 0 < seen["buyers"] < seen["n"]:
        fitted = LogisticRegression(labelCol="label", regParam=0.01).fit(examples.withColumn("label", F.col("bought").cast("double")))
        return fitted, vector_to_array("probability")[1]
    return None, F.lit((seen["buyers"] + 1) / (seen["n"] + 2))


def purchase_prediction(kept: DataFrame, rfm_by_id: DataFrame, date: dt.date, months: int = 3,
                        training_months: int = 16) -> DataFrame:
    """The chance that each customer buys in the ``months`` from ``date`` on, and
    whether it did.

    A logistic regression learns from the first days of the preceding
    ``training_months`` months whose outcome was known by ``date``, so later lines
    change no prediction.  Probabilities have six digits, as further ones depend on
    the order in which Spark adds up."""
    days = sale_lines(kept).filter(F.col("customer_id").isNotNull()).select("customer_id", "day").distinct()
    assemble = VectorAssembler(inputCols=MEASURES, outputCol="features").transform
    past = [_months_before(date, months + i) for i in range(training_months)]
    model, probability = _model(assemble(buying_habits(days.filter(F.col("day") < F.lit(date)), past, months)))
    current = assemble(buying_habits(days, [date], months))
    scored = current if model is None else model.transform(current)
    return scored.join(rfm_by_id.select("customer_id", "customer_key"), "customer_id").select(
        "customer_key", F.round(probability, 6).alias("buy_probability"), "bought")
