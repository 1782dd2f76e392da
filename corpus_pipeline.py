"""From raw documents to token files for training, in five stages.

Each stage takes the documents that the one before has kept and returns those
it keeps, with the same columns; the last returns where each document lies in
the token files.  ``run`` writes every stage's result to the shared checkpoint
folder and goes on from there, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.decontaminate import find_benchmark_text
from ledgerlens.llm.mixing import mix
from ledgerlens.llm.queries import MIX_SHARE, SOURCE_WEIGHTS, tokens_of
from ledgerlens.llm.simhash import near_duplicates
from ledgerlens.llm.toxicity import fit_toxicity
from ledgerlens.session import scratch_path, table_path


def _with_row(docs: DataFrame) -> DataFrame:
    """Adds ``row``, which tells rows apart also where numbers are null or
    repeated.  It sorts by number, null last; nulls in it equal each other."""
    return docs.withColumn("row", F.struct(F.col("doc_id").isNull().alias("unnumbered"), "doc_id", F.xxhash64("text").alias("text_hash")))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents whose toxicity score is below one half."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    rows = _with_row(docs)
    toxic = fit_toxicity(docs, labels).score(rows, "row").where("score >= 0.5").select("row")
    return rows.join(toxic, "row", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest number of each group, once."""
    rows = _with_row(docs)
    copies = near_duplicates(rows, "row").where("row != component").select("row")
    return rows.join(copies, "row", "left_anti").dropDuplicates(["row"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents without any passage of the benchmark."""
    rows = _with_row(docs)
    found = find_benchmark_text(rows, spark.read.parquet(table_path(sf_dir, "benchmark")), "row")
    return rows.join(found.where("n_hit > 0").select("row"), "row", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and leaves out documents so that sources have their weights."""
    return mix(docs, SOURCE_WEIGHTS, MIX_SHARE).withColumn("n_chars", F.length("text").cast("long"))


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of all documents; returns each one's place in them."""
    return tokens_of(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        path = scratch_path(spark, "stage")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
