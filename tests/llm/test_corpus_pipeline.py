"""Stages of the corpus pipeline on small made-up tables."""

from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.llm.queries import MIX_SHARE


def test_mix_stage_reads_the_share_of_the_mix(spark):
    docs = spark.range(2000).selectExpr("id as doc_id", "'one two three' as text", "string(id % 4) as source", "13L as n_chars")
    words = corpus_pipeline.mix_sources(spark, docs, "").select(F.sum(F.size(F.split("text", " ")))).first()[0]
    assert abs(words - MIX_SHARE * 6000) <= 4


def test_stages_tell_rows_with_null_and_repeated_numbers_apart(spark, tmp_path):
    passage, clean, other = (" ".join(f"{c}{i}" for i in range(60)) for c in "pco")
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(1, 0, 1), (2, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    table = lambda *rows: spark.createDataFrame(rows, "doc_id long, text string")
    stage = lambda drop, docs: sorted(map(tuple, drop(spark, docs, str(tmp_path)).collect()), key=str)
    docs = table((None, passage), (None, clean), (3, passage), (3, other))
    assert stage(corpus_pipeline.drop_contaminated, docs) == [(3, other), (None, clean)]
    assert stage(corpus_pipeline.drop_near_duplicates, table((5, clean), (5, clean), (None, clean), (7, clean), (None, other), (None, other))) == [(5, clean), (None, other)]
    toxic = table((1, passage), (2, clean), (None, passage), (None, clean))
    assert stage(corpus_pipeline.drop_toxic, toxic) == [(2, clean), (None, clean)]
