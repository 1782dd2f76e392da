"""The operators applied to whole tables of a data folder.

Every function takes the session and a folder with the Parquet tables
``documents``, ``labels``, ``benchmark``, ``pages``, ``embeddings`` and
``conversations``, and returns one row per document, page, neighbour, component
of a vector or shared opening.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.decontaminate import find_benchmark_text
from ledgerlens.llm.line_overlap import delete_repeats
from ledgerlens.llm.mixing import draw_documents
from ledgerlens.llm.neighbours import nearest
from ledgerlens.llm.personal_data import find_personal_data
from ledgerlens.llm.prefix_trie import conversation_turns, prefix_trie, share_openings
from ledgerlens.llm.quality import fit_quality
from ledgerlens.llm.repeated_phrases import delete_repeated_phrases
from ledgerlens.llm.simhash import near_duplicates
from ledgerlens.llm.token_files import read_tokens, write_tokens
from ledgerlens.llm.toxicity import fit_toxicity
from ledgerlens.llm.url_rules import judge_urls
from ledgerlens.llm.whitening import fit_whitening, identity_error, whiten
from ledgerlens.session import ensure_checkpoint_dir, scratch_path, table_path

TOKENIZER_FILE = "word_bpe_49k.json"
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
#: Rules for URLs: host and path.
ALLOWED = (("org", "/"), ("com", "/fr/"))
BLOCKED = (("example.org", "/es/"), ("example.org", "/en/1"), ("com", "/de/"))
#: Sites that are blocked where no rule fits.
BLOCKED_SITES = ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")
BLOCKED_HOSTS = tuple(f"{site}.example.{top}" for site in BLOCKED_SITES for top in ("com", "net", "org"))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(table_path(data_dir, name))


def _fold(folds: int) -> Column:
    """A document's fold, from a checksum of its number as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def tokenizer_text(folder: str | None = None) -> str:
    """The tokenizer's file, from ``folder`` or else from $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; fold 2 of 4 is held out from the labels."""
    docs, held_out = _table(spark, data_dir, "documents"), _fold(4) == 2
    model = fit_quality(docs, _table(spark, data_dir, "labels").where(~held_out))
    return model.score(docs).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from every document."""
    drawn = draw_documents(_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, MIX_SHARE)
    taken = F.aggregate("takes", F.lit(0).cast("long"), lambda total, take: total + take["words"])
    return drawn.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "takes")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token files and describes each from them."""
    return tokens_of(_table(spark, data_dir, "documents"))


def tokens_of(docs: DataFrame) -> DataFrame:
    path = scratch_path(docs.sparkSession, "tokens")
    write_tokens(docs, path, tokenizer_text())
    return read_tokens(docs.sparkSession, path, with_ids=False).withColumnRenamed("key", "doc_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by the URL rules and blocked sites."""
    return judge_urls(_table(spark, data_dir, "pages"), ALLOWED, BLOCKED, BLOCKED_HOSTS)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of all vectors for every twentieth."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = find_benchmark_text(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    digest = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    found = near_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; fold 0 of 5 is held out from the labels."""
    docs, held_out = _table(spark, data_dir, "documents"), _fold(5) == 0
    model = fit_toxicity(docs, _table(spark, data_dir, "labels").where(~held_out))
    return model.score(docs).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return delete_repeats(_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document.  The digest and the first counts cover what
    patterns and checksums prove alone; ``spans`` also lists what needs context,
    and ``scores`` how sure each of them is."""
    found = find_personal_data(_table(spark, data_dir, "documents"))
    proven = ("email", "ip", "card", "phone")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, proven), F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*proven))), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), count("secret"), F.col("spans.score").alias("scores"))


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every opening that conversations have once each block of 20 shares some."""
    convs = conversation_turns(_table(spark, data_dir, "conversations")).checkpoint()
    return prefix_trie(share_openings(convs).checkpoint())


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All vectors on the 32 leading components of their covariance."""
    vectors = _table(spark, data_dir, "embeddings")
    model = fit_whitening(vectors)
    rows = whiten(vectors, model).select("vec_id", F.posexplode("whitened").alias("at", "whitened"), F.col("deviation").cast("long").alias("deviation"))
    explained = F.element_at(F.lit((model.values / (model.trace or 1.0)).tolist()).cast("array<double>"), F.col("at") + 1)
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                       explained.alias("explained"), F.lit(identity_error(vectors, model)).alias("identity_error"))


def without_repeated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 20-word phrases that start earlier elsewhere."""
    kept = delete_repeated_phrases(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
