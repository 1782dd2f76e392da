"""Mixing, token files, URL rules and neighbours on small made-up tables."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.id_coder import decode, encode
from ledgerlens.llm.mixing import draw_documents, hypergeometric, mix
from ledgerlens.llm.neighbours import nearest
from ledgerlens.llm.token_files import read_tokens, write_tokens
from ledgerlens.llm.url_rules import judge_urls
from ledgerlens.session import scratch_path


def test_ids_survive_coding():
    random = np.random.default_rng(1)
    for ids in ([], [0], [49407] * 5000, random.integers(0, 1 << 20, 9000), random.zipf(1.4, 30_000) % 50_000):
        ids = np.array(ids, np.int64)
        assert (decode(encode(ids, 1 << 20)) == ids).all()
    data = bytearray(encode(random.integers(0, 100, 5000), 100))
    data[-300] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        decode(bytes(data))


def test_token_files_hold_what_the_tokenizer_gives(spark):
    from tokenizers import Tokenizer

    for name, end in (("word_bpe_49k.json", 2), ("byte_bpe_50k.json", 50256)):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
            text = file.read()
        texts = [None, "", " ", "It's  Ünï\u00a0çode\x1c 42\tΣΑΣ\u0308 e\u0301", "<|endoftext|> a<|endoftext|>b", "one\n\ntwo\r\nthree\x0b", "long " * 9000]
        docs = spark.createDataFrame([(i * 7 % 50, t, i) for i, t in enumerate(texts)], "doc_id long, text string, start int")
        path = scratch_path(spark, "test-tokens")
        write_tokens(docs, path, text, end_id=end, shards=3)
        tokenizer, start = Tokenizer.from_str(text), 0
        for row, (_, t) in zip(read_tokens(spark, path).orderBy("key").collect(), sorted((i * 7 % 50, t or "") for i, t in enumerate(texts)), strict=True):
            ids = [*tokenizer.encode(t, add_special_tokens=False).ids, end]
            assert (row.start, row.n_tokens, row.ids, row.ids_crc32) == (start, len(ids), ids, zlib.crc32(np.array(ids, "<u4")))
            start += len(ids)


def test_mix_reaches_targets(spark):
    rows = [(i, None if i % 50 == 0 else "\n".join(["word"] * (i % 40)), None if i % 7 == 0 else "big" if i % 3 else f"s{i % 4}", "x") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, block string")
    got = draw_documents(docs, (5, 2, 1), 1.5).withColumn("taken", F.aggregate("takes", F.lit(0).cast("long"), lambda a, t: a + t["words"])).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    assert len(got) == 900 and (got.taken <= 2 * got["size"]).all()
    by = got.groupby("source", dropna=False).agg(size=("size", "sum"), source_size=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (by["size"] == by.source_size).all() and (abs(by.taken - by.target) <= 5).all()
    # Share out by weight, again and again, what sources at their limit cannot take.
    left, weights, want = 1.5 * by["size"].sum(), dict(zip(by.index, (5, 2, 1, 5, 2, 1), strict=False)), {}
    open_ = dict(by["size"])
    while full := {s: 2.0 * n for s, n in open_.items() if left * weights[s] / sum(weights[t] for t in open_) > 2 * n}:
        want |= full
        left -= sum(full.values())
        open_ = {s: n for s, n in open_.items() if s not in full}
    want |= {s: left * weights[s] / sum(weights[t] for t in open_) for s in open_}
    assert np.allclose([want[s] for s in by.index], by.target)
    mixed = mix(docs, (5, 2, 1), 1.5)
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(F.regexp_count("text", F.lit("word")))).first()[0] == by.taken.sum()
    assert draw_documents(docs.where("false"), (5, 2, 1)).count() == mix(docs.where("false"), (1,)).count() == 0


def test_mix_takes_whole_documents(spark):
    docs = spark.range(30_000).selectExpr("id as doc_id", "concat_ws(' ', array_repeat(string(id), 20)) as text", "string(id % 2) as source")
    mixed = mix(docs, (2, 1), 0.7003).cache()
    cut = mixed.where(F.regexp_count("text", F.lit("[0-9]+")) < 20).groupBy("source").count().collect()
    assert all(r["count"] == 1 for r in cut) and abs(mixed.select(F.sum(F.regexp_count("text", F.lit("[0-9]+")))).first()[0] - 0.7003 * 600_000) <= 2
    taken = draw_documents(docs, (2, 1), 0.7003).select("doc_id", F.explode("takes.words").alias("words"))
    assert taken.exceptAll(mixed.select("doc_id", F.regexp_count("text", F.lit("[0-9]+")).cast("long"))).count() == 0


def test_hypergeometric_draws(spark):
    n, k, m = (F.lit(x).cast("long") for x in (50, 20, 15))
    got = spark.range(4000).select(hypergeometric(n, k, m, (F.col("id") + 0.5) / 4000).alias("x")).toPandas().x
    assert abs(got.mean() - 6) < 0.05 and abs(got.var() - 15 * 0.4 * 0.6 * 35 / 49) < 0.1


def test_url_rules(spark):
    urls = [None, "", "no scheme", "http://A.example.ORG/es/1?x", "http://example.org/en/10", "http://example.org", "https://x.com/fr/", "ftp://bad.net:80/a", "http://bad.net/a://b", "http://notorg/", "http://org/#/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, [("org", "/"), ("com", "/fr/")], [("example.org", "/es/"), ("example.org", "/en/1")], ["bad.net"]).collect()}
    assert got == {0: ("", "", None, "allow"), 1: ("", "", None, "allow"), 2: ("", "", None, "allow"), 3: ("a.example.org", "/es/1", "example.org/es/", "block"), 4: ("example.org", "/en/10", "example.org/en/1", "block"),
                   5: ("example.org", "", None, "allow"), 6: ("x.com", "/fr/", "com/fr/", "allow"), 7: ("bad.net:80", "/a", None, "allow"), 8: ("bad.net", "/a://b", None, "block"), 9: ("notorg", "/", None, "allow"), 10: ("org", "/", "org/", "allow")}
    assert judge_urls(pages.where("false"), [("org", "/")], []).count() == 0


def test_neighbours_match_brute_force(spark):
    random = np.random.default_rng(3)
    x = random.normal(size=(1500, 8)).round(2)
    x[100:160] = x[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] * 8), (2003, [None] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    exact = nearest(vectors, vectors.where("vec_id % 20 = 0"), relax=1.0).toPandas().sort_values(["query_id", "rank"])
    for q in range(0, 1500, 20):
        scores = np.round((x * x[q]).sum(axis=1), 9)
        scores[q] = -np.inf
        assert exact.vec_id[exact.query_id == q].tolist() == np.lexsort((np.arange(1500), -scores))[:20].tolist()
    few = vectors.where("vec_id < 3")
    assert nearest(few, few).count() == 6 and nearest(few.where("false"), few).count() == 0


def test_neighbours_of_very_different_lengths(spark):
    random = np.random.default_rng(4)
    x = random.normal(size=(2000, 16))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    for longest in (10, 1e10):
        x[7] *= longest
        vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
        got = nearest(vectors, vectors.where("vec_id % 50 = 0")).toPandas().sort_values(["query_id", "rank"])
        for q in range(0, 2000, 50):
            scores = x @ x[q]
            scores[q] = -np.inf
            assert got.vec_id[got.query_id == q].tolist() == np.argsort(-scores)[:20].tolist()
