"""Conversation openings, repeated phrases and whitening against brute force."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.prefix_trie import conversation_turns, prefix_trie, share_openings
from ledgerlens.llm.repeated_phrases import delete_repeated_phrases
from ledgerlens.llm.whitening import fit_whitening, identity_error, leading_eigenpairs, whiten

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_trie(rows):
    """All nodes of the conversations, each block's openings shared first."""
    convs = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        convs.setdefault(conv, []).append((role or "", text or ""))
    convs.pop(None, None)
    members, ends = {}, {}
    for conv, turns in convs.items():
        h = zlib.crc32(str(conv).encode()) % 4
        rebuilt = convs.get(conv - conv % 20, [])[:h] + turns[h:]
        for depth in range(len(rebuilt) + 1):
            members.setdefault(tuple(rebuilt[:depth]), []).append(conv)
        ends.setdefault(tuple(rebuilt), []).append(conv)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    below = lambda node: [node, *(n for child in children.get(node, []) for n in below(child))]
    out = []
    for node, convs_there in members.items():
        tree = below(node)
        saved = sum((len(members[n]) - 1) * len(WORD.findall(n[-1][1])) for n in tree if n)
        digest = hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()
        out.append((min(convs_there), len(node), min(members[node[:-1]]) if node else -1, len(convs_there), len(children.get(node, [])), sum(n not in children for n in tree), saved, digest))
    return sorted(out)


def trie_of(rows):
    found = prefix_trie(share_openings(conversation_turns(rows)))
    return sorted(tuple(-1 if v is None else v for v in row) for row in found.collect())


@pytest.mark.parametrize(("seed", "partitions"), [(1, 1), (2, 3), (3, 16)])
def test_trie_matches_brute_force(spark, seed, partitions):
    # Made-up chat turns from few words, so that conversations share openings of any length.
    pick = random.Random(seed)
    rows = [(conv, turn if pick.random() > 0.05 else None, pick.choice(["user", "bot", None]) if pick.random() < 0.3 else "user", pick.choice(["a", "a b", "", None]) if pick.random() < 0.4 else "hello there")
            for conv in [*range(0, 70), *range(105, 130)] for turn in range(pick.choice([1, 1, 2, 3, 4, 9]))]
    rows += rows[:5] + [(None, 0, "user", "nobody's"), (7, 0, "user", "word " * 30_000)]
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows], "conv_id long, turn long, role string, text string, key string, n long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert trie_of(table) == brute_trie(rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_trie_of_no_conversations(spark):
    assert trie_of(spark.createDataFrame([], "conv_id long, turn long, role string, text string")) == []


def without_repeats(texts, size):
    """Kept words of (key, text) pairs, by comparing every phrase with all before it."""
    seen, out = set(), []
    for _, text in texts:
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - size + 1):
            phrase = tuple(words[i:i + size])
            if phrase in seen:
                gone.update(range(i, i + size))
            seen.add(phrase)
        out.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


@pytest.mark.parametrize(("size", "group", "hot_places", "shard_words"), [(20, 8, 20_000, 200_000), (20, 8, 3, 40), (5, 2, 20_000, 10), (5, 5, 2, 1)])
def test_repeated_phrases_match_brute_force(spark, size, group, hot_places, shard_words):
    pick = random.Random(5)
    prose = lambda n, vocabulary=400: " ".join(f"w{pick.randrange(vocabulary)}" for _ in range(n))
    passages = [prose(n) for n in (20, 23, 60, 200)]
    texts = [None, "", " \n\t ", "x", "Ünï çødé 漢字 🎉", "word " * 3000, "a b " * 500, passages[3], passages[3]]
    texts += ["\n".join(pick.choice([prose(pick.randrange(30)), pick.choice(passages), pick.choice(passages)[20:]]) for _ in range(pick.randrange(6))) for _ in range(60)]
    texts += [prose(300, 3), passages[0].replace(" ", " "), passages[0].upper()]
    rows = [(i if i else None, t, "clash", "clash") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, row string, words string").repartition(5)
    got = delete_repeated_phrases(table, size=size, group=group, hot_places=hot_places, shard_words=shard_words).collect()
    assert [(r.n_words, r.n_removed, r.text) for r in sorted(got, key=lambda r: r.doc_id or 0)] == without_repeats(list(enumerate(texts)), size)


def test_repeated_phrases_of_equal_keys_and_no_rows(spark):
    text = " ".join(map(str, range(30)))
    rows = [(1, text), (1, text), (2, text), (3, "0 " + text), (3, "1 " + text)]
    got = delete_repeated_phrases(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_removed) for r in got) == [(1, 0), (1, 0), (2, 30), (3, 30), (3, 30)]
    assert delete_repeated_phrases(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_eigenpairs_of_equal_and_missing_values():
    pick = np.random.default_rng(1)
    turn = np.linalg.qr(pick.standard_normal((12, 12)))[0]
    for values in (np.arange(12.0, 0, -1), np.repeat([5.0, 2.0, 0.0], 4), np.ones(12), np.zeros(12), 1 + 1e-9 * np.arange(12.0)[::-1]):
        matrix = (turn * values) @ turn.T
        found, vectors = leading_eigenpairs((matrix + matrix.T) / 2, 9)
        assert np.allclose(found, values[values > 0][:9], rtol=1e-12)
        assert np.abs(vectors @ vectors.T - np.eye(len(found))).max(initial=0) < 1e-12
        assert np.abs(vectors @ matrix - found[:, None] * vectors).max(initial=0) < 1e-12


def test_whitening_matches_plain_arithmetic(spark):
    pick = np.random.default_rng(2)
    good = (pick.standard_normal((300, 6)) @ pick.standard_normal((6, 6)) + 3).astype(np.float32).tolist()
    good[7] = good[8]
    odd = [None, [None, *good[0][1:]], [float("nan"), *good[0][1:]], [float("inf"), *good[0][1:]]]
    rows = [(i, v, "clash") for i, v in enumerate(good + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened string").repartition(4)
    model = fit_whitening(table, components=4)
    got = {r.vec_id: r for r in whiten(table, model).collect()}
    x = np.floor(64 * np.array(good)).astype(np.int64) + 1_000_000
    assert sorted(got) == list(range(300)) and model.n == 300 and model.sums.tolist() == x.sum(axis=0).tolist()
    assert [int(got[i].deviation) for i in range(300)] == [sum((300 * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0), strict=True)) for row in x]
    covariance = np.cov(x.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    want = (x - x.mean(axis=0)) @ axes[:, :-5:-1] / np.sqrt(values[:-5:-1])
    have = np.array([got[i].whitened for i in range(300)])
    assert np.allclose(np.abs(have), np.abs(want), atol=1e-7) and np.allclose(model.values / model.trace, values[:-5:-1] / values.sum())
    assert identity_error(table, model) < 1e-9


def test_whitening_of_equal_large_or_no_vectors(spark):
    def whitened(vectors):
        table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
        model = fit_whitening(table)
        return model, identity_error(table, model), whiten(table, model).orderBy("vec_id").collect()

    model, error, rows = whitened([[1.0, 2.0]] * 3)
    assert len(model.values) == 0 and error == 0.0 and [(r.whitened, r.deviation) for r in rows] == [([], 0)] * 3
    model, error, rows = whitened([[0.0, 0.0], [2.0 ** 29, 0.0]])
    assert error < 1e-9 and [abs(r.whitened[0]) for r in rows] == [1.0, 1.0] and rows[0].deviation == 2 ** 70
    assert whitened([])[2] == []
    with pytest.raises(ValueError, match="one length"):
        whitened([[1.0], [1.0, 2.0]])
