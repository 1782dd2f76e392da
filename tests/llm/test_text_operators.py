"""Text operators against brute force on small made-up documents."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import decontaminate
from ledgerlens.llm.components import components
from ledgerlens.llm.decontaminate import find_benchmark_text
from ledgerlens.llm.line_overlap import delete_repeats, patience
from ledgerlens.llm.personal_data import find_personal_data, luhn, mod97, spans_in
from ledgerlens.llm.quality import fit_quality
from ledgerlens.llm.simhash import near_duplicates
from ledgerlens.llm.toxicity import fit_toxicity, swap_terms

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD = [None, "", " \n\t ", "x", "Ünï çødé 漢字 🎉", "a" * 50_000, "word " * 30_000]


def table(spark, texts, start=0):
    """Documents with a column whose name the operators also use inside."""
    rows = [(start + i, t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


def prose(seed, n, vocabulary=300):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(vocabulary)}" for _ in range(n))


@pytest.mark.parametrize("block_bytes", [1, 100, 8 << 20])
def test_benchmark_words_match_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
    items = [("1", prose(1, 30)), ("2", prose(2, 10)), ("3", "Solo phrase"), ("3", prose(1, 15)), (None, prose(4, 12)), ("5", None), ("6", "")]
    texts = [*ODD, prose(1, 30).upper(), prose(9, 50) + " " + prose(2, 10) + "! " + prose(8, 700), "a solo, PHRASE here", prose(4, 12), prose(2, 9), prose(1, 30) * 2]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = {r.doc_id: r for r in find_benchmark_text(table(spark, texts), benchmark).collect()}
    split = lambda t: WORDS.findall((t or "").translate(LOWER))
    for i, text in enumerate(texts):
        words, hit, names = split(text), set(), set()
        for name, item in items:
            of = split(item)
            n = min(10, len(of))
            for k in range(len(of) - n + 1 if of else 0):
                for at in range(len(words) - n + 1):
                    if words[at:at + n] == of[k:k + n]:
                        hit.update(range(at, at + n))
                        names |= {name} - {None}
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(words), len(hit), sorted(names)), i


def test_empty_tables(spark):
    none = table(spark, [])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert find_benchmark_text(none, benchmark).count() == near_duplicates(none).count() == delete_repeats(none).count() == find_personal_data(none).count() == 0
    for fit in (fit_quality, fit_toxicity):
        assert fit(none, labels).score(none).count() == 0
        assert {r.score for r in fit(table(spark, ODD), labels).score(table(spark, ODD)).collect()} == {0.5}


def test_near_duplicates_collect_no_side_of_a_join(spark):
    # Made-up texts, few enough that Spark would broadcast them if it were free to.
    found = near_duplicates(table(spark, [prose(i % 40, 60) for i in range(80)]))
    assert len(found.collect()) == 80
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicates_match_brute_force(spark):
    base = prose(3, 400)
    texts = [*ODD, base, base, base.upper(), *[base.replace(f"w{i} ", "new ", 1) for i in range(40)], *[prose(i, 60) for i in range(20, 60)]]
    docs = table(spark, texts)
    got = {r.doc_id: (r.fingerprint & (1 << 64) - 1, r.component) for r in near_duplicates(docs).collect()}
    # Shingle hashes by Spark's own XXH64 (seed 42).
    shingles = [(i, " ".join(w[k:k + 3])) for i, t in enumerate(texts) if (w := re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER))) for k in range(max(1, len(w) - 2))]
    hashed = spark.createDataFrame(shingles, "i int, s string").select("i", F.xxhash64("s").alias("h")).toPandas()
    for i in range(len(texts)):
        h = hashed.h[hashed.i == i].to_numpy().view(np.uint64)
        assert got[i][0] == sum(1 << b for b in range(64) if 2 * int((h >> np.uint64(b) & np.uint64(1)).sum()) > len(h))
    group = {i: i for i in got}
    for _ in got:
        for i in got:
            group[i] = min(group[j] for j in got if (got[i][0] ^ got[j][0]).bit_count() <= 2)
    assert {i: c for i, (_, c) in got.items()} == group


def test_components_of_a_long_chain(spark):
    edges = spark.range(60).select("id", (F.col("id") + 1).alias("next")).union(spark.range(100, 103).select("id", F.lit(100).cast("long")))
    got = {r.node: r.component for r in components(edges).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 103)}


def test_repeated_passages_leave_the_later_document(spark):
    passage = [prose(i, 20) for i in (70, 71, 72)]
    texts = ["\n".join(["own line one", *passage]), "\n".join([*passage, "mine only"]), "own line one\nother", None, "", "\n".join(passage)]
    got = {r.doc_id: r for r in delete_repeats(table(spark, texts)).collect()}
    assert [got[i].text for i in range(6)] == [texts[0], "mine only", texts[2], None, "", ""]
    assert got[1].removed == [0, 1, 2]


def test_passage_of_short_lines_with_different_first_holders(spark):
    short = [prose(i, 8) for i in range(80, 87)]
    got = {r.doc_id: r.removed for r in delete_repeats(table(spark, [*short, "\n".join(short), "\n".join(["mine", *short])])).collect()}
    assert got == {**{i: [] for i in range(8)}, 8: list(range(1, 8))}


def test_passages_in_any_order_and_number(spark):
    a, b = ("\n".join(prose(i, 20) for i in seeds) for seeds in ((90, 91, 92), (93, 94, 95)))
    got = {r.doc_id: r.text for r in delete_repeats(table(spark, [f"{a}\n{b}\nx\n{b}", f"{b}\n{a}", f"y\n{b}\nz"])).collect()}
    assert got[1] == "" and got[2] == "y\nz"


def test_patience_aligns_common_lines():
    assert patience([1, 2, 3, 9, 4], [7, 1, 2, 8, 3, 4]) == [0, 1, 2, 4]
    assert patience([1, 1, 1], [1, 1]) == [0, 1]
    assert patience([5, 6], [7]) == patience([], [1]) == []


def test_personal_data_matches_plain_patterns(spark):
    # Made-up addresses and numbers; the card passes Luhn's check, the account mod 97.
    texts = [*ODD, "mail a.b@c.de_f@g.hi, x@y no", "4111 1111 1111 1111 and 4111 1111 1111 1112", "ip 10.0.0.1 1.2.3.4.5.6.7.8 999.1.1.1", "+49 (30) 1234-567 +1", "🎉 DE89 3704 0044 0532 0130 00",
             "call 555-123-4567", "ref 555-123-4567", "1" * 50_000, "1." * 20_000, "a@" * 20_000, "0" * 50_000 + "1.1.1.1"]
    digits = lambda s: re.sub("[^0-9]", "", s)
    plain = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True), "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))), "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15)}
    for row in find_personal_data(table(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        if len(text) < 10_000:  # the plain patterns take quadratic time
            want = [(k, m.start(), m.end()) for k, (p, fits) in plain.items() for m in re.finditer(p, text) if fits(m[0])]
            assert [(s["kind"], s["start"], s["end"]) for s in row.spans if s["kind"] in plain] == want
    found = {r.doc_id: [s["kind"] for s in r.spans] for r in find_personal_data(table(spark, texts)).collect()}
    assert found[11] == ["iban"] and found[12] == ["local_phone"] and found[13] == [] and found[len(texts) - 1] == ["ip"]
    assert mod97("DE89370400440532013000") and not mod97("DE88370400440532013000")


def test_account_numbers_end_where_their_country_says():
    # Made-up texts around example numbers that pass mod 97.
    german, british = "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"
    for text, want in ((f"IBAN {german} BIC COBADEFFXXX", [german]), (f"{german} 100 EUR", [german]), (f"{british} {german} AND {british} 7", [british, german, british]),
                       (f"AB12 {german} X", [german]), (f"{german}9", []), ("DE88370400440532013000 100 EUR", [])):
        assert [text[s["start"]:s["end"]] for s in spans_in(text) if s["kind"] == "iban"] == want


def test_secrets_look_random_and_stand_near_a_word_for_them():
    # Made-up tokens.
    token = "9b0b3c6a43eb78aa99cbd7049c572391524f37a8"
    found = lambda text: [text[s["start"]:s["end"]] for s in spans_in(text) if s["kind"] == "secret"]
    assert found(f'a token = "{token}" b') == found(f"API_KEY: {token}") == [token]
    for text in (f"commit {token}", "token = " + "ab1" * 20, "password: international-standard-committee", f"token {token[:19]}", "token " + "a" * 50_000):
        assert found(text) == []


def test_identity_terms_do_not_carry_toxicity(spark):
    # Made-up sentences: in the training rows one group appears mostly in insults.
    texts, toxic = [], []
    for i in range(600):
        group = "hindus" if (i % 10 < 8) == (i % 2 == 0) else "christians"
        texts.append(f"{prose(i, 12)} {group} {'vilewort' if i % 2 == 0 else 'kindwort'}")
        toxic.append(1 - i % 2)
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    neutral = table(spark, ["hindus meet today", "christians meet today", "vilewort", "kindwort"])
    gaps = []
    for fairness in (0.0, 20.0):
        s = {r.doc_id: r.score for r in fit_toxicity(table(spark, texts), labels, fairness=fairness).score(neutral).collect()}
        assert s[2] > 0.5 > s[3]
        gaps.append(abs(s[0] - s[1]))
    assert gaps[1] < 0.5 * gaps[0]
    assert swap_terms("Muslims and women") == "jews and men"


@pytest.mark.parametrize(("fit", "label", "folds", "fold", "least"), [(fit_quality, "quality", 4, 2, 0.95), (fit_toxicity, "toxic", 5, 0, 0.95)])
def test_held_out_accuracy(spark, root, fit, label, folds, fold, least):
    docs, labels = (spark.read.parquet(f"{root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % folds == fold
    scores = fit(docs, labels.where(~held_out)).score(docs).join(labels.where(held_out), "doc_id")
    assert scores.select(F.avg(((F.col("score") >= 0.5) == (F.col(label) == 1)).cast("int"))).first()[0] >= least


def test_copies_with_very_many_lines(spark):
    lines = [f"line {i} of a text that is far longer than most" for i in range(200_000)]
    texts = ["\n".join(lines), "\n".join(["new", *lines, "", "end"])]
    got = {r.doc_id: (r.text, r.n_lines, len(r.removed)) for r in delete_repeats(table(spark, texts)).collect()}
    assert got == {0: (texts[0], 200_000, 0), 1: ("new\n\nend", 200_003, 200_000)}
