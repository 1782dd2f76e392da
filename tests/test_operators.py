"""Small literal inputs for the custom operators and the classification traps.

All rows here are made up for the tests.
"""

import datetime as dt
import hashlib
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens.plans.marts import Marts
from ledgerlens.sources import lines as src
from ledgerlens.functions.text import trim_ws
from ledgerlens.operators import clustering, lines, quality, ranking, reconcile, sales
from ledgerlens.plans import publish
from ledgerlens.sources.lineage import file_lineage
from ledgerlens.sources.lines import LINE_SCHEMA

T0 = dt.datetime(2024, 1, 5, 10, 0)


def _lines(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_trim_strips_unicode_edges(spark):
    df = spark.createDataFrame([("\t abc ",), (" x y\n",), (" ",), (None,)], "s string")
    got = [r[0] for r in df.select(trim_ws("s")).collect()]
    assert got == ["abc", "x y", "", None]


def test_record_types_and_flags(spark):
    rows = [
        (1, "500001", "10001", "MUG", 2, T0, 1.5, 12345.0, "France"),            # sale
        (1, "c500002", "10001", "MUG", -2, T0, 1.5, 12345.0, "France"),          # C return
        (1, "C500003", "POST", "POSTAGE", -1, T0, 20.0, None, "France"),         # service cancel
        (1, "C500004", "10001", "MUG", 3, T0, 1.5, None, "France"),              # C anomaly
        (1, "A500005", "B", "Adjust bad debt", 1, T0, -50.0, None, None),        # A invoice
        (1, "500006", "m", "Manual", 1, T0, 5.0, None, "France"),                # adjustment
        (1, "500007", "gift_0001_20", "voucher", 1, T0, 20.0, None, "France"),   # voucher
        (1, "500008", "10001", "MUG", -4, T0, 1.5, None, "France"),              # uncoded return
        (1, "500009", "10001", "MUG", -4, T0, 0.0, None, "France"),              # uncoded zero
        (1, "500010", "10001", "MUG", 4, T0, -1.0, None, "France"),              # negative price
        (1, "500011", "10001", "MUG", 4, T0, 0.0, None, "France"),               # zero price
        (1, "500012X", "10001", "MUG", 4, T0, 1.0, None, "France"),              # non-numeric
        (1, "500013", "10001", "MUG", 0, T0, 1.0, None, "France"),               # zero qty
        (1, "C500014", "10001", "MUG", -4, T0, 0.0, None, "France"),             # C, zero price
    ]
    k = lines.kept_lines(_lines(spark, rows)).orderBy("invoice").collect()
    types = {r["invoice"]: r["record_type"] for r in k}
    assert types == {
        "500001": "ordinary_merchandise_sale", "c500002": "merchandise_c_return",
        "C500003": "service_cancellation", "C500004": "c_invoice_quantity_anomaly",
        "A500005": "accounting_adjustment_invoice", "500006": "non_sales_adjustment",
        "500007": "gift_voucher", "500008": "uncoded_return_with_value",
        "500009": "uncoded_negative_quantity_zero_or_negative_price",
        "500010": "negative_price_adjustment", "500011": "zero_price_positive_quantity",
        "500012X": "other_zero_or_unclassified", "500013": "other_zero_or_unclassified",
        "C500014": "uncoded_negative_quantity_zero_or_negative_price",
    }
    sale = {r["invoice"] for r in k if r["is_sale"]}
    assert sale == {"500001"}
    assert {r["invoice"] for r in k if r["is_return"]} == {"c500002"}
    assert {r["invoice"] for r in k if r["is_service_return"]} == {"C500003"}
    assert [r["customer_id"] for r in k if r["invoice"] == "500001"] == ["12345"]


def test_repeats_keep_first_sheet_and_whitespace_variants_stay(spark):
    row = ("500001", "10001", "MUG", 2, T0, 1.5, None, "France")
    rows = [(2,) + row, (1,) + row, (1,) + row, (2, "500001 ") + row[1:]]
    k = lines.kept_lines(_lines(spark, rows)).collect()
    assert len(k) == 2
    exact = [r for r in k if r["copies"] == 3][0]
    assert exact["sheet_id"] == 1


def test_running_totals_match_a_sort(spark):
    rng = np.random.default_rng(1)
    vals = rng.integers(0, 50, size=500)
    df = spark.createDataFrame(pd.DataFrame({"k": np.arange(500), "v": vals.astype(float)}))
    out = ranking.running_totals(df, [F.col("v").desc(), F.col("k")], {"cum": F.col("v")}, partitions=7).toPandas()
    ref = pd.DataFrame({"k": np.arange(500), "v": vals.astype(float)}).sort_values(["v", "k"], ascending=[False, True])
    ref["pos"] = np.arange(1, 501)
    ref["cum"] = ref["v"].cumsum()
    m = out.merge(ref, on="k")
    assert (m["_pos"] == m["pos"]).all()
    assert np.allclose(m["cum_x"], m["cum_y"])


def test_average_rank_pct_matches_pandas(spark):
    vals = [5.0, 1.0, 5.0, 3.0, 5.0, 2.0, 2.0, 9.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i long, v double")
    got = ranking.average_rank_pct(df, "v", "p", partitions=3).toPandas().sort_values("i")
    want = pd.Series(vals).rank(pct=True).to_numpy()
    assert np.allclose(got["p"].to_numpy(), want)


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    g = rng.integers(0, 3, size=301)
    v = rng.integers(0, 40, size=301).astype(float)
    df = spark.createDataFrame(pd.DataFrame({"g": g, "v": v}))
    got = ranking.exact_quantiles(df, "v", {"med": 0.5, "p75": 0.75}, "g", partitions=5).toPandas()
    for _, r in got.iterrows():
        sel = v[g == r["g"]]
        assert math.isclose(r["med"], np.quantile(sel, 0.5))
        assert math.isclose(r["p75"], np.quantile(sel, 0.75))
    allq = ranking.exact_quantiles(df, "v", {"med": 0.5}, None, partitions=4).first()["med"]
    assert math.isclose(allq, np.median(v))


def _brute_silhouette(x, lab):
    n = len(x)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    s = np.zeros(n)
    for i in range(n):
        own = lab == lab[i]
        if own.sum() <= 1:
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s[i] = (b - a) / max(a, b)
    return s


def test_silhouette_exact_when_reference_holds_all(spark):
    rng = np.random.default_rng(7)
    x = np.vstack([rng.normal(c, 0.7, size=(40, 3)) for c in (0, 3, 6)])
    lab = np.repeat([0, 1, 2], 40)
    lab[5] = 1
    pdf = pd.DataFrame({"customer_key": [f"C{i:05d}" for i in range(120)], "label": lab,
                        "f_recency": x[:, 0], "f_frequency": x[:, 1], "f_monetary": x[:, 2]})
    pts = spark.createDataFrame(pdf)
    sizes = pdf.groupby("label").size().to_dict()
    got = clustering.silhouette_points(pts, pdf, {int(k): int(v) for k, v in sizes.items()}).toPandas()
    got = got.set_index("customer_key").loc[pdf["customer_key"], "silhouette"].to_numpy()
    assert np.allclose(got, _brute_silhouette(x, lab))


def test_adjusted_rand_index(spark):
    a = [0, 0, 0, 1, 1, 1, 2, 2, 2, 2]
    b = [1, 1, 0, 0, 0, 2, 2, 2, 2, 1]
    df = spark.createDataFrame(list(zip(a, b)), "a int, b int")
    # Reference value from the pair-counting formula done by hand in NumPy.
    from itertools import combinations
    pairs = list(combinations(range(10), 2))
    same_a = np.array([a[i] == a[j] for i, j in pairs])
    same_b = np.array([b[i] == b[j] for i, j in pairs])
    index = (same_a & same_b).sum()
    expected = same_a.sum() * same_b.sum() / len(pairs)
    maximum = (same_a.sum() + same_b.sum()) / 2
    assert math.isclose(clustering.adjusted_rand_index(df, "a", "b"), (index - expected) / (maximum - expected))
    same = spark.createDataFrame(list(zip(a, a)), "a int, b int")
    assert clustering.adjusted_rand_index(same, "a", "b") == 1.0


def test_reconciliation_blocks_on_failure(spark):
    checks = spark.createDataFrame([("gross_vs_orders", 1.0, 2.0, False, True), ("x", 1.0, 1.0, True, True)],
                                   "check_name string, lhs double, rhs double, ok boolean, blocking boolean")
    with pytest.raises(reconcile.ReconciliationError):
        reconcile.enforce(checks)


def test_contract_check_blocks_missing_column(spark):
    tables = {name: spark.createDataFrame([], "x int") for name in publish.REQUIRED_COLUMNS}
    check = publish.contract_check(spark, tables)
    assert check.filter(~F.col("present")).count() == sum(len(v) for v in publish.REQUIRED_COLUMNS.values())
    with pytest.raises(publish.ContractError):
        publish.enforce_contract(check)


def test_missing_required_field_fails_the_run(spark):
    from ledgerlens.sources.lines import require_fields
    bad = _lines(spark, [(1, "500001", "10001", "MUG", 2, None, 1.5, None, "France")])
    with pytest.raises(Exception):
        require_fields(bad).collect()


def test_scaled_features_have_unit_population_deviation(spark):
    rfm = spark.createDataFrame([(f"C{i:05d}", i % 7, i % 3 + 1, float(i * 13 % 29 + 1)) for i in range(50)],
                                "customer_key string, recency long, frequency_orders long, monetary_value double")
    f = clustering.scaled_features(rfm).toPandas()
    for c in clustering.FEATURES:
        assert abs(f[c].mean()) < 1e-9
        assert abs(f[c].std(ddof=0) - 1) < 1e-9


def _numpy_best_cost(x, k, starts=60, seed=0):
    rng = np.random.default_rng(seed)
    best = np.inf
    for _ in range(starts):
        c = x[rng.choice(len(x), k, replace=False)]
        for _ in range(100):
            lab = ((x[:, None, :] - c[None]) ** 2).sum(2).argmin(1)
            new = np.array([x[lab == j].mean(0) if (lab == j).any() else c[j] for j in range(k)])
            if np.allclose(new, c):
                break
            c = new
        best = min(best, ((x - c[lab]) ** 2).sum())
    return best


@pytest.mark.parametrize("coreset", [20_000, 100])
def test_multi_start_kmeans_reaches_best_cost(spark, coreset):
    from ledgerlens.operators.kmeans import MultiStartKMeans
    rng = np.random.default_rng(11)
    x = np.vstack([rng.normal(c, 0.6, size=(60, 3)) for c in ((0, 0, 0), (3, 0, 1), (0, 4, 2), (5, 5, 5))])
    pdf = pd.DataFrame({"customer_key": [f"C{i:05d}" for i in range(len(x))],
                        "f_recency": x[:, 0], "f_frequency": x[:, 1], "f_monetary": x[:, 2]})
    model = MultiStartKMeans(spark.createDataFrame(pdf), "customer_key", list(clustering.FEATURES), coreset=coreset)
    points, weights = model.coreset()
    assert len(points) == len(x) if coreset > len(x) else len(points) < 150 and abs(weights.sum() / len(x) - 1) < 0.3
    (cost, centres), (_, one) = model.fit_best([(4, list(range(42, 52))), (1, [1])], max_iter=50, tol=1e-8)
    assert np.allclose(one, [x.mean(axis=0)])
    assert cost <= _numpy_best_cost(x, 4) * 1.01
    # The reported cost is the sum of squared distances to the returned centres.
    lab = ((x[:, None, :] - centres[None]) ** 2).sum(2).argmin(1)
    assert math.isclose(cost, ((x - centres[lab]) ** 2).sum(), rel_tol=1e-9)


def test_formatting_helpers(spark):
    from ledgerlens.functions import fmt
    df = spark.createDataFrame([(1234567.0, 0.1234), (-45600.0, -0.05), (980.4, None), (None, 0.0)],
                               "v double, p double")
    got = df.select(fmt.money(F.col("v")).alias("m"), fmt.percent(F.col("p"), signed=True).alias("p")).collect()
    assert [r["m"] for r in got] == ["£1.23M", "-£45.6K", "£980", "—"]
    assert [r["p"] for r in got] == ["+12.3%", "-5.0%", "—", "0.0%"]


def test_empty_input_is_refused(spark):
    with pytest.raises(publish.InputError):
        publish.require_rows(spark.createDataFrame([], LINE_SCHEMA), "invoice_lines")
    nan = spark.createDataFrame([(1.0,), (float("nan"),)], "x double")
    with pytest.raises(publish.InputError):
        publish.require_finite(nan, ["x"], "scores")


def test_ingest_checks_delivered_headers(spark):
    from ledgerlens.sources.lines import BATCH_SCHEMA, SOURCE_HEADERS, check_headers
    good = spark.createDataFrame([(1, "s", "f", T0, "x", list(SOURCE_HEADERS))], BATCH_SCHEMA)
    check_headers(good)
    bad = spark.createDataFrame([(1, "s", "f", T0, "x", list(SOURCE_HEADERS)[:-1] + ["Land"])], BATCH_SCHEMA)
    with pytest.raises(ValueError):
        check_headers(bad)


def test_csv_delivery_maps_headers(spark, tmp_path):
    from ledgerlens.sources.lines import read_delivered_csv, require_fields
    # A made-up two-line export with the shop's source headers.
    p = tmp_path / "batch.csv"
    p.write_text("Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\n"
                 "500001,10001,MUG,2,2024-01-05 10:00:00,1.5,12345.0,France\n"
                 "500002,10002,CUP,x,2024-01-05 10:00:00,1.5,,France\n")
    df = read_delivered_csv(spark, str(p), 3)
    assert df.columns[:3] == ["sheet_id", "invoice", "stock_code"]
    with pytest.raises(Exception):
        require_fields(df).collect()
    assert require_fields(df.filter(F.col("invoice") == "500001")).count() == 1


def test_running_totals_match_a_sorted_table(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"k": np.arange(300), "v": rng.integers(0, 20, size=300).astype(float)})
    df = spark.createDataFrame(pdf)
    order = [F.col("v").desc(), F.col("k")]
    want = pdf.sort_values(["v", "k"], ascending=[False, True])
    for partitions in (0, 1, 5, 400):
        got = ranking.running_totals(df, order, {"cum": F.col("v")}, partitions).toPandas().sort_values("_pos")
        assert got["_pos"].tolist() == list(range(1, 301))
        assert got["k"].tolist() == want["k"].tolist()
        assert np.allclose(got["cum"], want["v"].cumsum())


def test_file_hashes_match_hashlib(spark, tmp_path):
    contents = {"a.parquet": b"", "b.bin": b"x" * 3000, "c d%20é.parquet": bytes(range(256)) * 40}
    for name, data in contents.items():
        (tmp_path / name).write_bytes(data)
    want = {name: (len(data), hashlib.sha256(data).hexdigest()) for name, data in contents.items() if data}
    for whole_bytes in (1 << 30, 3000, -1):  # all at once, the longest in chunks, all in chunks
        rows = file_lineage(spark, [str(tmp_path)], whole_bytes).collect()
        assert {r.file_path.rsplit("/", 1)[1]: (r.size_bytes, r.sha256) for r in rows} == want


def test_files_at_one_place_are_told_apart(spark):
    """Equal lines at the same position of two files: the first file's is kept."""
    line = _lines(spark, [(1, "1", "a", None, 1, T0, 1.0, None, None)])
    places = spark.createDataFrame([(f"file:/{name}", at) for name in "ba" for at in (0, 1)], "line_file string, line_pos long")
    assert [r.is_duplicate for r in lines.classify_lines(line.crossJoin(places)).orderBy("is_duplicate").collect()] == [False, True, True, True]


def test_schema_of_the_first_batch_is_recorded(spark, root, tmp_path):
    from ledgerlens.sources.lines import batches_at, lines_at, record_schema
    record_schema(batches_at(spark, f"{root}/sf0.001"), lines_at(spark, f"{root}/sf0.001"), str(tmp_path / "schema"))
    found = [tuple(r) for r in spark.read.parquet(str(tmp_path / "schema")).collect()]
    assert len(found) == 8 and ("Customer ID", "customer_id", "double") in found


def test_paths_as_pyarrow_opens_them():
    from ledgerlens.sources.lineage import arrow_uri
    assert [arrow_uri(p) for p in ("s3a://shop/a b.parquet", "file:/x/ü", "hdfs://n:1/s3a:")] == ["s3://shop/a%20b.parquet", "file:/x/%C3%BC", "hdfs://n:1/s3a:"]


def test_the_product_class_repeats_no_conversion(spark):
    """A generator computes each part of its expression anew, so it gets the texts in upper case."""
    plan = lines.normalise(_lines(spark, []))._jdf.queryExecution().optimizedPlan().toString()
    generators = [row for row in plan.splitlines() if "Generate" in row]
    assert generators and not any("upper(" in row for row in generators)


def test_the_line_fact_is_stored_outside_memory(spark, root):
    """Tables read the columns that they need from files; no line is held in memory."""
    kept = Marts(spark, f"{root}/sf0.001").kept
    assert not kept.storageLevel.useMemory and kept.inputFiles()
    raw = src.lines_at(spark, f"{root}/sf0.001")
    assert kept.count() == raw.drop("sheet_id").distinct().count()


def test_cube_counts_orders_and_customers_once_in_every_row(spark):
    """An order over two months, markets and products; one line names no customer or market."""
    later = T0 + dt.timedelta(days=40)
    raw = _lines(spark, [
        (1, "500001", "10001", "MUG", 2, T0, 1.5, 12345.0, "France"),
        (1, "500001", "10001", "MUG", 1, later, 1.5, 12345.0, "Spain"),
        (1, "500001", "10002", "CUP", 1, later, 2.0, 12345.0, "France"),
        (1, "500002", "10001", "MUG", 4, T0, 1.5, None, None),
    ])
    needed = ("month", "country", "stock_code", "invoice", "customer_id", "line_value", "quantity", "is_sale")
    kept = Marts(spark, "", raw=raw, columns=needed).kept
    assert tuple(kept.columns) == needed
    rows = {(r.month, r.country, r.stock_code, r.all_countries): (r.sales_lines, r.sales_orders, r.sales_customers)
            for r in sales.sales_cube(kept).collect()}
    assert rows[None, None, None, True] == (4, 2, 1)
    assert rows[None, None, "10001", True] == (3, 2, 1)
    assert rows["2024-01", None, "10001", True] == (2, 2, 1)
    assert rows["2024-01", None, "10001", False] == (1, 1, 0)
    assert rows[None, "France", None, False] == (2, 1, 1)
    assert rows[None, None, None, False] == (1, 1, 0)


def test_lines_are_dealt_before_copies_are_combined(spark):
    """Combined first, nearly all lines of an input split would stay in memory."""
    raw = _lines(spark, [(1, "1", "a", None, 1, T0, 1.0, None, None)] * 2)
    for job in (lines.distinct_lines, quality.per_sheet_patterns, lines.classify_lines):
        plan = job(raw)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1 and "Join" not in plan
        assert "Aggregate" not in plan.split("Exchange")[1]
