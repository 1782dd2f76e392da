"""Arrival-order jobs equal the batch marts; restarts neither lose nor repeat."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.lines import distinct_lines, kept_lines
from ledgerlens.plans import jobs
from ledgerlens.session import scratch_path
from ledgerlens.sources import lines as src
from ledgerlens.streaming import incremental, refresh
from tests.compare import assert_same_rows
from ledgerlens.operators import sales, sales_sql


def _rows(df, order):
    return sorted(tuple(r) for r in df.orderBy(*order).collect())


@pytest.fixture(scope="module")
def small(root):
    return f"{root}/sf0.01"


def test_stream_daily_equals_batch(spark, small):
    assert_same_rows(jobs.stream_daily_sales(spark, small), small, sales_sql.DAILY_SALES_SQL)


def test_incremental_daily_equals_batch(spark, small):
    assert_same_rows(jobs.incremental_batch_merge(spark, small), small, sales_sql.DAILY_SALES_SQL)


def test_restart_monthly_equals_batch(spark, small):
    assert_same_rows(jobs.restart_after_stop(spark, small), small, sales_sql.MONTHLY_SALES_SQL)


def test_stream_dedup_keeps_first_arrival(spark, small):
    got = jobs.stream_dedup_lines(spark, small)
    want = distinct_lines(src.lines_at(spark, small)).drop("copies")
    assert got.count() == want.count()
    cols = list(src.LINE_COLUMNS)
    diff = got.select("sheet_id", *cols).exceptAll(want.select("sheet_id", *cols))
    assert diff.count() == 0


def test_hourly_windows_cover_every_sale_line(spark, small):
    hours = jobs.stream_hourly_windows(spark, small)
    daily = jobs.daily_sales(spark, small)
    assert hours.agg(F.sum("sales_lines")).first()[0] == daily.agg(F.sum("sales_lines")).first()[0]
    assert abs(hours.agg(F.sum("sales_revenue")).first()[0] - daily.agg(F.sum("sales_revenue")).first()[0]) < 1e-6


class Stop(Exception):
    pass


def marts_of(kept):
    orders = sales.order_facts(kept)
    return {
        "order_facts": orders, "daily_sales": sales.daily_sales(kept), "monthly_sales": sales.monthly_sales(kept),
        "product_sales": sales.product_sales(kept), "product_monthly": sales.product_monthly(kept),
        "country_sales": sales.country_sales(kept, orders), "country_monthly": sales.country_monthly(kept),
        "returns_by_product": sales.returns_by(kept, "stock_code"), "returns_by_country": sales.returns_by(kept, "country"),
    }


def keyed(name, rows):
    return {tuple(r[k] for k in refresh.KEYS[name]): r.asDict() for r in rows.collect()}


def check_stored_tables(spark, state, lines, batches):
    """The stored tables equal the marts of all lines of ``batches``."""
    kept = kept_lines(lines.filter(F.col("sheet_id").isin(batches))).persist()
    stored = refresh.State(spark, state)
    assert stored.merged == batches
    found = {name: keyed(name, stored.table(name)) for name in refresh.KEYS}
    assert found == {name: keyed(name, want) for name, want in marts_of(kept).items()}
    return found


def check_log(log, before, now):
    for row in log.collect():
        old, new = before.get(row.output_name, {}), now[row.output_name]
        changed = sum(1 for k in old.keys() & new.keys() if old[k] != new[k])
        assert row.rows_changed == changed, row
        if "rows_removed" in row:
            assert (row.rows_before, row.rows_after, row.rows_removed) == (len(old), len(new), len(old.keys() - new.keys())), row
        else:
            assert (row.rows, row.rows_added) == (len(new), len(new.keys() - old.keys())), row


def test_stored_tables_follow_merged_and_withdrawn_batches(spark, root):
    state, lines = scratch_path(spark, "test-refresh"), src.lines_at(spark, f"{root}/sf0.001")
    log = lambda batch: refresh.change_log(spark, state).filter(F.col("sheet_id") == batch)
    refresh.run(spark, lines, [1, 2], state, max_batches=1)
    first = check_stored_tables(spark, state, lines, [1])
    check_log(log(1), {}, first)
    refresh.run(spark, lines, [1, 2], state)
    both = check_stored_tables(spark, state, lines, [1, 2])
    check_log(log(2), first, both)
    # A batch of few lines touches few rows.
    few = lines.filter("sheet_id = 2").limit(5).withColumns({"sheet_id": F.lit(3).cast("bigint"), "quantity": F.col("quantity") + 7}).select(lines.columns)
    more = lines.union(spark.createDataFrame(few.collect(), lines.schema))
    refresh.merge_batch(spark, more, 3, state)
    three = check_stored_tables(spark, state, more, [1, 2, 3])
    check_log(log(3), both, three)
    assert spark.read.parquet(f"{state}/totals/step=3").count() < 60
    # Delivered again, also under a new number: nothing in it is new.
    again = more.union(more.filter("sheet_id = 2").withColumn("sheet_id", F.lit(4).cast("bigint")).select(lines.columns))
    refresh.run(spark, again, [1, 2, 3, 4], state)
    assert log(4).filter("rows_added + rows_changed > 0").isEmpty()
    refresh.withdraw_batch(spark, again, 1, state)
    rest = check_stored_tables(spark, state, again, [2, 3, 4])
    check_log(refresh.withdrawal_log(spark, state), three, rest)
    refresh.withdraw_batch(spark, again, 1, state)
    assert refresh.withdrawal_log(spark, state).count() == len(refresh.KEYS)
    refresh.merge_batch(spark, again, 1, state)
    assert check_stored_tables(spark, state, again, [1, 2, 3, 4]) == three


def test_withdrawing_the_only_batch_empties_all_tables(spark, root):
    state, lines = scratch_path(spark, "test-refresh"), src.lines_at(spark, f"{root}/sf0.001").filter("sheet_id = 1")
    refresh.run(spark, lines, [1], state)
    refresh.withdraw_batch(spark, lines, 1, state)
    assert refresh.State(spark, state).merged == [] and all(refresh.State(spark, state).table(name).isEmpty() for name in refresh.KEYS)
    refresh.merge_batch(spark, lines, 1, state)
    check_stored_tables(spark, state, lines, [1])


def test_lines_with_equal_hashes_are_told_apart(spark):
    # Made-up lines that all share one hash.
    line = lambda code, customer: (1, "1", code, None, 1, datetime(2024, 5, 1), 1.0, customer, None)
    rows = lambda *lines: spark.createDataFrame(list(lines), src.LINE_SCHEMA).withColumns({"line_hash": F.lit(7).cast("long"), "month": F.lit(202405)})
    new = incremental.without_known_lines(rows(line("a", None), line("b", 2.0), line("c", None)), rows(line("a", None), line("b", None)))
    assert sorted(r.stock_code for r in new.collect()) == ["b", "c"]


def test_orders_move_between_days_by_corrections(spark, root):
    got = {r.day: r.sales_orders for r in jobs.stream_daily_orders(spark, f"{root}/sf0.001").collect()}
    assert got == {r.day: r.sales_orders for r in jobs.daily_sales(spark, f"{root}/sf0.001").collect() if r.sales_orders}


def test_hours_are_released_once_and_late_lines_counted_apart(spark, root):
    rows = jobs.closed_hour_windows(spark, f"{root}/sf0.001").collect()
    every = {r.window_start: r for r in jobs.stream_hourly_windows(spark, f"{root}/sf0.001").collect()}
    assert len({r.window_start for r in rows}) == len(rows)
    assert all(r.sales_lines + r.late_lines == every[r.window_start].sales_lines for r in rows)
    assert all(r.sales_revenue == every[r.window_start].sales_revenue for r in rows if not r.late_lines)
    last = max(every)
    assert {r.window_start for r in rows} >= {at for at in every if (last - at).days >= 2}


def test_orders_and_customers_of_a_product_count_once_over_batches(spark):
    # Made-up lines: the second batch adds one to a known order, and a known customer's new order.
    rows = [(1, "500001", 1), (2, "500001", 2), (2, "500002", 1)]
    lines = spark.createDataFrame([(sheet, invoice, "85123A", "MUG", n, datetime(2024, 5, 1, 9, 30), 1.5, 12001.0, "France") for sheet, invoice, n in rows], src.LINE_SCHEMA)
    state = scratch_path(spark, "test-members")
    refresh.run(spark, lines, [1, 2], state)
    [product] = refresh.State(spark, state).table("product_sales").collect()
    assert (product.sales_lines, product.sales_orders, product.sales_customers) == (3, 2, 1)
    # Bitmaps take up to 4 kB for each product and month, however few orders it has.
    assert not any(kind == "binary" for name in refresh.SCHEMAS for _, kind in spark.createDataFrame([], refresh.SCHEMAS[name]).dtypes)
