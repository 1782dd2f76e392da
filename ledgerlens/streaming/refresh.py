"""Order, time, product, market and return tables kept current as batches arrive.

State lives in a folder.  Every step (a batch merged or withdrawn) adds files and
changes none, so readers keep their version and a step that was stopped is
simply done again:

* ``lines/step=<n>``    distinct raw lines that no merged batch had delivered;
* ``orders/step=<n>``   the orders these lines belong to, as they are now and were before;
* ``facts/step=<n>``    their sales and returns, classified;
* ``buyers/step=<n>``   by how much each customer's orders in a market changed;
* ``totals/step=<n>``   what the step adds to the rows of all other tables;
* ``log/step=<n>``      what changed in each table: written last, so it also is
  the durable record of the step.

A step writes only rows that the batch touches.  Tables are the sums of their
steps: revenue, units and lines add up as they are, and a distinct count grows
by the orders or customers that no earlier step had there.  An order counts on the day of
its last line, so a later line takes it from one day and adds it to another.

Withdrawing a batch, or merging one older than those merged before, starts a new
set of steps from the lines of all batches that remain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.text import month_of
from ledgerlens.operators.lines import distinct_lines, normalise
from ledgerlens.sources.lines import LINE_COLUMNS, LINE_SCHEMA
from ledgerlens.streaming.incremental import exists, month_number, without_known_lines

#: Key columns of every table.
KEYS = {
    "order_facts": ("invoice",), "daily_sales": ("day",), "monthly_sales": ("month",),
    "product_sales": ("stock_code",), "product_monthly": ("stock_code", "month"),
    "country_sales": ("country",), "country_monthly": ("country", "month"),
    "returns_by_product": ("stock_code",), "returns_by_country": ("country",),
}
#: Whose distinct numbers a table counts.
MEMBERS = {"product_sales": ("orders", "customers"), "product_monthly": ("orders",), "country_monthly": ("orders",)}
_KEY = "struct<output_name:string,day:date,month:string,stock_code:string,country:string>"
_SUMS = ("revenue", "units", "lines", "orders", "customers")
_PICK = "struct<sheet_id:bigint,id:string>"
_ORDER = {"order_date": "timestamp_ntz", "value": "decimal(38,4)", "units": "bigint", "lines": "bigint", "buyer": _PICK, "market": _PICK}
SCHEMAS = {
    "lines": ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LINE_SCHEMA) + ", month int",
    "facts": "sheet_id bigint, invoice string, stock_code string, quantity bigint, invoice_date timestamp_ntz, customer_id string, country string, line_value decimal(18,4), is_sale boolean, is_return boolean, day date, month string",
    "orders": f"invoice string, {', '.join(f'{c} {t}' for c, t in _ORDER.items())}, before struct<{','.join(f'{c}:{t}' for c, t in _ORDER.items())}>",
    "buyers": "country string, customer_id string, orders bigint, gain bigint",
    "totals": f"key {_KEY}, revenue decimal(38,4), units bigint, lines bigint, orders bigint, customers bigint",
    "log": "step bigint, sheet_id bigint, withdrawn boolean, since bigint, output_name string, rows bigint, rows_added bigint, rows_changed bigint, rows_removed bigint",
}


def _key(name: str, **columns: Column | str) -> Column:
    """The key of a row in one of the tables; columns that it lacks are null."""
    fields = [F.lit(name).alias("output_name")]
    for field, kind in (("day", "date"), ("month", "string"), ("stock_code", "string"), ("country", "string")):
        value = columns.get(field, F.lit(None))
        fields.append((F.col(value) if isinstance(value, str) else value).cast(kind).alias(field))
    return F.struct(*fields)


def _keys_of_line(name: str) -> Column:
    return _key(name, **{column: column for column in KEYS[name]})


def _sums(**given: Column) -> list[Column]:
    """The columns of a row's sums; those not given are zero."""
    return [given.get(c, F.lit(0)).cast("decimal(38,4)" if c == "revenue" else "long").alias(c) for c in _SUMS]


class State:
    """The stored tables in ``folder``, as of now or of an earlier ``step``."""

    def __init__(self, spark: SparkSession, folder: str, step: int | None = None):
        self.spark, self.folder = spark, folder
        # A few rows for each step.
        rows = self.log().collect()
        self.history = sorted({(r.step, r.sheet_id, r.withdrawn, r.since) for r in rows if step is None or r.step <= step})
        self.rows = {r.output_name: r.rows for r in rows if self.history and r.step == self.history[-1][0]}
        self.steps = [s for s, *_ in self.history if s >= self.history[-1][3]]

    def log(self) -> DataFrame:
        if not exists(self.spark, f"{self.folder}/log"):
            return self.spark.createDataFrame([], SCHEMAS["log"])
        return self.spark.read.schema(SCHEMAS["log"]).parquet(f"{self.folder}/log/step=*")

    @property
    def merged(self) -> list[int]:
        """Batches that are in the tables, ascending."""
        last = {sheet: withdrawn for _, sheet, withdrawn, _ in self.history}
        return sorted(sheet for sheet, withdrawn in last.items() if not withdrawn)

    def parts(self, name: str) -> DataFrame:
        """Rows of all steps that count, with their ``step``."""
        if not self.steps:
            return self.spark.createDataFrame([], f"{SCHEMAS[name]}, step bigint")
        found = self.spark.read.schema(f"{SCHEMAS[name]}, step bigint").option("basePath", f"{self.folder}/{name}")
        return found.parquet(*[f"{self.folder}/{name}/step={s}" for s in self.steps])

    def orders(self, invoices: DataFrame | None = None) -> DataFrame:
        """Every order, or those of ``invoices``, as its last step left it."""
        found = self.parts("orders")
        if invoices is not None:
            found = found.join(invoices.select("invoice"), "invoice", "left_semi")
        return found.groupBy("invoice").agg(F.max_by(F.struct(*_ORDER), "step").alias("now")).select("invoice", "now.*")

    def totals(self) -> DataFrame:
        return self.parts("totals").groupBy("key").agg(*[F.sum(c).alias(c) for c in _SUMS])

    def table(self, name: str) -> DataFrame:
        """One of the nine tables, with the columns of the job of that name."""
        if name == "order_facts":
            return self.orders().select(
                "invoice", "order_date", F.col("value").cast("double").alias("order_value"), F.col("units").alias("order_units"), "lines",
                F.col("buyer.id").alias("customer_id"), F.col("market.id").alias("country"), F.to_date("order_date").alias("day"), month_of("order_date").alias("month"))
        kind = "returns" if name.startswith("returns") else "sales"
        rows = self.totals().where(F.col("key.output_name") == name)
        measures = [F.col("revenue").cast("double").alias(f"{kind}_revenue"), F.col("units").alias(f"{kind}_units"), F.col("lines").alias(f"{kind}_lines")]
        if name in ("daily_sales", "monthly_sales"):
            measures.append(F.nullif("orders", F.lit(0)).alias("sales_orders"))
        elif name == "country_sales":
            aov = F.try_divide(F.col("revenue").cast("double"), F.nullif("orders", F.lit(0)))
            measures += [F.col("orders").alias("sales_orders_global"), F.col("customers").alias("sales_customers"), aov.alias("aov")]
        measures += [F.col(c).alias(f"sales_{c}") for c in MEMBERS.get(name, ())]
        return rows.select(*[F.col(f"key.{k}").alias(k) for k in KEYS[name]], *measures)


class _Step:
    """Adds new lines to the tables: to those of ``past``, or from nothing."""

    def __init__(self, past: State, rebuild: bool):
        self.spark, self.folder, self.past, self.rebuild = past.spark, past.folder, past, rebuild
        self.number = past.history[-1][0] + 1 if past.history else 1

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        path = f"{self.folder}/{name}/step={self.number}"
        rows.write.mode("overwrite").partitionBy(["month"] if name == "lines" else []).parquet(path)
        return self.spark.read.schema(SCHEMAS[name]).parquet(path)

    def known(self, name: str) -> DataFrame:
        """Stored rows that the new ones are added to."""
        rows = self.past.parts(name)
        return rows.limit(0) if self.rebuild else rows

    def add_orders(self, sales: DataFrame) -> DataFrame:
        """Orders with new lines.  The customer and market are those of the first
        batch that names one."""
        pick = lambda c: F.when(F.col(c).isNotNull(), F.struct("sheet_id", F.col(c).alias("id")))
        per_sheet = sales.groupBy("invoice", "sheet_id", "customer_id", "country").agg(
            F.max("invoice_date").alias("order_date"), F.sum("line_value").alias("value"), F.sum("quantity").alias("units"), F.count("*").alias("lines"))
        new = per_sheet.groupBy("invoice").agg(
            F.max("order_date").alias("order_date"), F.sum("value").cast("decimal(38,4)").alias("value"), F.sum("units").alias("units"),
            F.sum("lines").alias("lines"), F.min(pick("customer_id")).alias("buyer"), F.min(pick("country")).alias("market"))
        fields = new.columns[1:]
        before = self.past.orders(new).select("invoice", F.struct(*fields).alias("before"))
        joined = new.join(before, "invoice", "left")
        if not self.rebuild:
            old = lambda c: F.col(f"before.{c}")
            joined = joined.withColumns({"order_date": F.greatest("order_date", old("order_date")), "buyer": F.least("buyer", old("buyer")), "market": F.least("market", old("market")),
                                         **{c: (F.col(c) + F.coalesce(old(c), F.lit(0))).cast(new.schema[c].dataType) for c in ("value", "units", "lines")}})
        return self.store("orders", joined.select("invoice", *fields, "before"))

    def new_members(self, sales: DataFrame, orders: DataFrame) -> list[DataFrame]:
        """How many orders and customers products, months and markets have gained."""
        def marked(rows: DataFrame, old: bool) -> DataFrame:
            return rows.select("stock_code", "month", "country", F.col("invoice").alias("orders"), F.col("customer_id").alias("customers"), F.lit(old).alias("old"))

        new, known = marked(sales, False), self.known("facts").where("is_sale")
        # Only orders that were there before can have been counted before.
        met = orders.where("before IS NOT NULL").select("invoice")
        both = {"orders": new.unionByName(marked(known.join(met, "invoice", "left_semi"), True)), "customers": new.unionByName(marked(known, True))}
        gains = []
        for name, kinds in MEMBERS.items():
            for kind in kinds:
                each = both[kind].where(F.col(kind).isNotNull()).groupBy(*KEYS[name], kind).agg(F.max("old").alias("old"))
                gain = each.where("NOT old").groupBy(*KEYS[name]).agg(F.count("*").alias("gain"))
                gains.append(gain.select(_keys_of_line(name).alias("key"), *_sums(**{kind: F.col("gain")})))
        return gains

    def add_buyers(self, moves: DataFrame) -> DataFrame:
        """Customers by market, counted by their orders, which may change markets."""
        new = moves.where("customer_id IS NOT NULL").groupBy("country", "customer_id").agg(F.sum("orders").alias("orders")).where("orders != 0")
        at = F.struct("country", "customer_id").alias("at")
        old = self.known("buyers").select(at, F.col("orders").alias("old")).join(new.select(at), "at", "left_semi").groupBy("at").agg(F.sum("old").alias("old"))
        old_orders = F.coalesce("old", F.lit(0))
        gain = (F.col("orders") + old_orders > 0).cast("long") - (old_orders > 0).cast("long")
        return self.store("buyers", new.select(at, "orders").join(old, "at", "left").select("at.*", "orders", gain.alias("gain")))

    def run(self, lines: DataFrame, sheet_id: int, withdrawn: bool = False) -> None:
        lines = self.store("lines", lines.select(*LINE_SCHEMA.fieldNames(), month_number().alias("month")))
        columns = [c.split()[0] for c in SCHEMAS["facts"].split(", ")]
        kept = self.store("facts", normalise(lines.drop("month")).where("is_sale OR is_return").select(*columns))
        sales = kept.where("is_sale")
        orders = self.add_orders(sales)

        # An order leaves the day, month and market where it was, and joins those where it is.
        moved = lambda order, sign: F.struct(order["order_date"].alias("order_date"), order["market"]["id"].alias("country"), order["buyer"]["id"].alias("customer_id"), F.lit(sign).cast("long").alias("orders"))
        moves = [moved({c: F.col(c) for c in ("order_date", "market", "buyer")}, 1)]
        if not self.rebuild:
            moves.append(F.when(F.col("before").isNotNull(), moved(F.col("before"), -1)))
        moves = orders.select(F.explode(F.array_compact(F.array(*moves))).alias("m")).select("m.*")
        buyers = self.add_buyers(moves)

        names = lambda of: F.array(*[_keys_of_line(name) for name in KEYS if name != "order_facts" and name.startswith("returns") == of])
        keys = F.when(F.col("is_sale"), names(False)).when(F.col("is_return"), names(True))
        parts = kept.select(F.explode(keys).alias("key"), *_sums(revenue=F.col("line_value"), units=F.col("quantity"), lines=F.lit(1)))
        days = F.array(_key("daily_sales", day=F.to_date("order_date")), _key("monthly_sales", month=month_of("order_date")), _key("country_sales", country="country"))
        parts = parts.unionByName(moves.select(F.explode(days).alias("key"), *_sums(orders=F.col("orders"))))
        parts = parts.unionByName(buyers.select(_key("country_sales", country="country").alias("key"), *_sums(customers=F.col("gain"))))
        for gain in self.new_members(sales, orders):
            parts = parts.unionByName(gain)
        totals = self.store("totals", parts.groupBy("key").agg(*[F.sum(c).cast("decimal(38,4)" if c == "revenue" else "long").alias(c) for c in _SUMS]))
        self.store("log", self.changes(orders, totals, sheet_id, withdrawn).coalesce(1))

    def changes(self, orders: DataFrame, totals: DataFrame, sheet_id: int, withdrawn: bool) -> DataFrame:
        """One row for every table, those without rows included."""
        count = lambda flag: F.count(F.when(flag, F.lit(1)))
        differs = ~F.struct(*[F.col(c) for c in ("order_date", "value", "units", "lines")], "buyer.id", "market.id").eqNullSafe(
            F.struct(*[F.col(f"before.{c}") for c in ("order_date", "value", "units", "lines", "buyer.id", "market.id")]))
        old = F.col("before").isNotNull()
        facts = orders.agg(count(~old).alias("rows_added"), count(old & differs).alias("rows_changed"), count(old).alias("met")).select(F.lit("order_facts").alias("output_name"), "*")

        # Steps that add hold the difference itself; a new set of steps is compared with the old one.
        earlier = self.past.totals().join(totals.select("key"), "key", "left_semi")
        joined = totals.join(earlier.select("key", F.struct(*_SUMS).alias("before")), "key", "left")
        shift = F.lit(False)
        for c in _SUMS:
            shift = shift | (F.col(c) != (F.col(f"before.{c}") if self.rebuild else F.lit(0)))
        other = joined.groupBy(F.col("key.output_name").alias("output_name")).agg(count(~old).alias("rows_added"), count(old & shift).alias("rows_changed"), count(old).alias("met"))

        rows = self.spark.createDataFrame([(name, self.past.rows.get(name, 0)) for name in KEYS], "output_name string, rows_before bigint")
        filled = rows.join(facts.unionByName(other), "output_name", "left").na.fill(0)
        removed = F.col("rows_before") - F.col("met") if self.rebuild else F.lit(0).cast("long")
        return filled.select(
            F.lit(self.number).cast("long").alias("step"), F.lit(sheet_id).cast("long").alias("sheet_id"), F.lit(withdrawn).alias("withdrawn"),
            F.lit(self.number if self.rebuild or not self.past.steps else self.past.steps[0]).cast("long").alias("since"), "output_name",
            (F.col("rows_before") + F.col("rows_added") - removed).alias("rows"), "rows_added", "rows_changed", removed.alias("rows_removed"))


def _of_batches(lines: DataFrame, batches: list[int]) -> DataFrame:
    return lines.where(F.col("sheet_id").isin(batches))


def merge_batch(spark: SparkSession, lines: DataFrame, batch_id: int, folder: str) -> None:
    """Adds a batch to the tables.  One that is in them changes nothing."""
    past = State(spark, folder)
    if batch_id in past.merged:
        return
    if past.merged and batch_id < past.merged[-1]:
        # Orders take their customer from the first batch, so an older one may change any.
        _Step(past, rebuild=True).run(distinct_lines(_of_batches(lines, [*past.merged, batch_id])), batch_id)
    else:
        _Step(past, rebuild=False).run(without_known_lines(_of_batches(lines, [batch_id]), past.parts("lines")), batch_id)


def withdraw_batch(spark: SparkSession, lines: DataFrame, batch_id: int, folder: str) -> None:
    """Takes a batch out of the tables, as if it had never come.  Lines that
    another merged batch delivered too stay.  ``lines`` must hold these batches."""
    past = State(spark, folder)
    if batch_id in past.merged:
        rest = [b for b in past.merged if b != batch_id]
        _Step(past, rebuild=True).run(distinct_lines(_of_batches(lines, rest)), batch_id, withdrawn=True)


def run(spark: SparkSession, lines: DataFrame, order: list[int], folder: str, max_batches: int | None = None) -> None:
    """Merges, in ascending order, the batches that are not in the tables yet;
    ``max_batches`` ends the run early, and the next one goes on from there."""
    merged = State(spark, folder).merged
    for batch_id in [b for b in order if b not in merged][:max_batches]:
        merge_batch(spark, lines, batch_id, folder)


def change_log(spark: SparkSession, folder: str) -> DataFrame:
    """What each merged batch added and changed in every table."""
    return State(spark, folder).log().where(~F.col("withdrawn")).select("sheet_id", "output_name", "rows", "rows_added", "rows_changed")


def withdrawal_log(spark: SparkSession, folder: str) -> DataFrame:
    """What each withdrawal removed and changed in every table."""
    before = (F.col("rows") + F.col("rows_removed")).alias("rows_before")
    return State(spark, folder).log().where("withdrawn").select("sheet_id", "output_name", before, F.col("rows").alias("rows_after"), "rows_removed", "rows_changed")
