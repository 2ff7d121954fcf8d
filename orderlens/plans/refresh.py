"""Keep the published tables up to date with the rows that arrive day by day.

A run looks up which arrival days it has not applied yet, late ones included, and which have
got more rows since.  Only the parts of the tables that their rows touch are written anew: order
tables are cut into ranges of order ids, and the member ledger into arrival days.  Rows
carry their day, so that a day applied again takes the place of what it had brought before.

All tables move forward in one commit, written last.  Readers see either the old state of
all tables or the new one, and a run that stops before leaves everything as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.cleaning import clean_deliveries, clean_order_lines
from orderlens.operators.latest import latest_report_per_order
from orderlens.plans.loyalty import member_ledger
from orderlens.plans.marts import order_facts
from orderlens.plans.state import ORDERS_PER_RANGE, range_width
from orderlens.sources.loads import arrival_day, day_states
from orderlens.sources.tables import read_table
from orderlens.sources.versions import (
    ARRIVED,
    Commit,
    committed,
    new_version,
    read_commit,
    refresh_root,
    source_state,
    write_buckets,
    write_commit,
)

# By source: the column that tells when a row arrived.
ARRIVALS = {"order_lines": "ingested_at", "delivery_reports": "reported_at", "restaurant_purchases": "loaded_at"}
# By published table: the sources it is made from.
TABLES = {
    "clean_order_lines": ("order_lines",),
    "clean_deliveries": ("delivery_reports",),
    "delivery_status_upsert": ("delivery_reports",),
    "order_facts": ("order_lines", "delivery_reports"),
    "member_ledger": ("restaurant_purchases", "menu_products", "loyalty_members"),
}


def order_range(width: int) -> Column:
    """The range of an order id; rows without one have a range of their own."""
    return F.coalesce(F.floor(F.col("order_id") / width), F.lit(-1)).cast("long")


class Refresh:
    """One run over the tables at ``root``: writes new parts, and commits them all at the end."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str, orders_per_range: int):
        self.spark, self.root = spark, root
        # The state is taken first: what arrives during the run counts for the next one.
        self.made_from = {t: source_state(spark, data_dir, sources) for t, sources in TABLES.items()}
        self.raw = {s: read_table(spark, data_dir, s) for s in (*ARRIVALS, "menu_products", "loyalty_members")}
        self.before = read_commit(spark, root)
        self.now = Commit({t: dict(parts) for t, parts in self.before.held.items()}, dict(self.before.applied), self.made_from)
        self.version = new_version()
        self.orders_per_range = orders_per_range

    def pending(self, source: str) -> list[int]:
        """Arrival days of ``source`` that are not applied as they stand; they count as applied from here on."""
        states = {(source, day): state for day, state in day_states(self.raw[source], ARRIVALS[source]).items()}
        days = [day for (_, day), state in states.items() if self.before.applied.get((source, day)) != state]
        self.now.applied |= states
        return sorted(days)

    def arrived(self, source: str, days: list[int]) -> DataFrame:
        return self.raw[source].withColumn(ARRIVED, arrival_day(ARRIVALS[source])).where(F.col(ARRIVED).isin(days))

    def stored(self, table: str, buckets: set[int]) -> DataFrame | None:
        """The rows of some parts of a table as this run leaves it, with their arrival days."""
        held = {b: v for b, v in self.now.held.get(table, {}).items() if b in buckets}
        paths = [f"{self.root}/{table}/rows/{version}/_bucket={b}" for b, (version, _) in held.items()]
        return self.spark.read.parquet(*paths) if paths else None

    def write(self, table: str, rows: DataFrame, bucket: Column, width: int, replaced: set[int]) -> set[int]:
        """Put ``rows`` in the place of the ``replaced`` parts, and return the parts that have any."""
        written = write_buckets(rows, f"{self.root}/{table}", self.version, bucket)
        kept = {b: v for b, v in self.now.held.get(table, {}).items() if b not in replaced}
        self.now.held[table] = kept | {b: (self.version, width) for b in written}
        return set(written)

    def width(self) -> int:
        """Order ids in a range: as the tables have it, or else from the orders that there are."""
        for table in ("clean_order_lines", "clean_deliveries"):
            for _, width in self.before.held.get(table, {}).values():
                return width
        return range_width(self.raw["order_lines"], self.orders_per_range)

    def refresh_orders(self, line_days: list[int], report_days: list[int]) -> None:
        """Lines, reports, the current report of each order, and the facts of all orders that these touch."""
        width, touched = self.width(), set()
        for table, source, days, clean in (
            ("clean_order_lines", "order_lines", line_days, clean_order_lines),
            ("clean_deliveries", "delivery_reports", report_days, clean_deliveries),
        ):
            if not days:
                continue
            raw, ranges = self.arrived(source, days), set()
            if self.now.held.get(table):  # a new table has no rows to replace, and its ranges show once it is written
                ranges = {r[0] for r in raw.select(order_range(width)).distinct().collect()}
            # Cleaning knows the declared columns only, so the day is worked out again behind it.
            rows = clean(raw.drop(ARRIVED)).withColumn(ARRIVED, arrival_day(ARRIVALS[source]))
            old = self.stored(table, ranges)
            rows = rows if old is None else old.where(~F.col(ARRIVED).isin(days)).unionByName(rows)
            ranges |= self.write(table, rows, order_range(width), width, ranges)
            touched |= ranges
            if source == "delivery_reports":
                old, reports = self.stored("delivery_status_upsert", ranges), raw.drop(ARRIVED)
                reports = reports if old is None else old.unionByName(reports)
                self.write("delivery_status_upsert", latest_report_per_order(reports), order_range(width), width, ranges)
        if touched:
            lines, reports = self.stored("clean_order_lines", touched), self.stored("delivery_status_upsert", touched)
            lines = self.raw["order_lines"].limit(0) if lines is None else lines
            reports = self.raw["delivery_reports"].limit(0) if reports is None else reports
            self.write("order_facts", order_facts(lines, reports), order_range(width), width, touched)

    def refresh_ledger(self, days: list[int]) -> None:
        """The purchases of members; if the menu or the memberships have changed, of all days again."""
        state = "menu and members"
        self.now.made_from[state] = source_state_of(self.raw["menu_products"], self.raw["loyalty_members"])
        if self.before.made_from.get(state) != self.now.made_from[state]:
            days = sorted(day for source, day in self.now.applied if source == "restaurant_purchases")
        if days:
            purchases = self.arrived("restaurant_purchases", days)
            ledger = member_ledger(purchases, self.raw["menu_products"], self.raw["loyalty_members"], keep=(ARRIVED,))
            self.write("member_ledger", ledger, F.col(ARRIVED), 1, set(days))

    def run(self) -> Commit:
        lines, reports, purchases = (self.pending(s) for s in ARRIVALS)
        self.refresh_orders(lines, reports)
        self.refresh_ledger(purchases)
        if self.now != self.before:
            write_commit(self.spark, self.root, self.now)
        return self.now


def source_state_of(*tables: DataFrame) -> str:
    """A digest of the rows of small tables, whatever their order and the files they lie in."""
    sums = [t.agg(F.count(F.lit(1)), F.sum(F.pmod(F.xxhash64(*t.columns), F.lit(2**32)))).first() for t in tables]
    return ",".join(f"{n}:{digest or 0}" for n, digest in sums)


def refresh_tables(spark: SparkSession, data_dir: str, root: str, orders_per_range: int = ORDERS_PER_RANGE) -> DataFrame:
    """Apply what has arrived in ``data_dir`` since the last run; ``table_name`` and ``row_count`` of each table."""
    commit = Refresh(spark, data_dir, root, orders_per_range).run()
    found = {t: committed(spark, root, commit, t) for t in TABLES}
    rows = [(t, 0 if df is None else df.count()) for t, df in found.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def nightly_refresh_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the published tables up to date with what arrived since the last run, for all later questions to read."""
    return refresh_tables(spark, data_dir, refresh_root(spark, data_dir))
