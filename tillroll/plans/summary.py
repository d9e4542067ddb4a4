"""The stored daily summary and its refreshes.

The summary is a managed catalog table partitioned by report month, one
Parquet file per month, rows ordered by day, branch and rep. A day holds at
most one row per branch and rep, so day partitions would make many small
files; month partitions keep files large and listings short. Readers that
filter on days add the matching month predicate (``SummaryTable.read_scope``)
so that only overlapping months are read.

A refresh recomputes the measures for a scope of dates and makes the stored
rows of that scope equal to them (see ``operators.merge``). It runs in two
phases so that a failure leaves the table as it was:

1. *Stage.* The merged rows of the scope, with ids and narrowed measures, are
   written to a staging table next to the summary. A measure that does not fit
   its stored type fails this write. The staging table records the scope and
   the new id high-water mark as table properties.
2. *Publish.* The high-water mark is raised, the staged months replace their
   partitions (dynamic partition overwrite), months of the scope that no
   longer have rows are dropped, and the staging table is dropped. Months the
   scope does not touch keep their files; days outside the scope in a touched
   month are carried over with every column unchanged.

Publishing is not atomic across its steps, but every step is idempotent and the
staging table survives until the last one: a run stopped during publication is
finished by ``SummaryTable.finish_pending`` (every refresh calls it first).
One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.expressions import (
    DateLike,
    TimeLike,
    date_value,
    month_start,
    narrow_or_fail,
    order_day,
    timestamp_value,
)
from tillroll.operators.dimensions import keep_known_keys
from tillroll.operators.identity import assign_identity
from tillroll.operators.merge import merge_in_scope
from tillroll.plans.reports import (
    AGGREGATE_COLUMNS,
    NARROW_ORDER_ID_LIMIT,
    counted_order_sales,
    daily_measures,
)
from tillroll.schemas import DAILY_SALES_SUMMARY, SUMMARY_KEY, SUMMARY_MEASURES
from tillroll.sources import catalog
from tillroll.sources.workspace import materialize

SUMMARY_COLUMNS = DAILY_SALES_SUMMARY.fieldNames()
# Column order of the stored table: the partition column comes last.
STORED_ORDER = [c for c in SUMMARY_COLUMNS if c != "report_date"] + ["report_date"]

HIGH_WATER_MARK = "tillroll.summary_id.high_water_mark"
LOAD_WATERMARK = "tillroll.refresh.load_watermark"
STAGED_SCOPE = "tillroll.staging.scope"
STAGED_HIGH_WATER_MARK = "tillroll.staging.high_water_mark"


class RefreshBoundsError(ValueError):
    """Refresh bounds are missing or reversed."""


def check_bounds(start_date: DateLike | None, end_date: DateLike | None) -> tuple[dt.date, dt.date]:
    """Validate refresh bounds before any data is read.

    A missing bound fails first ('bounds required'), then start after end
    ('start after end'). Equal bounds are valid.
    """
    if start_date is None or end_date is None:
        raise RefreshBoundsError("bounds required: start_date and end_date must both be given")
    start, end = as_date(start_date), as_date(end_date)
    if start > end:
        raise RefreshBoundsError(f"start after end: {start} > {end}")
    return start, end


def as_date(value: DateLike) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def run_start_time() -> dt.datetime:
    """The run's start time: the local wall clock, zone-less, captured once."""
    return dt.datetime.now()


@dataclass(frozen=True)
class DateScope:
    """A set of calendar days, as sorted inclusive ranges; `everything` covers all days."""

    ranges: tuple[tuple[dt.date, dt.date], ...] = ()
    everything: bool = False

    @classmethod
    def between(cls, start: DateLike, end: DateLike) -> DateScope:
        return cls(((as_date(start), as_date(end)),))

    @classmethod
    def all_days(cls) -> DateScope:
        return cls((), True)

    @classmethod
    def of_days(cls, days: Iterable[dt.date]) -> DateScope:
        """Days joined into runs of consecutive days."""
        ranges: list[list[dt.date]] = []
        for d in sorted(set(days)):
            if ranges and d - ranges[-1][1] == dt.timedelta(days=1):
                ranges[-1][1] = d
            else:
                ranges.append([d, d])
        return cls(tuple((a, b) for a, b in ranges))

    def is_empty(self) -> bool:
        return not self.everything and not self.ranges

    def day_predicate(self, day: Column) -> Column:
        if self.everything:
            return F.lit(True)
        if not self.ranges:
            return F.lit(False)
        cond = None
        for a, b in self.ranges:
            term = day.between(date_value(a), date_value(b))
            cond = term if cond is None else cond | term
        return cond

    def timestamp_predicate(self, ts: Column) -> Column:
        """`ts` falls on a day of the scope, as half-open timestamp ranges."""
        if self.everything:
            return F.lit(True)
        if not self.ranges:
            return F.lit(False)
        cond = None
        for a, b in self.ranges:
            lo = timestamp_value(dt.datetime.combine(a, dt.time()))
            hi = timestamp_value(dt.datetime.combine(b + dt.timedelta(days=1), dt.time()))
            term = (ts >= lo) & (ts < hi)
            cond = term if cond is None else cond | term
        return cond

    def contains(self, day: dt.date) -> bool:
        return self.everything or any(a <= day <= b for a, b in self.ranges)

    def touches_month(self, month: dt.date) -> bool:
        """Whether the month starting on `month` holds a day of the scope."""
        return self.everything or any(a.replace(day=1) <= month <= b for a, b in self.ranges)

    def month_predicate(self, month: Column) -> Column:
        """`month` (a first day of month) is a month the scope touches."""
        if self.everything:
            return F.lit(True)
        if not self.ranges:
            return F.lit(False)
        cond = None
        for a, b in self.ranges:
            term = month.between(date_value(a.replace(day=1)), date_value(b))
            cond = term if cond is None else cond | term
        return cond

    def encode(self) -> str:
        if self.everything:
            return "*"
        return ",".join(f"{a}..{b}" for a, b in self.ranges)

    @classmethod
    def decode(cls, text: str) -> DateScope:
        if text == "*":
            return cls.all_days()
        if not text:
            return cls()
        pairs = (part.split("..") for part in text.split(","))
        return cls(tuple((dt.date.fromisoformat(a), dt.date.fromisoformat(b)) for a, b in pairs))


class SummaryTable:
    """The stored daily summary as a managed table of the catalog.

    The table is partitioned by month by default: stored columns are the
    summary's plus ``report_month`` (first day of the report date's month).
    With ``partition_by_day`` it is partitioned by ``report_date`` itself, so
    a refresh rewrites exactly the days of its range and every other day keeps
    its files, at the cost of one small file and one directory per day. An
    existing table keeps the layout it was created with.
    """

    def __init__(self, spark: SparkSession, name: str, partition_by_day: bool = False):
        self.spark = spark
        self.name = name
        self.staging_name = catalog.staging_name(name)
        self._requested_by_day = partition_by_day
        self._by_day: bool | None = None

    # Table management ----------------------------------------------------

    def exists(self) -> bool:
        return catalog.table_exists(self.spark, self.name)

    @property
    def by_day(self) -> bool:
        """Whether the table is partitioned by day (else by month)."""
        if self._by_day is None:
            if not self.exists():
                return self._requested_by_day
            columns = self.spark.catalog.listColumns(self.name.replace("`", ""))
            self._by_day = [c.name for c in columns if c.isPartition] == ["report_date"]
        return self._by_day

    @property
    def partition_column(self) -> str:
        return "report_date" if self.by_day else "report_month"

    def _partition_predicate(self, scope: DateScope) -> Column:
        if self.by_day:
            return scope.day_predicate(F.col("report_date"))
        return scope.month_predicate(F.col("report_month"))

    def _touches(self, scope: DateScope, value: str) -> bool:
        day = dt.date.fromisoformat(value)
        return scope.contains(day) if self.by_day else scope.touches_month(day)

    def create_if_absent(self) -> bool:
        """Create the empty table with its schema and layout when missing.

        Returns True when it was created. Existing rows are never touched.
        """
        if self.exists():
            return False
        if self._requested_by_day:
            columns, partition = "report_date DATE", "report_date"
            leading = "summary_id BIGINT, branch_id BIGINT, sales_rep_id BIGINT"
        else:
            columns, partition = "report_month DATE", "report_month"
            leading = "summary_id BIGINT, report_date DATE, branch_id BIGINT, sales_rep_id BIGINT"
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.name} (
                {leading},
                total_orders INT, total_items INT, gross_sales DECIMAL(18,2),
                refreshed_at TIMESTAMP_NTZ, {columns})
            USING parquet PARTITIONED BY ({partition})
            TBLPROPERTIES ('{HIGH_WATER_MARK}' = '0')"""
        )
        self._by_day = self._requested_by_day
        return True

    def read(self) -> DataFrame:
        """All stored rows, in the declared column order."""
        return self.spark.table(self.name).select(*SUMMARY_COLUMNS)

    def read_scope(self, scope: DateScope) -> DataFrame:
        """Stored rows of the scope's days, reading only the partitions it overlaps."""
        stored = self.spark.table(self.name)
        return stored.where(self._partition_predicate(scope) & scope.day_predicate(
            F.col("report_date"))).select(*SUMMARY_COLUMNS)

    def read_from(self, first_day: Column) -> DataFrame:
        """Stored rows dated on or after `first_day`, reading only partitions from there on."""
        stored = self.spark.table(self.name)
        keep = F.col("report_date") >= first_day
        if not self.by_day:
            keep = keep & (F.col("report_month") >= F.trunc(first_day, "month"))
        return stored.where(keep).select(*SUMMARY_COLUMNS)

    def get_property(self, key: str, table: str | None = None) -> str | None:
        return catalog.table_property(self.spark, table or self.name, key)

    def set_property(self, key: str, value: str, table: str | None = None) -> None:
        self.spark.sql(f"ALTER TABLE {table or self.name} SET TBLPROPERTIES ('{key}' = '{value}')")

    def high_water_mark(self) -> int:
        """The largest summary_id the table has ever handed out."""
        return int(self.get_property(HIGH_WATER_MARK) or 0)

    def stored_partitions(self, table: str | None = None) -> list[dt.date]:
        """Days or months that have a partition (catalog metadata, one entry per partition)."""
        rows = self.spark.sql(f"SHOW PARTITIONS {table or self.name}").collect()
        return [dt.date.fromisoformat(r[0].split("=", 1)[1]) for r in rows]

    # Writing ---------------------------------------------------------------

    def load(self, rows: DataFrame) -> None:
        """Replace the whole table with `rows`; the high-water mark becomes their largest id."""
        self.create_if_absent()
        rows = rows.select(*SUMMARY_COLUMNS)
        top = rows.agg(F.max("summary_id")).first()[0] or 0
        self._stage(rows, DateScope.all_days(), max(int(top), self.high_water_mark()))
        self.finish_pending()

    def _stage(self, rows: DataFrame, scope: DateScope, new_high_water_mark: int) -> None:
        # One file per partition: a month holds at most days x branches x reps rows.
        part = self.partition_column
        laid_out = (
            rows.select(*SUMMARY_COLUMNS, month_start(F.col("report_date")).alias("report_month"))
            .repartition(part)
            .sortWithinPartitions(part, *SUMMARY_KEY)
        )
        catalog.stage_rows(self.spark, self.name, laid_out.select(*catalog.table_columns(self.spark, self.name)), part)
        self.set_property(STAGED_SCOPE, scope.encode(), self.staging_name)
        self.set_property(STAGED_HIGH_WATER_MARK, str(new_high_water_mark), self.staging_name)

    def finish_pending(self) -> bool:
        """Publish a staged refresh, if one is waiting. Returns True if one was."""
        if not catalog.table_exists(self.spark, self.staging_name):
            return False
        scope_text = self.get_property(STAGED_SCOPE, self.staging_name)
        mark_text = self.get_property(STAGED_HIGH_WATER_MARK, self.staging_name)
        if scope_text is None or mark_text is None:
            # Staging never completed: nothing was published, discard it.
            self.spark.sql(f"DROP TABLE {self.staging_name}")
            return False
        scope = DateScope.decode(scope_text)
        if scope.everything:
            self.set_property(HIGH_WATER_MARK, mark_text)
        else:
            self.set_property(HIGH_WATER_MARK, str(max(int(mark_text), self.high_water_mark())))
        touches = lambda value: scope.everything or self._touches(scope, value)
        catalog.publish_staged(self.spark, self.name, self.partition_column, touches)
        return True

    def refresh_scope(self, source: DataFrame, scope: DateScope, run_time: TimeLike) -> None:
        """Make the stored rows of `scope` equal `source` (one row per summary key).

        The partitions the scope touches are rewritten whole: in a month
        layout, their days outside the scope are carried over unchanged. Other
        partitions are not read.
        """
        self.create_if_absent()
        self.finish_pending()
        touched = self.spark.table(self.name).where(self._partition_predicate(scope))
        in_scope = scope.day_predicate(F.col("report_date"))
        carried = touched.where(~in_scope).select(*SUMMARY_COLUMNS)
        stored = touched.where(in_scope).select(*SUMMARY_COLUMNS)
        merged = merge_in_scope(
            stored, source, SUMMARY_KEY, "summary_id", SUMMARY_MEASURES,
            timestamp_value(run_time), "refreshed_at",
        )
        merged = materialize(merged)
        mark = self.high_water_mark()
        kept = merged.where(F.col("summary_id").isNotNull())
        new = assign_identity(
            merged.where(F.col("summary_id").isNull()), "summary_id",
            SUMMARY_KEY, ("report_date", "branch_id"), mark,
        )
        rows = narrow_measures(kept.unionByName(new)).unionByName(carried)
        new_mark = new.agg(F.max("summary_id")).first()[0] or mark
        self._stage(rows, scope, int(new_mark))
        self.finish_pending()


def narrow_measures(rows: DataFrame) -> DataFrame:
    """Store null measures as 0 and narrow them to int, int and decimal(18,2), failing on overflow."""
    return rows.select(
        "summary_id", "report_date", "branch_id", "sales_rep_id",
        narrow_or_fail(F.coalesce(F.col("total_orders"), F.lit(0)), "int", "total_orders").alias("total_orders"),
        narrow_or_fail(F.coalesce(F.col("total_items"), F.lit(0)), "int", "total_items").alias("total_items"),
        narrow_or_fail(F.coalesce(F.col("gross_sales"), F.lit(0)), "money", "gross_sales").alias("gross_sales"),
        F.col("refreshed_at").cast("timestamp_ntz").alias("refreshed_at"),
    )


def order_sales_facts(sales_orders: DataFrame, order_items: DataFrame, scope: DateScope) -> DataFrame:
    """Counted current orders dated in the scope, one row each with its line totals."""
    keep = scope.timestamp_predicate(F.col("order_date"))
    return counted_order_sales(sales_orders, order_items, keep, narrow=not scope.everything)


def measures_from_facts(facts: DataFrame, branches: DataFrame, sales_reps: DataFrame) -> DataFrame:
    """Summary measures per day, branch and rep from per-order facts, for known branches and reps."""
    fresh = daily_measures(facts, "report_date", "branch_id", "sales_rep_id").select(*AGGREGATE_COLUMNS)
    return keep_known_keys(fresh, branches, sales_reps)


def fresh_summary_rows(
    sales_orders: DataFrame,
    order_items: DataFrame,
    branches: DataFrame,
    sales_reps: DataFrame,
    scope: DateScope,
) -> DataFrame:
    """Fresh measures for the scope's days, for keys whose branch and rep exist."""
    return measures_from_facts(order_sales_facts(sales_orders, order_items, scope), branches, sales_reps)


def refresh_summary(
    table: SummaryTable,
    sales_orders: DataFrame,
    order_items: DataFrame,
    branches: DataFrame,
    sales_reps: DataFrame,
    start_date: DateLike | None,
    end_date: DateLike | None,
    run_time: TimeLike | None = None,
) -> None:
    """Make the summary equal the fresh aggregate for [start_date, end_date].

    Bounds are checked before any data is read. Rows dated outside the range
    are not touched. Stored keys keep their ids, new keys get ids above every
    id the table ever held, keys without sales are removed, and every row of
    the range is stamped with the run's one start time.
    """
    start, end = check_bounds(start_date, end_date)
    run_time = run_time or run_start_time()
    scope = DateScope.between(start, end)
    source = fresh_summary_rows(sales_orders, order_items, branches, sales_reps, scope)
    table.refresh_scope(source, scope, run_time)


def refresh_days(
    table: SummaryTable,
    sales_orders: DataFrame,
    order_items: DataFrame,
    branches: DataFrame,
    sales_reps: DataFrame,
    days: Iterable[dt.date],
    run_time: TimeLike | None = None,
) -> None:
    """Refresh an arbitrary set of days, each as its own one-day range would be."""
    scope = DateScope.of_days(days)
    if scope.is_empty():
        return
    run_time = run_time or run_start_time()
    source = fresh_summary_rows(sales_orders, order_items, branches, sales_reps, scope)
    table.refresh_scope(source, scope, run_time)


def rebuild_summary(
    table: SummaryTable,
    sales_orders: DataFrame,
    order_items: DataFrame,
    branches: DataFrame,
    sales_reps: DataFrame,
    run_time: TimeLike | None = None,
) -> None:
    """Replace the whole summary with fresh rows for every day that has orders.

    Ids run 1..n in key order and the high-water mark becomes n.
    """
    run_time = run_time or run_start_time()
    table.create_if_absent()
    table.finish_pending()
    fresh = fresh_summary_rows(sales_orders, order_items, branches, sales_reps, DateScope.all_days())
    stamped = fresh.withColumn("refreshed_at", timestamp_value(run_time)).withColumn(
        "summary_id", F.lit(None).cast("bigint")
    )
    stamped = materialize(stamped)
    rows = narrow_measures(assign_identity(stamped, "summary_id", SUMMARY_KEY, ("report_date", "branch_id"), 0))
    n = stamped.count()
    table._stage(rows, DateScope.all_days(), n)
    table.finish_pending()


def trailing_range(as_of: TimeLike, days: int) -> tuple[dt.date, dt.date]:
    """The `days` calendar days ending on the date of `as_of`."""
    if days is None or days < 1:
        raise ValueError("days must be at least 1")
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    end = as_of.date() if isinstance(as_of, dt.datetime) else as_of
    return end - dt.timedelta(days=days - 1), end


def refresh_trailing(
    table: SummaryTable,
    sales_orders: DataFrame,
    order_items: DataFrame,
    branches: DataFrame,
    sales_reps: DataFrame,
    days: int,
    as_of: dt.datetime | None = None,
) -> None:
    """Refresh the `days` most recent days up to `as_of` (default: now, taken at start)."""
    run_time = run_start_time()
    start, end = trailing_range(as_of or run_time, days)
    refresh_summary(table, sales_orders, order_items, branches, sales_reps, start, end, run_time)


def load_watermark(table: SummaryTable) -> dt.datetime | None:
    """The recorded load watermark, or, before the first run, the newest refresh time."""
    text = table.get_property(LOAD_WATERMARK)
    if text:
        return dt.datetime.fromisoformat(text)
    return table.read().agg(F.max("refreshed_at")).first()[0]


def changed_days(
    sales_orders: DataFrame, order_items: DataFrame, watermark: TimeLike, max_ids: int = NARROW_ORDER_ID_LIMIT
) -> list[dt.date]:
    """Order dates touched by rows loaded after `watermark`.

    Changed orders are those with an order or line row created after the
    watermark; every version of a changed order touches its calendar date.
    Lines of unknown orders touch nothing. The result has one entry per
    calendar day, so it is collected.
    """
    mark = timestamp_value(watermark)
    changed = (
        sales_orders.where(F.col("created_at") > mark).select("order_id")
        .union(order_items.where(F.col("created_at") > mark).select("order_id"))
        .distinct()
    )
    changed = materialize(changed)
    if changed.limit(max_ids + 1).count() <= max_ids:
        changed = F.broadcast(changed)
    days = sales_orders.join(changed, "order_id", "left_semi").select(order_day("order_date").alias("d")).distinct()
    return sorted(r.d for r in days.collect() if r.d is not None)


def refresh_changed_days(
    table: SummaryTable,
    sales_orders: DataFrame,
    order_items: DataFrame,
    branches: DataFrame,
    sales_reps: DataFrame,
    watermark: TimeLike | None = None,
    run_time: TimeLike | None = None,
) -> list[dt.date]:
    """Refresh only the days touched by rows loaded since the watermark.

    The default watermark is the one the previous run recorded. After the
    summary is published, the newest created_at read becomes the new
    watermark; a failed run leaves the old one. Returns the refreshed days.
    """
    run_time = run_time or run_start_time()
    table.create_if_absent()
    table.finish_pending()
    if watermark is None:
        watermark = load_watermark(table) or dt.datetime.min
    newest = (
        sales_orders.select("created_at").union(order_items.select("created_at")).agg(F.max("created_at")).first()[0]
    )
    days = changed_days(sales_orders, order_items, watermark)
    refresh_days(table, sales_orders, order_items, branches, sales_reps, days, run_time)
    if newest is not None:
        table.set_property(LOAD_WATERMARK, newest.isoformat(sep=" "))
    return days


def month_pieces(start: dt.date, end: dt.date) -> list[tuple[dt.date, dt.date]]:
    """Calendar months of [start, end], clipped to the bounds, in date order."""
    pieces = []
    first = start
    while first <= end:
        following = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        pieces.append((first, min(end, following - dt.timedelta(days=1))))
        first = following
    return pieces


def backfill_key(start: dt.date, end: dt.date) -> str:
    return f"tillroll.backfill.{start}..{end}.done"


def backfill_summary(
    table: SummaryTable,
    sales_orders: DataFrame,
    order_items: DataFrame,
    branches: DataFrame,
    sales_reps: DataFrame,
    start_date: DateLike | None,
    end_date: DateLike | None,
) -> list[dt.date]:
    """Refresh [start_date, end_date] one calendar month at a time, resumably.

    Each finished month is recorded as a table property right after it is
    published, so a run stopped part-way and started again with the same
    bounds skips finished months. Per-order facts for the whole range are
    computed once and checkpointed; each month then aggregates its own slice.
    When the last month is done the record is cleared, so the next backfill of
    the same range starts anew. Returns the months done.
    """
    start, end = check_bounds(start_date, end_date)
    table.create_if_absent()
    table.finish_pending()
    key = backfill_key(start, end)
    done = set(filter(None, (table.get_property(key) or "").split(",")))
    todo = [(a, b) for a, b in month_pieces(start, end) if str(a) not in done]
    facts = materialize(order_sales_facts(sales_orders, order_items, DateScope.between(start, end)))
    finished = []
    for a, b in todo:
        piece = DateScope.between(a, b)
        source = measures_from_facts(facts.where(piece.day_predicate(F.col("report_date"))), branches, sales_reps)
        table.refresh_scope(source, piece, run_start_time())
        done.add(str(a))
        table.set_property(key, ",".join(sorted(done)))
        finished.append(a)
    table.set_property(key, "")
    return finished
