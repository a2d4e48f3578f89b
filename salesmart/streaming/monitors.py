"""Streaming jobs that maintain metrics and alerts. Every step is idempotent."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    date_add,
    datediff,
    isnotnull,
    isnull,
    to_date,
    when,
)

from salesmart.catalog import HEADERS, LINES, TABLES
from salesmart.concurrency import run_concurrently
from salesmart.functions.money import coalesce_zero
from salesmart.operators.joins import lookup, semi_join, anti_join
from salesmart.operators.versions import latest
from salesmart.sources.extracts import delivery_schema
from salesmart.sources.tables import TableReader
from salesmart.streaming.base import StreamJob
from salesmart.warehouse.calendar import CALENDAR_TABLE
from salesmart.warehouse.facts import HEADER_DATES, HEADER_IDS, order_summary

_MONTH_COLUMNS = ("year_actual", "month_actual")
_SUM_COLUMNS = ("total_orders", "total_units", "total_revenue", "priced_orders")


class MonthlySales(StreamJob):
    """Incrementally maintains monthly totals of the order fact. Headers and lines may arrive in any order.

    Each order's contribution is stored and recomputed whenever a batch affects that order. The delta is applied to the
    totals, including when the order moves to another month or no longer qualifies. Only affected orders are read.
    """

    inputs = {
        HEADERS.name: delivery_schema(
            HEADERS, only=[*HEADER_DATES, *HEADER_IDS, "totaldue"]
        ),
        LINES.name: delivery_schema(
            LINES, only=["productid", "specialofferid", "orderqty"]
        ),
    }

    def __init__(
        self, spark: SparkSession, inbox: str, root: str, dimensions: TableReader
    ):
        super().__init__(spark, inbox, root)
        self.dimensions = dimensions

    def apply(self, batches: Mapping[str, DataFrame], batch_id: str) -> None:
        order_ids = reduce(
            DataFrame.union, [df.select("salesorderid") for df in batches.values()]
        ).distinct()

        def stage_input(name: str) -> DataFrame:
            key_columns = TABLES[name].key
            self._merge(
                name,
                batches[name],
                key_columns,
                lambda df: latest(df, key_columns, "data_date"),
            )
            return semi_join(
                self.store.read(name, near=order_ids),
                order_ids,
                skewed=name == LINES.name,
            )

        staged = run_concurrently(self.spark, batches, stage_input)
        affected_keys = order_ids.toDF("nk_sales_order")
        new_sales = self.store.replace(
            "batch_sales", self._contributions(staged.__getitem__), batch_id
        )
        old_sales = semi_join(
            self.store.read("order_sales", new_sales.schema, near=affected_keys),
            affected_keys,
        )
        retractions = old_sales.select(
            *_MONTH_COLUMNS, *[(-col(name)).alias(name) for name in _SUM_COLUMNS]
        )
        additions = new_sales.drop("nk_sales_order")
        combined = (
            self.store.read("monthly_sales", additions.schema)
            .unionByName(additions)
            .unionByName(retractions)
        )
        totals = combined.groupBy(*_MONTH_COLUMNS).agg(
            *[F.sum(name).alias(name) for name in _SUM_COLUMNS]
        )
        # Write the totals first and only once per batch, while the contributions they retract are still stored.
        self.store.replace("monthly_sales", totals.filter("total_orders > 0"), batch_id)
        self.store.replace_matching("order_sales", affected_keys, new_sales)

    def result(self) -> DataFrame:
        revenue = when(col("priced_orders") > 0, col("total_revenue"))
        return (
            self.store.read("monthly_sales")
            .withColumn("total_revenue", revenue)
            .drop("priced_orders")
        )

    def _contributions(self, staged: TableReader) -> DataFrame:
        orders = order_summary(staged, self.dimensions)
        return lookup(
            orders, self.dimensions(CALENDAR_TABLE), {"order_date": "date_id"}
        ).select(
            "nk_sales_order",
            *_MONTH_COLUMNS,
            col("lines").alias("total_orders"),
            col("units").alias("total_units"),
            coalesce_zero(col("total_due") * col("lines")).alias("total_revenue"),
            isnotnull("total_due").cast("long").alias("priced_orders"),
        )


class OrphanLineAlerts(StreamJob):
    """Alerts on order lines whose header has not arrived within ``grace_days``. Input must arrive in date order.

    A line stays pending until the header stream passes its deadline. Each alert is emitted once and never retracted.
    """

    inputs = {
        HEADERS.name: delivery_schema(HEADERS, only=[]),
        LINES.name: delivery_schema(LINES, only=[]),
    }
    grace_days = 3

    def apply(self, batches: Mapping[str, DataFrame], batch_id: str) -> None:
        headers = batches[HEADERS.name].select(
            "salesorderid", col("data_date").alias("header_date")
        )
        self._merge(
            "first_headers",
            headers,
            HEADERS.key,
            lambda df: _deduplicate_earliest(df, "header_date"),
        )

        lines = batches[LINES.name].select(
            *LINES.key, col("data_date").alias("line_date")
        )
        candidates = self._unalerted(
            _deduplicate_earliest(
                self.store.read("waiting", lines.schema).union(lines), "line_date"
            )
        )
        deadline = date_add("line_date", self.grace_days)
        unmatched = lookup(
            candidates,
            self.store.read("first_headers", near=candidates),
            HEADERS.key,
            "left",
            skewed=True,
        ).filter(isnull("header_date") | (col("header_date") > deadline))
        pending_lines = self.store.replace("waiting", unmatched.drop("header_date"))
        dates = headers.select("header_date")
        high_watermark = (
            self.store.read("last_header_day", dates.schema)
            .union(dates)
            .agg(F.max("header_date"))
        )
        high_watermark = self.store.replace(
            "last_header_day", high_watermark.toDF("header_date")
        )
        self._raise(pending_lines.filter(deadline < high_watermark.scalar()))

    def finish(self) -> None:
        """Emit alerts for all pending lines. Call this when no more headers will arrive."""
        self._raise(self.store.read("waiting"))

    def result(self) -> DataFrame:
        return self.store.read("alerts")

    def _raise(self, lines: DataFrame) -> None:
        self._merge(
            "alerts",
            lines,
            LINES.key,
            lambda df: _deduplicate_earliest(df, "line_date"),
        )

    def _unalerted(self, lines: DataFrame) -> DataFrame:
        return anti_join(
            lines,
            self.store.read("alerts", lines.schema, near=lines).select(*LINES.key),
        )


class ChangeCounts(StreamJob):
    """Tracks header change counts and arrival delays by modification date. Redelivered changes are deduplicated."""

    inputs = {HEADERS.name: delivery_schema(HEADERS, only=["modifieddate"])}

    def apply(self, batches: Mapping[str, DataFrame], batch_id: str) -> None:
        key_columns = ["modified_day", "salesorderid", "modifieddate"]
        changes = (
            batches[HEADERS.name]
            .withColumn(key_columns[0], to_date("modifieddate"))
            .select(*key_columns, "data_date")
        )
        self._merge(
            "changes",
            changes,
            key_columns,
            lambda df: _deduplicate_earliest(df, "data_date"),
        )

        # Safe to broadcast: there is at most one row per calendar day.
        affected_dates = broadcast(changes.select("modified_day").distinct())
        delay_days = datediff("data_date", "modified_day")
        counts = (
            semi_join(self.store.read("changes", near=affected_dates), affected_dates)
            .groupBy("modified_day")
            .agg(
                count("*").alias("change_count"),
                count_if(delay_days > 0).alias("late_changes"),
                F.max(delay_days).alias("max_delay_days"),
            )
        )
        self.store.replace_matching("change_counts", affected_dates, counts)

    def result(self) -> DataFrame:
        return self.store.read("change_counts")


def _deduplicate_earliest(df: DataFrame, date_column: str) -> DataFrame:
    """Deduplicate on all columns except ``date_column``, keeping the earliest date."""
    return df.groupBy(*[name for name in df.columns if name != date_column]).agg(
        F.min(date_column).alias(date_column)
    )
