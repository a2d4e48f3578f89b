"""The calendar dimension. Fact tables retain only dates present in this dimension."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    dayofmonth,
    explode,
    isnull,
    lit,
    make_date,
    to_date,
    when,
    zeroifnull,
)

from salesmart.operators.joins import lookup, anti_join
from salesmart.scratch import new_scratch_path
from salesmart.sources.tables import TableReader, TableStore, create_small_dataframe

CALENDAR_TABLE = "dim_date"
COVERAGE_TABLE = "calendar_coverage"
SCHEMA = "date_id int, date_actual date, year_actual int, month_actual int"
FIRST_DAY = date(2020, 1, 1)
LAST_DAY = date(2025, 12, 31)

# Staging tables that need date key lookups: {staging table: (fact table, {date column: date key column})}.
DATED_TABLES = {
    "salesorderheader": (
        "fact_order",
        {"orderdate": "order_date", "duedate": "due_date", "shipdate": "ship_date"},
    ),
    "salespersonquotahistory": (
        "fact_sales_quota_history",
        {"quotadate": "quota_date"},
    ),
    "salesterritoryhistory": (
        "fact_sales_territory_history",
        {"startdate": "start_date", "enddate": "end_date"},
    ),
}
_COVERAGE_KEY = ["table_name", "column_name", "year_actual"]


@dataclass(frozen=True)
class CalendarOptions:
    """Configures the calendar source and whether to add whole years to cover missing staged dates.

    By default, a calendar seeded from ``csv`` stays fixed, including in later runs. Any other calendar is extended.
    """

    csv: str | None = None
    extend: bool | None = None


DEFAULT_CALENDAR = CalendarOptions()


def update_calendar(
    staged: TableReader, warehouse: TableStore, options: CalendarOptions, initial: bool
) -> None:
    """Write the calendar for a build, recording its coverage before any extension in ``calendar_coverage``.

    An ``initial`` build ignores the existing calendar. Other builds rewrite the calendar only if it changes.
    """
    spark = warehouse.spark
    existing = (
        create_small_dataframe(spark, [], SCHEMA)
        if initial
        else warehouse.read(CALENDAR_TABLE)
    )
    calendar = read_seed(spark, options.csv) if options.csv else existing
    is_fixed = bool(options.csv or existing.schema["date_actual"].metadata.get("fixed"))
    extend = not is_fixed if options.extend is None else options.extend
    changed = initial or bool(
        options.csv
        and calendar.exceptAll(existing).union(existing.exceptAll(calendar)).head()
    )

    coverage = warehouse.replace(
        COVERAGE_TABLE,
        date_coverage(staged, calendar).withColumn("extended", lit(extend)),
    )
    uncovered_years = coverage.filter("uncovered_rows > 0").select(
        make_date("year_actual", lit(1), lit(1)).alias("day")
    )
    if extend and not uncovered_years.isEmpty():
        new_dates = anti_join(
            generate_covering_calendar(uncovered_years, ["day"]),
            calendar.select("date_actual"),
        )
        calendar = calendar.unionByName(new_dates)
        changed = True
    if changed:
        warehouse.replace(
            CALENDAR_TABLE, calendar.withMetadata("date_actual", {"fixed": is_fixed})
        )


def date_coverage(staged: TableReader, calendar: DataFrame) -> DataFrame:
    """Count ``staged_rows`` and ``uncovered_rows`` (date missing from the calendar) per date column and year."""
    dates = {
        table: staged(table).select(*map(to_date, date_keys))
        for table, (_, date_keys) in DATED_TABLES.items()
    }
    daily_counts = lookup(
        _count_rows_per_value(dates),
        calendar.select("date_actual", "date_id"),
        {"value": "date_actual"},
        "left",
    )
    uncovered_count = zeroifnull(F.sum(when(isnull("date_id"), col("count"))))
    by_year = daily_counts.withColumn("year_actual", F.year("value")).groupBy(
        *_COVERAGE_KEY
    )
    return by_year.agg(
        F.sum("count").alias("staged_rows"), uncovered_count.alias("uncovered_rows")
    )


def fact_rows_per_year(warehouse: TableReader, count_column: str) -> DataFrame:
    """Count fact rows with a matching date key per date column and year, as ``count_column``."""
    keys = {
        table: warehouse(fact).select(*date_keys.values())
        for table, (fact, date_keys) in DATED_TABLES.items()
    }
    daily_counts = lookup(
        _count_rows_per_value(keys), warehouse(CALENDAR_TABLE), {"value": "date_id"}
    )
    return daily_counts.groupBy(*_COVERAGE_KEY).agg(F.sum("count").alias(count_column))


def days(
    spark: SparkSession, start_date: date, end_date: date, date_column: str
) -> DataFrame:
    """Return one row per day from ``start_date`` to ``end_date``, inclusive."""
    offsets = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(
        date_add(lit(start_date), col("id").cast("int")).alias(date_column)
    )


def generate_calendar(
    spark: SparkSession, start_date: date = FIRST_DAY, end_date: date = LAST_DAY
) -> DataFrame:
    """Generate a calendar for a date range, keyed by ``yyyyMMdd``."""
    return _add_calendar_columns(days(spark, start_date, end_date, "date_actual"))


def generate_covering_calendar(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Generate a full-year calendar for every year found in the given timestamp columns."""
    years = df.select(explode(array(*map(F.year, columns))).alias("year")).distinct()
    return _add_calendar_columns(
        years.selectExpr(
            "explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31))) date_actual"
        )
    )


def write_seed(
    spark: SparkSession, start_date: date = FIRST_DAY, end_date: date = LAST_DAY
) -> str:
    """Write a calendar seed CSV for teams that do not maintain their own, and return its path."""
    path = new_scratch_path(spark, "calendar")
    generate_calendar(spark, start_date, end_date).write.csv(path, header=True)
    return path


def standard_calendar(spark: SparkSession) -> CalendarOptions:
    """Return options for the fixed 2020-2025 calendar used by the built-in jobs."""
    return CalendarOptions(write_seed(spark))


def read_seed(spark: SparkSession, path: str) -> DataFrame:
    """Read a calendar seed CSV. A header mismatch or malformed row fails the job."""
    return spark.read.csv(
        path, SCHEMA, header=True, enforceSchema=False, mode="FAILFAST"
    )


def _count_rows_per_value(tables: dict[str, DataFrame]) -> DataFrame:
    """Count rows per table, column and non-null value. Columns map by position to those in ``DATED_TABLES``."""
    unpivoted_dfs = [
        df.toDF(*DATED_TABLES[table][1])
        .unpivot([], None, "column_name", "value")
        .select(lit(table), "*")
        for table, df in tables.items()
    ]
    values = reduce(DataFrame.union, unpivoted_dfs).toDF(
        "table_name", "column_name", "value"
    )
    return values.dropna().groupBy(*values.columns).count()


def _add_calendar_columns(dates: DataFrame) -> DataFrame:
    year = F.year("date_actual")
    month = F.month("date_actual")
    day = dayofmonth("date_actual")
    return dates.select(
        (year * 10000 + month * 100 + day).alias("date_id"),
        "date_actual",
        year.alias("year_actual"),
        month.alias("month_actual"),
    )
