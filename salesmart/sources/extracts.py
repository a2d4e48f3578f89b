"""Read order system tables from a folder of Parquet extracts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from salesmart.catalog import CART, CURRENCY, TABLES, TableSpec
from salesmart.functions.dates import in_date_range
from salesmart.functions.keys import format_key
from salesmart.operators.versions import latest
from salesmart.sources import feed
from salesmart.sources.source import Aliases, Extract

# These tables keep every version of a row, with its delivery date in ``data_date``. Deliveries may be duplicated.
VERSIONED_TABLES = ("product", "salesorderheader", "salesorderdetail")
# Each group shares one extract, with ``source_table`` as the discriminator column.
LOOKUP_TABLES = (
    "shipmethod",
    "currencyrate",
    "salesreason",
    "salesterritory",
    "specialoffer",
)
ASSIGNMENT_TABLES = (
    "specialofferproduct",
    "salespersonquotahistory",
    "salesterritoryhistory",
)

CART_RECORD_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("data_date", DateType()),
        StructField("header_line", StringType()),
        StructField("record_text", StringType()),
    ]
)


class ExtractSource:
    """A ``Source`` over a folder of extracts that handles their file layout and row versioning.

    A table's files are listed on first access, so all steps of a job see the same rows. The extracts include history,
    so a full load can read the source ``as_of`` an earlier date, or only the rows that ``changed_after`` a date.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: Sequence[str] = tuple(TABLES),
        as_of: date | None = None,
        changed_after: date | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.tables = tuple(tables)
        self._as_of = as_of
        self._changed_after = changed_after
        self._opened: dict[str, DataFrame] = {}

    def extract(
        self, name: str, day: date | None = None, aliases: Aliases | None = None
    ) -> Extract:
        if aliases:
            raise ValueError(
                "extracts have the catalogue's own columns; a mapping is for exports and databases"
            )
        if name == CURRENCY.name:
            return Extract(self.feed_responses(), "feed_responses")
        if name == CART.name:
            date_filter = (
                self._in_period(col("data_date"))
                if day is None
                else col("data_date") == day
            )
            return Extract(self.cart_records().filter(date_filter), "cart_records")
        if day is not None:
            return Extract(self.modified_on(name, day))
        date_col = (
            col("data_date") if name in VERSIONED_TABLES else to_date("modifieddate")
        )
        return Extract(
            self._latest(name, self.raw(name).filter(self._in_period(date_col)))
        )

    def raw(self, name: str) -> DataFrame:
        """Return rows as delivered, including all versions and duplicates, with ``data_date`` for versioned tables."""
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def versions(self, name: str) -> DataFrame:
        """Return the ``raw`` rows with duplicate deliveries removed."""
        df = self.raw(name)
        return (
            latest(df, [*TABLES[name].key, "data_date"], "data_date")
            if name in VERSIONED_TABLES
            else df
        )

    def current(self, name: str, **derived_cols: Column) -> DataFrame:
        """Return the latest version of each row.

        ``derived_cols`` are added before deduplication, so their input columns need not be shuffled.
        """
        df = self.raw(name)
        return self._latest(name, df.withColumns(derived_cols) if derived_cols else df)

    def state_on(self, name: str, day: date) -> DataFrame:
        """Return the table's snapshot at the end of ``day``. The currency feed has no history and is read in full."""
        df = self.raw(name)
        if name in VERSIONED_TABLES:
            return self._latest(name, df.filter(col("data_date") <= day))
        return (
            df if name == CURRENCY.name else df.filter(to_date("modifieddate") <= day)
        )

    def delivered_after(self, name: str, day: date) -> DataFrame:
        """Return the current rows of a versioned table that were delivered after ``day``."""
        return self._latest(name, self.raw(name).filter(col("data_date") > day))

    def modified_on(self, name: str, day: date) -> DataFrame:
        """Return the rows last modified on ``day``, as of the end of that day. Late-arriving rows are missed."""
        df = self.raw(name)
        on_day = in_date_range("modifieddate", day)
        if name in VERSIONED_TABLES:
            # Versions delivered before the day's first change cannot supersede its changes, so skip shuffling them.
            first_delivery = (
                self.raw(name).filter(on_day).agg(F.min("data_date")).scalar()
            )
            df = self._latest(
                name, df.filter(col("data_date").between(first_delivery, day))
            )
        return df.filter(on_day)

    def feed_responses(self) -> DataFrame:
        """Return the responses fetched from the currency feed."""
        lookup_schema = StructType.fromDDL(
            "lookup_id bigint, modifieddate timestamp_ntz, payload string"
        )
        return self._unstack("lookups", CURRENCY.name, lookup_schema).toDF(
            "fetch_id", "fetched_at", "payload"
        )

    def cart_records(self) -> DataFrame:
        """Return the raw records of the daily cart files, each with its file's header."""
        return self._scan("shoppingcartitem_csv", CART_RECORD_SCHEMA)

    def _in_period(self, date_col: Column) -> Column:
        as_of_filter = date_col <= self._as_of if self._as_of else lit(True)
        return (
            as_of_filter & (date_col > self._changed_after)
            if self._changed_after
            else as_of_filter
        )

    def _open(self, name: str) -> DataFrame:
        spec = TABLES[name]
        if name in VERSIONED_TABLES:
            return self._scan(name, delivery_schema(spec))
        if name in ASSIGNMENT_TABLES:
            return self._unstack("assignments", name, spec.schema)
        if name in LOOKUP_TABLES:
            key_field, *value_fields = spec.schema.fields
            lookup_schema = StructType(
                [StructField("lookup_id", key_field.dataType), *value_fields]
            )
            return self._unstack("lookups", name, lookup_schema).withColumnRenamed(
                "lookup_id", key_field.name
            )
        if spec is CURRENCY:
            return feed.get_latest_currencies(feed.entries(self.feed_responses()))
        return self._scan(name, spec.schema)

    def _scan(self, extract_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{extract_name}.parquet"
        )

    def _unstack(self, extract_name: str, name: str, schema: StructType) -> DataFrame:
        df = self._scan(extract_name, schema.add("source_table", StringType()))
        return df.filter(col("source_table") == name).drop("source_table")

    def _latest(self, name: str, df: DataFrame) -> DataFrame:
        return (
            latest(df, TABLES[name].key, "data_date").drop("data_date")
            if name in VERSIONED_TABLES
            else df
        )


def delivery_schema(spec: TableSpec, only: Sequence[str] | None = None) -> StructType:
    """Return a versioned table's schema as delivered, with ``data_date``. ``only`` restricts the non-key columns."""
    fields = [
        field
        for field in spec.schema
        if only is None or field.name in (*spec.key, *only)
    ]
    return StructType(fields).add("data_date", DateType())


def row_key(name: str) -> Column:
    """Build a string identifier for a current row. Assignments use ``rowguid``, as their keys may repeat or be null."""
    return (
        col("rowguid") if name in ASSIGNMENT_TABLES else format_key(*TABLES[name].key)
    )
