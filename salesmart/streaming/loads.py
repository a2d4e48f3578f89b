"""Streaming jobs that load tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
)

from salesmart.catalog import CART, LINES, PRODUCTS
from salesmart.concurrency import run_concurrently
from salesmart.functions.dates import next_midnight
from salesmart.ingest.carts import BAD_RECORD_COLUMNS
from salesmart.ingest.records import conform
from salesmart.operators.joins import semi_join, anti_join
from salesmart.sources.extracts import CART_RECORD_SCHEMA, delivery_schema
from salesmart.streaming.base import StreamJob
from salesmart.warehouse.dimensions import product_from_deliveries


class StagedLines(StreamJob):
    """Upserts the latest version of each order line with its first-seen date. Files may arrive in any order."""

    inputs = {LINES.name: delivery_schema(LINES)}

    def apply(self, batches: Mapping[str, DataFrame], batch_id: str) -> None:
        lines = batches[LINES.name]
        payload = struct(*[name for name in lines.columns if name not in LINES.key])

        def merge_versions(df: DataFrame) -> DataFrame:
            first_seen = F.min("first_data_date").alias("first_data_date")
            merged = df.groupBy(*LINES.key).agg(
                max_by(payload, "data_date").alias("newest"), first_seen
            )
            return merged.select(*LINES.key, "newest.*", "first_data_date")

        self._merge(
            LINES.name,
            lines.withColumn("first_data_date", col("data_date")),
            LINES.key,
            merge_versions,
        )

    def result(self) -> DataFrame:
        return self.store.read(LINES.name)


class CartIngest(StreamJob):
    """Appends cart records exactly once: valid ones to a typed table with defaults applied, the rest to quarantine."""

    inputs = {"cart_records": CART_RECORD_SCHEMA}

    def apply(self, batches: Mapping[str, DataFrame], batch_id: str) -> None:
        records = conform(batches["cart_records"], CART).persist()
        defaults = CART.defaults(next_midnight("data_date"))
        filled_columns = [
            coalesce(name, defaults.get(name, name)).alias(name)
            for name in CART.columns
        ]
        outputs = {
            CART.name: records.filter(isnull("fault")).select(
                "record_id", "data_date", *filled_columns
            ),
            "quarantine": records.filter(isnotnull("fault")).select(
                *BAD_RECORD_COLUMNS
            ),
        }
        try:
            run_concurrently(
                self.spark,
                outputs,
                lambda name: self.store.append(name, outputs[name], batch_id),
            )
        finally:
            records.unpersist()

    def result(self) -> DataFrame:
        """Return stored record counts and total quantity by date and validation outcome."""
        valid_df = self.store.read(CART.name).select(
            "data_date", lit("valid").alias("outcome"), "quantity"
        )
        quarantined_df = self.store.read("quarantine").select(
            "data_date", col("fault").alias("outcome")
        )
        return (
            valid_df.unionByName(quarantined_df, allowMissingColumns=True)
            .groupBy("data_date", "outcome")
            .agg(
                count("*").alias("record_count"),
                F.sum("quantity").alias("total_quantity"),
            )
        )


class ProductHistory(StreamJob):
    """Maintains the SCD Type 2 product dimension. Input must arrive in date order; a batch may span multiple days."""

    inputs = {PRODUCTS.name: delivery_schema(PRODUCTS)}

    def apply(self, batches: Mapping[str, DataFrame], batch_id: str) -> None:
        versions = batches[PRODUCTS.name].dropDuplicates([*PRODUCTS.key, "data_date"])
        product_keys = (
            batches[PRODUCTS.name]
            .select(col("productid").alias("nk_product"))
            .distinct()
        )

        def update_history(history: DataFrame) -> DataFrame:
            updated_history = product_from_deliveries(
                versions, semi_join(history, product_keys)
            )
            return anti_join(history, product_keys).unionByName(updated_history)

        if self.store.exists("dim_product"):
            self.store.revise("dim_product", product_keys, update_history)
        else:
            self.store.replace(
                "dim_product", product_from_deliveries(versions), key="nk_product"
            )

    def result(self) -> DataFrame:
        return self.store.read("dim_product")
