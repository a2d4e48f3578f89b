"""Jobs that fit and apply each model to the current order headers in an extract directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from salesmart.clock import YEAR_END_RUN
from salesmart.learning import demand, late_shipments, segments
from salesmart.scratch import materialize, new_scratch_path
from salesmart.sources.extracts import ExtractSource
from salesmart.sources.tables import TableStore


def customer_segments(
    spark: SparkSession, source_dir: str, as_of: date = YEAR_END_RUN.run_date
) -> DataFrame:
    """Compute each customer's recency, frequency and spend, and assign them to one of five learned segments."""
    profiles = materialize(
        segments.customer_profiles(_read_order_headers(spark, source_dir), as_of)
    )
    model_store = TableStore(spark, new_scratch_path(spark, "models"))
    segments.fit_segments(profiles, model_store)
    return segments.assign_segments(profiles, model_store)


def late_shipment_model(
    spark: SparkSession, source_dir: str, cutoff_date: date = date(2024, 7, 1)
) -> DataFrame:
    """Train on shipped orders placed before ``cutoff_date``, and return predictions and labels for the rest."""
    orders = late_shipments.add_late_label(_read_order_headers(spark, source_dir))
    is_train = to_date("orderdate") < cutoff_date
    path = new_scratch_path(spark, "late-shipment-model")
    late_shipments.train(orders.filter(is_train), path)
    return late_shipments.score(orders.filter(~is_train), path).select(
        "salesorderid", "is_late", "late_probability"
    )


def territory_order_forecast(
    spark: SparkSession, source_dir: str, first_month: date = date(2024, 10, 1)
) -> DataFrame:
    """Return forecast, baseline and actual monthly orders per territory for one quarter."""
    return demand.forecast_orders(_read_order_headers(spark, source_dir), first_month)


def _read_order_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    return ExtractSource(spark, source_dir).current("salesorderheader")
