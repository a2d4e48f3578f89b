"""Tests for shuffles during batch validation when automatic broadcast joins are disabled."""

from pyspark.sql import DataFrameWriter

from salesmart.clock import YEAR_END_RUN
from salesmart.ingest.loads import load_full
from salesmart.sources.extracts import ExtractSource
from tests.support import rows


def test_no_shuffle_to_check_valid_keys_or_drop_invalid_rows(
    spark, shop, lake, staging, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shop.add("employee", businessentityid=2, vacationhours=999)
    shop.add("person", businessentityid=2)
    validation_plans = []
    staging_plans = []
    write = DataFrameWriter.parquet

    def capture_plan(writer, path):
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        if writer._df.columns == ["_row", "broken_rules"]:
            validation_plans.append(plan)
        if path.startswith(staging.tables.root):
            staging_plans.append(plan)
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    load_full(
        ExtractSource(spark, shop.extracts().folder, ["person", "employee"]),
        lake,
        staging,
        YEAR_END_RUN,
    )
    assert rows(staging.read("employee"), "businessentityid") == [(1,)]
    assert rows(staging.quarantine.read("employee"), "broken_rules") == [
        (["range:vacationhours"],)
    ]
    assert ["Join" in plan for plan in validation_plans] == [False, False]
    assert ["Exchange hashpartitioning" in plan for plan in staging_plans] == [
        False,
        False,
    ]
