"""Tests that a small upsert merges only with candidate target rows instead of the whole table."""

from datetime import date, datetime

from pyspark.sql.functions import col

from salesmart.functions.dates import timestamp_ntz_literal
from salesmart.operators.bitsets import build_bitset, split_by_membership
from salesmart.operators.upsert import UpsertCounts, upsert
from tests.support import rows

EARLIER = datetime(2024, 1, 1)
LATER = datetime(2024, 2, 1)


def upsert_three_reasons(spark, staging, table):
    target = spark.range(2000).selectExpr(
        "nullif(if(id = 8, 7, id), 9) AS salesreasonid",
        "'old' AS name",
        "'kept' AS reasontype",
    )
    staging.seed(
        "salesreason",
        target.withColumn("modifieddate", timestamp_ntz_literal(EARLIER)),
        timestamp_ntz_literal(EARLIER),
    )
    batch = table(
        "salesreasonid int, name string", (3, "new"), (7, "new"), (5000, "new")
    )
    counts = staging.upsert(
        "salesreason", batch, timestamp_ntz_literal(LATER), "batch", date(2024, 1, 31)
    )
    assert counts == UpsertCounts(inserted=1, updated=2, table_rows=2000)
    existing_rows = [
        (n, "new" if n in (3, 7) else "old", "kept", EARLIER)
        for n in range(2000)
        if n not in (8, 9)
    ]
    expected = [
        *existing_rows,
        (5000, "new", None, LATER),
        (None, "old", "kept", EARLIER),
    ]
    assert rows(staging.read("salesreason").drop("modifieddate")) == expected


def test_unaffected_rows_are_excluded_from_merge(spark, staging, table, monkeypatch):
    counts = []
    monkeypatch.setattr(
        "salesmart.ingest.staging.upsert",
        lambda target, *args: counts.append(target.count()) or upsert(target, *args),
    )
    upsert_three_reasons(spark, staging, table)
    assert counts == [3]


def test_upsert_handles_key_hash_collisions(spark, staging, table, monkeypatch):
    monkeypatch.setattr("salesmart.operators.bitsets.SIEVE_BITS", 8)
    upsert_three_reasons(spark, staging, table)


def test_bitset_membership_is_exact(table):
    members = [-(2**63), -65, -1, 0, 63, 64, 2**33 + 31]
    non_members = [-64, -2, 1, 31, 65, 127, 2**63 - 1, None]
    df = table("n bigint", *[(n,) for n in members + non_members])
    splits = split_by_membership(
        df, col("n"), build_bitset(df.filter(col("n").isin(members)), col("n"))
    )
    assert [[n for (n,) in rows(split)] for split in splits] == [members, non_members]
