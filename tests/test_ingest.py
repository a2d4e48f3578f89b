from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from salesmart.catalog import CART, TABLES, TYPED_TABLES, Range
from salesmart.clock import (
    CUTOVER_DAY,
    CUTOVER_RUN,
    FIRST_DAILY_RUN,
    ONE_DAY,
    YEAR_END_RUN,
    RunClock,
)
from salesmart.functions.dates import timestamp_ntz_literal
from salesmart.ingest import carts
from salesmart.ingest.jobs import seed_staging
from salesmart.ingest.loads import LoadOptions, backfill, load_day, load_full
from salesmart.ingest.manifest import MANIFEST_TABLE
from salesmart.ingest.records import conform
from salesmart.ingest.retries import retry_outcomes
from salesmart.ingest.sequences import append_with_ids
from salesmart.ingest.staging import Staging, ForeignKeyViolationError
from salesmart.operators.upsert import BatchKeyError
from salesmart.sources.extracts import ExtractSource
from salesmart.sources.receipts import ManifestLog
from tests.support import rows

DAY = FIRST_DAILY_RUN.data_date
ORDER_TABLES = ("salesorderheader", "salesorderdetail")
RECORD_SCHEMA = (
    "record_id bigint, data_date date, header_line string, record_text string"
)
SHORT_HEADER = "shoppingcartitemid,shoppingcartid,productid"


def test_catalog_lists_parents_first_and_declares_all_constraints():
    names = list(TABLES)
    assert all(
        names.index(parent) < names.index(name)
        for name in names
        for parent in TABLES[name].parents
    )
    assert sum(len(spec.foreign_keys) for spec in TABLES.values()) == 22
    assert sum(len(spec.checks) for spec in TABLES.values()) == 45
    assert (
        sum(
            isinstance(check, Range)
            for spec in TABLES.values()
            for check in spec.checks
        )
        == 32
    )


def test_conform_reports_first_validation_error_per_record(table):
    # Synthetic records, most of them deliberately invalid.
    expected = {
        '279.0,"a ""b"",\nc","3",1,2024-02-29 23:59:59.5': None,
        f"1,{'😀' * 50},3,1,2024-01-01 00:00:00": None,
        '1,"open,3,1,2024-01-01 00:00:00': "shape",
        '1,a"b,3,1,2024-01-01 00:00:00': "shape",
        "1,a,3,1,2024-01-01 00:00:00,": "shape",
        "": "shape",
        "279.5,,3,1,2024-01-01 00:00:00": "type",
        "1,a,3,2147483648,2024-01-01 00:00:00": "type",
        "1,a, 3,1,2024-01-01 00:00:00": "type",
        "1,a,3,1,2023-02-29 00:00:00": "type",
        "1,a,3,1,2024-01-01": "type",
        '1,"",3,0,2024-01-01 00:00:00': "missing",
        "1,a,3,,2024-01-01 00:00:00": "missing",
        '1,"' + 'x""' * 200_000 + '",3,0,2024-01-01 00:00:00': "length",
        "1,a,3,0,2024-01-01 00:00:00": "range",
    }
    header = f"{SHORT_HEADER},quantity,modifieddate"
    conformed = conform(
        table(
            RECORD_SCHEMA, *[(n, DAY, header, text) for n, text in enumerate(expected)]
        ),
        CART,
    )
    assert rows(conformed, "record_id", "fault") == list(enumerate(expected.values()))
    expected_first_row = (
        279,
        'a "b",\nc',
        1,
        3,
        None,
        datetime(2024, 2, 29, 23, 59, 59, 500000),
    )
    assert rows(conformed.filter("record_id = 0"), *CART.columns) == [
        expected_first_row
    ]


def test_incremental_cart_load_matches_bulk_load_and_is_idempotent(
    spark, table, staging, tmp_path
):
    records = table(
        RECORD_SCHEMA,
        (1, date(2024, 8, 1), f"{SHORT_HEADER},quantity", "1,a,7,5"),
        (2, date(2024, 8, 1), SHORT_HEADER, "broken"),
        (3, date(2024, 8, 2), SHORT_HEADER, "1,b,8"),
        (4, date(2024, 8, 2), SHORT_HEADER, "2,c,9"),
    )
    first_ts = datetime(2024, 8, 2)
    second_ts = datetime(2024, 8, 3)
    expected = [
        (1, "b", 5, 8, first_ts, first_ts, first_ts),
        (2, "c", 1, 9, second_ts, second_ts, second_ts),
    ]
    assert (
        rows(carts.load_records(records, Staging.at(spark, str(tmp_path / "together"))))
        == expected
    )
    carts.load_records(records.filter("record_id <= 2"), staging)
    assert (
        rows(carts.load_records(records.filter("record_id > 2"), staging)) == expected
    )
    assert rows(carts.load_records(records, staging)) == expected
    assert rows(
        staging.quarantine.read(carts.BAD_RECORDS_TABLE), "record_text", "fault"
    ) == [("broken", "shape")]


def test_invalid_cart_file_leaves_staged_rows_unchanged(table, staging):
    files = {
        1: ["1,a,7"],
        2: ["1,b,7", "x,b,7"],
        3: ["2,c,7", "2,c,7", "3,c,7"],
        4: ["1,d,7", "4,d,7"],
    }
    records = [
        (10 * n + i, date(2024, 8, n), SHORT_HEADER, text)
        for n in files
        for i, text in enumerate(files[n])
    ]
    carts.load_valid_files(table(RECORD_SCHEMA, *records[:1]), staging)
    outcomes = carts.load_valid_files(table(RECORD_SCHEMA, *records[1:]), staging)
    assert [row[1:] for row in rows(outcomes)] == [
        ("failed", 2, 1, 0, 0, 0, 1),
        ("failed", 3, 0, 1, 0, 0, 1),
        ("success", 2, 0, 0, 1, 1, 2),
    ]
    assert rows(staging.read(CART.name), "shoppingcartitemid", "shoppingcartid") == [
        (1, "d"),
        (4, "d"),
    ]
    violations = rows(
        staging.quarantine.read(carts.BAD_RECORDS_TABLE), "record_id", "fault"
    )
    assert violations == [(21, "type"), (30, "repeated_key"), (31, "repeated_key")]


def test_full_load_cascades_rejections_and_is_idempotent(shop, lake, staging):
    shop.add("person", businessentityid=2, firstname=None, emailpromotion=3)
    shop.add("person", businessentityid=3, title="far too long")
    shop.add("salescustomer", customerid=2, personid=2, storeid=None)
    shop.add("salespersonquotahistory")
    shop.order(1, salespersonid=None, comment=" \\N\n")
    shop.order(2, customerid=2)
    source = shop.extracts()

    manifests = [
        rows(load_full(source, lake, staging, YEAR_END_RUN, LoadOptions(formats=True)))
        for _ in range(2)
    ]
    assert manifests[0] == manifests[1] == rows(staging.logs.read(MANIFEST_TABLE))
    quarantined = TABLES.keys() & staging.quarantine.names()
    assert {
        name: rows(staging.quarantine.read(name), "broken_rules")
        for name in quarantined
    } == {
        "person": [
            (["length:title"],),
            (["required:firstname", "range:emailpromotion"],),
        ],
        "salescustomer": [(["foreign_key:person"],)],
        "salespersonquotahistory": [(["unique_key"],), (["unique_key"],)],
        "salesorderheader": [(["foreign_key:salescustomer"],)],
        "salesorderdetail": [(["foreign_key:salesorderheader"],)],
    }
    (order,) = rows(source.current("salesorderheader").filter("salesorderid = 1"))
    assert rows(staging.read("salesorderheader")) == [(*order, YEAR_END_RUN.local_time)]


def test_invalid_row_blocks_daily_load_until_reextracted(shop, lake, staging):
    shop.order(1)
    shop.add("person", DAY, businessentityid=2)
    shop.add("salescustomer", DAY, customerid=2, personid=2)
    shop.order(1, DAY, customerid=2)
    shop.order(2, DAY, freight=-1)
    shop.add("salesorderheader", CUTOVER_DAY, salesorderid=3, data_date=DAY)
    source = shop.extracts()
    seed_staging(source, staging, TYPED_TABLES, CUTOVER_DAY)

    manifest = load_day(source, lake, staging, FIRST_DAILY_RUN)
    assert rows(
        manifest.filter("status != 'skipped'"),
        "table_name",
        "status",
        "batch_rows",
        "table_rows",
    ) == [
        ("person", "success", 1, 2),
        ("salescustomer", "success", 1, 2),
        ("salesorderdetail", "blocked", 2, 1),
        ("salesorderheader", "failed", 2, 1),
        ("salesorderheadersalesreason", "blocked", 0, 0),
    ]
    assert rows(staging.read("salesorderheader"), "salesorderid", "customerid") == [
        (1, 1)
    ]
    assert rows(
        staging.quarantine.read("salesorderheader"), "salesorderid", "broken_rules"
    ) == [(2, ["range:freight"])]

    shop.tables["salesorderheader"][2]["freight"] = 0
    load_day(shop.extracts(), lake, staging, FIRST_DAILY_RUN, batch="2024-09-01-fixed")
    assert rows(
        staging.read("salesorderheader"), "salesorderid", "customerid", "created_at"
    ) == [
        (1, 2, CUTOVER_RUN.local_time),
        (2, 1, FIRST_DAILY_RUN.local_time),
    ]


def test_resumed_backfill_matches_sequential_daily_loads(
    spark, awkward_extracts, lake, tmp_path, monkeypatch
):
    staging = Staging.at(spark, str(tmp_path / "partitioned"), partition_rows=50)
    source = ExtractSource(spark, awkward_extracts)
    reference = Staging.at(spark, str(tmp_path / "one-by-one"))
    days = [date(2024, 9, n) for n in (1, 2, 3, 4)]
    for staging_area in (staging, reference):
        seed_staging(source, staging_area, ORDER_TABLES, CUTOVER_DAY)
    expected = []
    for name in sorted(ORDER_TABLES):
        for day in days:
            batch = source.versions(name).filter(col("data_date") == day)
            counts = reference.upsert(
                name, batch, timestamp_ntz_literal(datetime(2024, 9, day.day + 1))
            )
            expected.append(
                (name, day, counts.inserted, counts.updated, counts.table_rows)
            )

    original_add = ManifestLog.add

    def fail_before_order_detail_commit(manifest_log, name, *args):
        if (manifest_log.root, name) == (staging.tables.root, "salesorderdetail"):
            raise OSError("stopped for the test")
        original_add(manifest_log, name, *args)

    backfill_args = (source, lake, staging, ORDER_TABLES, days[0], days[-1])
    assert backfill(*backfill_args, max_batches=3).count() == 3
    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(ManifestLog, "add", fail_before_order_detail_commit)
        backfill(*backfill_args)
    assert (
        rows(
            backfill(*backfill_args),
            "table_name",
            "data_date",
            "inserted",
            "updated",
            "table_rows",
        )
        == expected
    )
    assert all(
        rows(staging.read(name)) == rows(reference.read(name)) for name in ORDER_TABLES
    )


def test_staging_rejects_batch_with_duplicate_keys(shop, staging):
    shop.add("salesreason", name="again")
    with pytest.raises(BatchKeyError):
        staging.upsert(
            "salesreason",
            shop.extracts().raw("salesreason"),
            timestamp_ntz_literal(YEAR_END_RUN.local_time),
        )
    assert not staging.tables.exists("salesreason")


def test_out_of_order_load_does_not_overwrite_newer_data(spark, shop, lake, staging):
    second_day = date(2024, 9, 2)
    third_day = date(2024, 9, 3)
    for day, status in ((DAY, 1), (second_day, 2), (third_day, 5)):
        shop.add("salesorderheader", day, status=status)
    shop.add("salesorderheader", CUTOVER_DAY, salesorderid=2, data_date=second_day)
    source = ExtractSource(spark, shop.extracts().folder, ["salesorderheader"])
    accept_options = LoadOptions("accept")

    load_day(source, lake, staging, RunClock.closing(third_day), accept_options)
    shop.tables["salesorderheader"][2]["status"] = 4
    backfill(shop.extracts(), lake, staging, source.tables, second_day, third_day)
    load_day(source, lake, staging, FIRST_DAILY_RUN, accept_options)
    staged = staging.read_dated("salesorderheader")
    assert rows(staged, "salesorderid", "status", "data_date") == [
        (1, 5, third_day),
        (2, 1, second_day),
    ]


def test_retry_releases_child_rows_and_drops_superseded_versions(
    spark, shop, lake, staging
):
    def load_changes(day, **options):
        changes = ExtractSource(
            spark,
            shop.extracts().folder,
            ORDER_TABLES,
            as_of=day,
            changed_after=day - ONE_DAY,
        )
        load_full(changes, lake, staging, RunClock.closing(day), LoadOptions(**options))

    days = [date(2024, 9, n) for n in (1, 2, 3)]
    seed_staging(shop.extracts(), staging, TYPED_TABLES, CUTOVER_DAY)
    for order_id in (1, 2, 3):
        shop.order(order_id, days[0], freight=-1)
    shop.order(2, days[1], orderqty=7)
    shop.add("salesorderheader", days[2], salesorderid=1)
    load_changes(days[0])
    load_changes(days[1])
    for _ in range(2):
        load_changes(days[2], retry=True)
        assert rows(retry_outcomes(staging), "outcome", "row_key") == [
            *[("held", key) for key in ("3", "3-0")],
            ("released", "1-0"),
            *[("superseded", key) for key in ("1", "2", "2-0")],
        ]
        assert rows(staging.read("salesorderdetail"), "salesorderid", "orderqty") == [
            (1, 1),
            (2, 7),
        ]
        assert [
            rows(staging.quarantine.read(name), "salesorderid") for name in ORDER_TABLES
        ] == [[(3,)], [(3,)]]


def test_delete_cascades_and_enforces_non_cascading_foreign_keys(shop, staging):
    shop.order(1, status=6, products=(1, 1))
    shop.order(2)
    shop.add("salesorderdetail", salesorderid=9)
    shop.add("salesorderheadersalesreason", salesorderid=1)
    seed_staging(
        shop.extracts(),
        staging,
        [*ORDER_TABLES, "salesorderheadersalesreason", "salescustomer"],
        DAY,
    )

    deleted_keys = staging.delete("salesorderheader", col("status") == 6)
    assert [keys.count() for keys in deleted_keys.values()] == [1, 2, 1]
    assert [rows(staging.read(name), "salesorderid") for name in deleted_keys] == [
        [(2,)],
        [(2,), (9,)],
        [],
    ]
    assert all(
        keys.isEmpty()
        for keys in staging.delete("salesorderheader", col("status") == 6).values()
    )
    with pytest.raises(ForeignKeyViolationError):
        staging.delete("salescustomer", lit(True))


def test_id_sequence_resumes_from_stored_counter(store, table):
    for batch_id, names in (("1", "ba"), ("2", ""), ("1", "ba"), ("3", "c")):
        numbered = append_with_ids(
            store, "t", table("name string", *zip(names)), ["name"], "id", batch_id
        )
    assert rows(numbered) == [("a", 1), ("b", 2), ("c", 3)]
