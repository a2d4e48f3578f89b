"""Compare multi-step load jobs with a row-by-row reference loader."""

from collections import Counter

import pytest

from salesmart.catalog import TABLES, TYPED_TABLES
from salesmart.clock import CUTOVER_DAY, CUTOVER_RUN, FIRST_DAILY_RUN, YEAR_END_RUN
from salesmart.ingest.jobs import quarantine_retry
from salesmart.plans.jobs import staging_all_tables_run
from tests.row_by_row import ReferenceLoader
from tests.support import find_format_violation, rows


@pytest.fixture(params=["medium_extracts", "awkward_extracts"])
def loader(request):
    return ReferenceLoader(request.getfixturevalue(request.param))


def test_quarantine_retry_matches_reference_loader(spark, loader):
    rejected = loader.load(loader.state(CUTOVER_DAY), CUTOVER_RUN.run_date)
    changes = [row for row in loader.state() if row.day > CUTOVER_DAY]
    changed_keys = {(row.table, row.name) for row in changes}
    retried = {row for row in rejected if (row.table, row.name) not in changed_keys}
    quarantined = set(loader.load([*changes, *retried], YEAR_END_RUN.run_date))
    assert rows(quarantine_retry(spark, loader.folder)) == sorted(
        (
            row.table,
            row.name,
            (
                "held"
                if row in quarantined
                else "released" if row in retried else "superseded"
            ),
        )
        for row in rejected
    )


def test_full_and_daily_loads_of_all_tables_match_reference_loader(spark, loader):
    def is_malformed(row):
        return any(
            find_format_violation(field, row.cells.get(field.name))
            for field in TABLES[row.table].fields
        )

    day, cart_items = FIRST_DAILY_RUN.data_date, set()
    carts = loader.query(
        """SELECT data_date, fault, productid::VARCHAR, shoppingcartitemid
           FROM lake_conform_records JOIN shoppingcartitem_csv USING (record_id)"""
    )
    ((currency_count,),) = loader.query("SELECT count(*) FROM currency_feed_load")
    counts = {("full", "currency"): (currency_count, 0, currency_count)}
    changes = [row for row in loader.state(day) if row.modified == day]
    for mode, clock, batch, records in (
        (
            "full",
            CUTOVER_RUN,
            loader.state(CUTOVER_DAY),
            [record for record in carts if record[0] < day],
        ),
        (
            "daily",
            FIRST_DAILY_RUN,
            changes,
            [record for record in carts if record[0] == day],
        ),
    ):
        rejected = Counter(
            row.table for row in loader.load(batch, clock.run_date, is_malformed)
        )
        extracted = Counter(row.table for row in batch)
        counts |= {
            (mode, name): (extracted[name], rejected[name], len(loader.staged[name]))
            for name in TYPED_TABLES
        }
        valid_items = [
            item
            for _, error, product, item in records
            if not error and product in loader.staged["product"]
        ]
        cart_items.update(valid_items)
        counts[mode, "shoppingcartitem"] = (
            len(records),
            len(records) - len(valid_items),
            len(cart_items),
        )
    assert rows(staging_all_tables_run(spark, loader.folder)) == sorted(
        (*key, "success" if row_counts[0] else "skipped", *row_counts)
        for key, row_counts in counts.items()
    )
