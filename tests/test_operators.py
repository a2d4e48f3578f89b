"""Test the table operators on hand-written cases and against brute-force implementations."""

import itertools
import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit

from salesmart.operators.baskets import find_frequent_pairs
from salesmart.operators.changes import apply_changes, diff
from salesmart.operators.components import find_component_roots
from salesmart.operators.history import build_history, merge_history
from salesmart.operators.intervals import max_priority_per_day
from salesmart.operators.ranking import rank_all, rank_subset, top_n_per_group
from salesmart.operators.running import add_row_numbers, add_preceding_aggregates
from salesmart.operators.upsert import (
    BatchKeyError,
    UpsertCounts,
    preview_upsert,
    upsert,
    upsert_unless_stale,
)
from salesmart.operators.versions import value_as_of
from tests.support import sort_rows, rows


def test_upsert_overwrites_with_null_and_preserves_omitted_columns(table):
    target = table(
        "id int, name string, since int", (1, "a", 10), (2, "b", 10), (3, "c", None)
    )
    batch = table("id int, name string", (1, None), (3, "C"), (4, "d"))
    merged = upsert(target, batch, ["id"], {"since": lit(20)})
    assert rows(merged) == [(1, None, 10), (2, "b", 10), (3, "C", None), (4, "d", 20)]
    assert rows(upsert(merged, batch, ["id"], {"since": lit(30)})) == rows(merged)
    assert preview_upsert(target, batch, ["id"]) == UpsertCounts(
        inserted=1, updated=2, table_rows=4
    )


def test_upsert_replaces_all_target_rows_for_a_duplicate_key(table):
    target = table(
        "id int, name string, since int", (1, "a", 11), (1, "b", 10), (None, "c", 10)
    )
    batch = table("id int, name string", (1, "new"))
    assert rows(upsert(target, batch, ["id"])) == [(1, "new", 10), (None, "c", 10)]
    assert preview_upsert(target, batch, ["id"]) == UpsertCounts(
        inserted=0, updated=1, table_rows=2
    )


@pytest.mark.parametrize("keys", [[(1, 1), (1, 1)], [(1, None)]])
def test_batch_keys_must_be_unique_and_non_null(table, keys):
    with pytest.raises(BatchKeyError):
        preview_upsert(table("a int, b int"), table("a int, b int", *keys), ["a", "b"])


def test_stale_versions_are_rejected_within_and_across_batches(table):
    updates = [
        (1, "a", 5, 1),
        (1, "old", 3, 2),
        (1, "old", 3, 2),
        (1, "older than stored", 4, 3),
        (1, None, 5, 4),
    ]
    updates = table(
        "id int, name string, version int, day int", *updates, (2, "b", 1, 4)
    )
    upsert_args = (["id"], "version", "day")
    single_batch_result = upsert_unless_stale(None, updates, *upsert_args)
    target = upsert_unless_stale(None, updates.filter("day <= 2"), *upsert_args)
    assert rows(single_batch_result) == [(1, None, 5, 2), (2, "b", 1, 0)]
    assert rows(
        upsert_unless_stale(target, updates.filter("day > 2"), *upsert_args)
    ) == rows(single_batch_result)


@pytest.mark.parametrize("cut", [0, 2, 3, 6])
def test_merged_history_is_independent_of_batch_boundary(table, cut):
    data = [
        (1, "a", 10, 1),
        (1, "renamed", 10, 2),
        (1, "renamed", 12, 3),
        (1, "b", None, 4),
        (1, "c", None, 5),
    ]
    snapshots = table(
        "id int, name string, cost int, valid_from int",
        *data,
        (1, "d", 10, 6),
        (2, "gone", None, 1),
    )
    history = build_history(
        snapshots.filter(col("valid_from") <= cut), ["id"], ["cost"]
    )
    assert rows(merge_history(history, snapshots, ["id"], ["cost"])) == [
        (1, "a", 10, 1, 3),
        (1, "b", None, 4, 6),
        (1, "d", 10, 6, None),
        (1, "renamed", 12, 3, 4),
        (2, "gone", None, 1, None),
    ]


def test_applying_diff_reproduces_new_snapshot_and_is_idempotent(table):
    old = table(
        "id int, v int, at int", (1, None, 0), (2, None, 0), (3, 3, 0), (5, None, None)
    )
    new = table("id int, v int, at int", (1, None, 9), (2, 2, 9), (4, None, None))
    changes = diff(old, new, ["id"], ignore=["at"])
    assert rows(changes, "id", "change_type") == [
        (2, "update"),
        (3, "delete"),
        (4, "insert"),
        (5, "delete"),
    ]
    applied_twice = apply_changes(apply_changes(old, changes, ["id"]), changes, ["id"])
    assert rows(applied_twice, "id", "v") == rows(new, "id", "v")


def test_value_as_of_falls_back_to_the_first_change(table):
    days = table("id int, day int", (1, 1), (1, 5), (1, 6), (1, 9), (2, 5))
    changes = table("id int, day int, cost int", (1, 3, 30), (1, 6, 60), (1, 8, None))
    assert rows(value_as_of(days, changes, "id", "day", "cost")) == [
        (1, 1, 30),
        (1, 5, 30),
        (1, 6, 60),
        (1, 9, None),
    ]


def test_preceding_aggregates_accumulate_across_partitions(table, many_partitions):
    rng = random.Random(1)
    data = [
        (rng.choice([None, 1, 2, 2, 2, 2, 3]), n, rng.choice([None, *range(-9, 50)]))
        for n in range(300)
    ]
    result = add_preceding_aggregates(
        table("g int, n int, v int", *data),
        ["n"],
        ["g"],
        {"s": col("v")},
        {"m": col("v")},
    )
    expected = []
    for group, position, value in data:
        preceding = [
            v for g, n, v in data if g == group and n < position and v is not None
        ]
        expected.append(
            (group, position, value, sum(preceding), max(preceding, default=None))
        )
    assert rows(result) == sort_rows(expected)


def test_row_numbers_are_consecutive_regardless_of_partitioning(table, many_partitions):
    keys = random.Random(2).sample(range(-(10**12), 10**12), 500)
    numbered = add_row_numbers(
        table("k bigint", *zip(keys)).repartition(5), ["k"], "n", first=2**33
    )
    assert rows(numbered) == [
        (key, 2**33 + offset) for offset, key in enumerate(sorted(keys))
    ]


def test_rank_all_matches_brute_force(table, many_partitions):
    rng = random.Random(3)
    data = [(n % 2, n, rng.choice([0, 0, rng.randrange(-20, 40)])) for n in range(200)]
    ranked = rank_all(
        table("g int, id int, v int", *data),
        "v",
        "rank",
        ["g"],
        running_total="down_to_here",
    )
    by_group = {group: [v for g, _, v in data if g == group] for group in (0, 1)}
    assert rows(ranked) == sort_rows(
        (
            g,
            n,
            v,
            1 + sum(other > v for other in by_group[g]),
            sum(other for other in by_group[g] if other >= v),
        )
        for g, n, v in data
    )


@pytest.mark.parametrize("group", [[], ["g"]])
def test_top_n_rows_are_ranked_against_full_dataset(table, group):
    df = table(
        "g int, id int, a int, b int",
        (1, 1, 50, 1),
        (1, 2, None, 7),
        (1, 3, 50, None),
        (1, 4, 10, 7),
    )
    df = df.union(table("g int, id int, a int, b int", (1, 5, 10, 9), (1, 6, 1, None)))
    top_rows = top_n_per_group(df, 4, "a", "by_a", ["id"], group)
    ranked = rank_subset(top_rows, df, "b", "by_b", group)
    assert rows(ranked, "id", "by_a", "by_b") == [
        (1, 2, 6),
        (2, 1, 4),
        (3, 2, 1),
        (4, 4, 4),
    ]


def test_max_priority_per_day_matches_brute_force(table):
    rng = random.Random(4)

    def random_day():
        return date(2024, 1, 1) + timedelta(days=rng.randrange(150))

    days = list({(rng.randrange(4), random_day()) for _ in range(200)})
    intervals = [
        (
            rng.randrange(3),
            random_day(),
            rng.choice([None, random_day(), random_day()]),
            n,
        )
        for n in range(40)
    ]
    result = max_priority_per_day(
        table("k int, day date", *days),
        table("k int, first_day date, last_day date, priority int", *intervals),
        "k",
    )
    matches = {
        (k, day): [
            n for key, a, b, n in intervals if key == k and a <= day <= (b or day)
        ]
        for k, day in days
    }
    assert rows(result) == sort_rows(
        (*point, max(priorities)) for point, priorities in matches.items() if priorities
    )


def test_connected_components_handle_long_chains_and_large_star_graphs(table):
    chain = random.Random(5).sample(range(-100, 200), 300)
    edges = [*itertools.pairwise(chain), *((1500, leaf) for leaf in range(1000, 1300))]
    edges += [(2000, 2000), (2001, 2002), (2002, 2003), (2003, 2001), (2001, 2002)]
    expected = [(node, -100) for node in range(-99, 200)] + [
        (node, 1000) for node in (*range(1001, 1300), 1500)
    ]
    roots = find_component_roots(table("a bigint, b bigint", *edges), "a", "b")
    assert rows(roots) == [*expected, (2002, 2001), (2003, 2001)]


@pytest.mark.parametrize("min_shared", [1, 3])
def test_frequent_pairs_match_brute_force(table, min_shared):
    rng = random.Random(6)
    baskets = [
        sorted(rng.sample(range(60), rng.choice([1, 2, 2, 3, 5, 9, 30])))
        for _ in range(40)
    ]
    baskets.append(list(range(80)))
    basket_items = table(
        "basket int, item int",
        *[(n, item) for n, basket in enumerate(baskets) for item in basket],
    )
    item_counts = Counter(itertools.chain.from_iterable(baskets))
    pair_counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(basket, 2)
    )
    expected = [
        (a, b, item_counts[a], item_counts[b], n)
        for (a, b), n in pair_counts.items()
        if n >= min_shared
    ]
    assert rows(
        find_frequent_pairs(basket_items, min_shared, tile_items=4)
    ) == sort_rows(expected)


def test_large_baskets_do_not_generate_candidate_pairs(spark):
    # Two baskets contain all 50,000 items and would generate 2.5 billion candidate pairs.
    # The small baskets each contain two adjacent items.
    items = spark.range(50_000).toDF("item")
    basket_items = items.selectExpr(
        "explode(array(-1, -2, item DIV 2)) AS basket", "item"
    )
    pairs = find_frequent_pairs(basket_items, 3)
    assert rows(pairs.groupBy(col("item_b") - col("item_a"), "shared").count()) == [
        (1, 3, 25_000)
    ]
