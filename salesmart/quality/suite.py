"""Declarative column tests, and a runner that batches any number of them into two aggregations."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, isnull, lit, when

from salesmart.sources.tables import TableReader, create_small_dataframe


@dataclass(frozen=True)
class ColumnTest:
    table: str
    column: str
    kind: str
    parent: str | None = None
    parent_column: str | None = None


def not_null(table: str, column: str) -> ColumnTest:
    """Create a test that counts one failure per null."""
    return ColumnTest(table, column, "not_null")


def primary_key(table: str, column: str) -> ColumnTest:
    """Create a test that counts one failure per duplicated value."""
    return ColumnTest(table, column, "primary_key")


def foreign_key(
    table: str, column: str, parent: str, parent_column: str | None = None
) -> ColumnTest:
    """Create a test that counts one failure per row whose non-null value is missing from the parent table.

    ``parent_column`` defaults to ``column``.
    """
    return ColumnTest(table, column, "foreign_key", parent, parent_column or column)


def run_tests(read_table: TableReader, tests: Sequence[ColumnTest]) -> DataFrame:
    """Return one row per test with its failure count.

    Tested columns are unpivoted and grouped by value, which gives each value's count and its presence in the parent
    without a join. A table's primary key is aggregated separately from its foreign keys, because its unique values
    would degrade the partial aggregation that reduces foreign key values in each task before the shuffle.
    """
    child_tables = {test.table for test in tests if test.parent}
    pk_tests = {
        i: test
        for i, test in enumerate(tests)
        if test.kind == "primary_key" and test.table in child_tables
    }
    other_tests = {i: test for i, test in enumerate(tests) if i not in pk_tests}
    counts = reduce(
        DataFrame.union,
        [
            _value_counts(read_table, group)
            for group in (pk_tests, other_tests)
            if group
        ],
    )

    kind = lit([test.kind for test in tests])[col("test")]
    failures = (
        when(isnull("value"), when(kind == "not_null", col("rows")))
        .when((kind == "primary_key") & (col("rows") > 1), 1)
        .when((kind == "foreign_key") & ~col("in_parent"), col("rows"))
    )
    tests_df = create_small_dataframe(
        counts.sparkSession,
        [
            {
                "test": i,
                "table_name": t.table,
                "column_name": t.column,
                "test_name": t.kind,
            }
            for i, t in enumerate(tests)
        ],
        "test int, table_name string, column_name string, test_name string",
    )
    results = tests_df.join(
        counts.groupBy("test").agg(F.sum(failures).alias("failures")), "test", "left"
    ).fillna(0)
    return results.withColumn("passed", col("failures") == 0).drop("test")


def _value_counts(
    read_table: TableReader, tests: Mapping[int, ColumnTest]
) -> DataFrame:
    # Tag each value with 2 * test index, plus 1 if it comes from the parent table.
    projections = defaultdict(list)
    for i, test in tests.items():
        value_expr = (
            f"nvl2(`{test.column}`, '', NULL)"
            if test.kind == "not_null"
            else f"string(`{test.column}`)"
        )
        projections[test.table].append(f"{value_expr} AS `{2 * i}`")
        if test.parent:
            projections[test.parent].append(
                f"string(`{test.parent_column}`) AS `{2 * i + 1}`"
            )
    dfs = [
        read_table(name).selectExpr(exprs).unpivot([], None, "tag", "value")
        for name, exprs in projections.items()
    ]
    is_not_null_test = col("tag").isin(
        [str(2 * i) for i, test in tests.items() if test.kind == "not_null"]
    )
    return (
        reduce(DataFrame.union, dfs)
        .filter(isnull("value") == is_not_null_test)
        .selectExpr(
            "int(int(tag) DIV 2) AS test", "boolean(int(tag) & 1) AS in_parent", "value"
        )
        .groupBy("test", "value")
        .agg(
            count_if(~col("in_parent")).alias("rows"),
            bool_or("in_parent").alias("in_parent"),
        )
    )
