"""Validate a batch against its table's staging rules."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    split,
    struct,
    when,
)

from salesmart.catalog import RowRule, TableSpec
from salesmart.operators.bitsets import build_bitset, split_by_membership
from salesmart.operators.joins import lookup, semi_join
from salesmart.scratch import materialize
from salesmart.sources.source import RAW_RECORD, UNREADABLE

# Returns the keys of the named table. Keys that do not appear in the given DataFrame may be omitted.
ParentKeys = Callable[[str, DataFrame], DataFrame]

UNIQUE_KEY = "unique_key"

_ROW = "_row"
# Bitset rows are 16 bytes each. This limit covers any subset of invalid rows in a batch of 128 million.
_MAX_BROADCAST_ROWS = 2_000_000


@dataclass(frozen=True)
class Batch:
    """Rows pending validation, each with a row ID that links it to its violations."""

    spec: TableSpec
    numbered: DataFrame

    @classmethod
    def of(cls, spec: TableSpec, df: DataFrame, scratch_dir: str | None) -> "Batch":
        """Create a batch, materialized as Parquet in ``scratch_dir`` so that its row IDs are stable.

        An empty batch does not need a scratch directory.
        """
        metadata_columns = [UNREADABLE, RAW_RECORD]
        df = df.withColumns(
            {
                name: lit(None).cast("string")
                for name in metadata_columns
                if name not in df.columns
            }
        )
        numbered_df = df.select(
            *spec.columns, *metadata_columns, monotonically_increasing_id().alias(_ROW)
        )
        return cls(
            spec,
            (
                materialize(numbered_df, scratch_dir, compact=True)
                if scratch_dir
                else numbered_df
            ),
        )

    @property
    def rows(self) -> DataFrame:
        return self.numbered.select(self.spec.columns)

    def violations(
        self,
        read_keys: ParentKeys,
        run_date: date,
        scratch_dir: str,
        check_formats: bool = False,
    ) -> DataFrame:
        """Return the ID of each invalid row, with the names of all rules it violates in ``broken_rules``.

        Every row with a duplicate key violates the unique key rule, since there is no way to tell which is correct.
        Foreign keys containing a null pass. Text formats are checked only if ``check_formats`` is set. Keys are
        validated once per distinct value. Invalid keys are materialized in ``scratch_dir``, and only failed checks
        are joined back to the batch.
        """
        spec, df = self.spec, self.numbered
        rules = spec.row_rules + (spec.format_rules if check_formats else [])
        row_violations = concat_ws(
            ",", *[when(rule.broken(run_date), rule.name) for rule in rules]
        )
        key_checks = [
            (
                UNIQUE_KEY,
                df.groupBy(*spec.key).count().filter("count > 1").drop("count"),
            )
        ]
        for fk in spec.foreign_keys:
            child_keys = df.select(*fk.columns).dropna()
            parent_keys = read_keys(fk.parent, child_keys).toDF(*fk.columns)
            # Avoid an anti join: Spark would push it below the ``distinct`` and evaluate it for every row.
            joined_df = lookup(
                child_keys.distinct(),
                parent_keys.withColumn("_known", lit(True)),
                fk.columns,
                "left",
            )
            key_checks.append(
                (fk.name, joined_df.filter(isnull("_known")).select(*fk.columns))
            )
        tagged = [
            keys.withColumn("_check", lit(i)) for i, (_, keys) in enumerate(key_checks)
        ]
        invalid_keys = materialize(
            reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged),
            scratch_dir,
        )

        checks = [
            df.select(
                _ROW, coalesce(UNREADABLE, row_violations).alias("faults")
            ).filter("faults != ''")
        ]
        for i in sorted(invalid_keys.agg(collect_set("_check")).first()[0]):
            rule_name, keys = key_checks[i]
            failed_keys = invalid_keys.filter(col("_check") == i).select(keys.columns)
            checks.append(
                semi_join(df, failed_keys, skewed=True).select(_ROW, lit(rule_name))
            )

        failures = reduce(
            DataFrame.union,
            [check.withColumn("place", lit(i)) for i, check in enumerate(checks)],
        )
        ordered_rules = sort_array(collect_list(struct("place", "faults")))["faults"]
        return failures.groupBy(_ROW).agg(
            split(concat_ws(",", ordered_rules), ",").alias("broken_rules")
        )

    def divided(
        self, violations: DataFrame, scratch_dir: str
    ) -> tuple[DataFrame, DataFrame]:
        """Split the batch into valid rows and invalid rows with their ``broken_rules``, using a bitset of row IDs."""
        bitset = materialize(build_bitset(violations, col(_ROW)), scratch_dir)
        bitset = broadcast(bitset) if bitset.count() <= _MAX_BROADCAST_ROWS else bitset
        invalid_df, valid_df = split_by_membership(self.numbered, col(_ROW), bitset)
        return valid_df.select(self.spec.columns), invalid_df.join(
            violations, _ROW
        ).drop(_ROW)


def violates_any_rule(rules: Iterable[RowRule], run_date: date | None = None) -> Column:
    """Return a boolean column that is true when a row violates at least one rule."""
    return greatest(lit(False), *[rule.broken(run_date) for rule in rules])
