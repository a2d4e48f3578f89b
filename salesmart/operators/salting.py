"""Key salting to spread the hot keys of a skewed join across tasks.

Adaptive query execution splits partitions by size in bytes. That misses skew when narrow rows enter a join and
expensive work follows it, as when order lines become fact rows. This module detects hot keys by row count instead.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from salesmart.operators.joins import lookup

# A key is hot if it holds more than this fraction of all rows, so there are fewer than 10,000 hot keys.
HOT_KEY_FRACTION = 0.0001
MIN_ROWS_PER_SALT = 5_000
SAMPLE_ONE_IN = 128


@dataclass(frozen=True)
class HotKeys:
    """The hot values of ``key`` in a table, each with enough ``salts`` to bring it down to the hot-key threshold.

    The counts are estimates, and only affect which task joins a row.
    """

    key: str
    identity: Sequence[str]
    salts: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, key: str, id_cols: Sequence[str]) -> "HotKeys":
        """Detect hot keys once, eagerly. ``id_cols`` uniquely identify a row, and their hash selects the sample."""
        sample = df.filter(xxhash64(*id_cols).between(0, 2**64 // SAMPLE_ONE_IN))
        counts = sample.groupBy(key).agg((count("*") * SAMPLE_ONE_IN).alias("_rows"))
        rows_per_salt = greatest(
            counts.agg(F.sum("_rows")).scalar() * HOT_KEY_FRACTION,
            lit(MIN_ROWS_PER_SALT),
        )
        hot = (
            counts.select(key, ceil(col("_rows") / rows_per_salt).alias("_salts"))
            .filter("_salts > 1")
            .toArrow()
        )
        return cls(key, id_cols, df.sparkSession.createDataFrame(hot) if hot else None)

    def lookup(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        how: Literal["inner", "left"] = "inner",
    ) -> DataFrame:
        """Join ``df`` to ``lookup_df``, salting hot keys and replicating their lookup rows for each salt."""
        if self.salts is None:
            return lookup(df, lookup_df, self.key, how)
        hot = broadcast(self.salts)
        salts = coalesce("_salts", lit(1))
        salted = df.join(hot, self.key, "left").withColumn(
            "_salt", pmod(xxhash64(*self.identity), salts)
        )
        replicas = lookup_df.join(hot, self.key, "left").withColumn(
            "_salt", explode(sequence(lit(0), salts - 1))
        )
        return lookup(
            salted.drop("_salts"), replicas.drop("_salts"), [self.key, "_salt"], how
        ).drop("_salt")
