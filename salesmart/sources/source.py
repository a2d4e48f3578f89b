"""The source system interface used by the load jobs."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from typing import Literal, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from salesmart.catalog import TableSpec

# Maps a table's catalogue column names to source column names, where they differ.
Aliases = Mapping[str, str]

# Extra columns on typed rows parsed from text: the parse error and the raw record.
UNREADABLE = "unreadable"
RAW_RECORD = "record_text"


@dataclass(frozen=True)
class Extract:
    """A batch extracted from one table: typed ``rows`` (may omit columns), raw ``cart_records`` or ``feed_responses``."""

    rows: DataFrame
    form: Literal["rows", "cart_records", "feed_responses"] = "rows"


class Source(Protocol):
    tables: tuple[str, ...]

    def extract(
        self, name: str, day: date | None = None, aliases: Aliases | None = None
    ) -> Extract:
        """Extract the full table, or only the rows last modified on ``day``, as of the end of that day."""


def resolve_source_columns(
    spec: TableSpec, source_columns: Iterable[str], aliases: Aliases | None
) -> dict[str, str]:
    """Map catalogue columns to the available source columns, matching case-insensitively by alias or else by name."""
    by_name, aliases = {name.lower(): name for name in source_columns}, aliases or {}
    expected_names = {
        column: aliases.get(column, column).lower() for column in spec.columns
    }
    mapping = {
        column: by_name[source_name]
        for column, source_name in expected_names.items()
        if source_name in by_name
    }
    if missing_columns := sorted({*spec.key, *aliases} - mapping.keys()):
        raise LookupError(
            f"the source of {spec.name} has no column for {', '.join(missing_columns)}"
        )
    return mapping


def conform_to_catalogue(
    df: DataFrame, spec: TableSpec, aliases: Aliases | None
) -> DataFrame:
    """Select the catalogue columns available in ``df``, renamed and cast to match the catalogue schema."""
    mapping = resolve_source_columns(spec, df.columns, aliases)
    return df.select(
        [
            col(f"`{old}`").cast(spec.schema[new].dataType).alias(new)
            for new, old in mapping.items()
        ]
    )
