"""Dataclasses for declaring source table schemas and constraints."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType, StructField, StructType

from salesmart.catalog.rules import MaxLength, Required, RowRule

# Sentinel for ``Field.default``: use the timestamp of the load that inserts the row.
LOAD_TIME = object()


@dataclass(frozen=True)
class Field:
    """A column definition. ``default`` applies on insert if the batch omits the column; explicit nulls are preserved."""

    name: str
    data_type: DataType
    optional: bool = False
    length: int | None = None
    format: type[RowRule] | None = None
    default: object = None


@dataclass(frozen=True)
class ForeignKey:
    """Columns that reference the primary key of ``parent``. ``cascade`` enables ON DELETE CASCADE semantics."""

    columns: tuple[str, ...]
    parent: str
    cascade: bool = False

    @property
    def name(self) -> str:
        return f"foreign_key:{self.parent}"


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A source table's schema and the constraints enforced during staging."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    checks: tuple[RowRule, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )

    @property
    def parents(self) -> list[str]:
        return [foreign_key.parent for foreign_key in self.foreign_keys]

    @property
    def row_rules(self) -> list[RowRule]:
        """The not-null and check constraints. Rows that violate any of them are not staged."""
        return [
            *(Required(field.name) for field in self.fields if not field.optional),
            *self.checks,
        ]

    @property
    def format_rules(self) -> list[RowRule]:
        """The length and format constraints that a typed database would enforce on the string columns."""
        length_rules = [
            MaxLength(field.name, field.length) for field in self.fields if field.length
        ]
        return length_rules + [
            field.format(field.name) for field in self.fields if field.format
        ]

    def defaults(self, load_time: Column) -> dict[str, Column]:
        """Return the defaults applied on insert to columns missing from a batch, including ``created_at``."""
        field_defaults = {
            field.name: (
                load_time
                if field.default is LOAD_TIME
                else lit(field.default).cast(field.data_type)
            )
            for field in self.fields
            if field.default is not None
        }
        return field_defaults | {"created_at": load_time}
