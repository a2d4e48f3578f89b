"""Row-level validation rules. As with SQL CHECK constraints, null passes every rule except ``Required``."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import date
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    isnotnull,
    isnull,
    length,
    lit,
    rtrim,
)

from salesmart.functions.text import ascii_upper, is_uuid
from salesmart.functions.xml import is_well_formed


@dataclass(frozen=True)
class RowRule(ABC):
    """Base class for a validation rule on one column."""

    kind: ClassVar[str]
    column: str

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.column}"

    @abstractmethod
    def broken(self, run_date: date | None = None) -> Column:
        """Return a predicate that is true for rows violating the rule, and false or null otherwise.

        ``run_date`` is required only by rules with bounds relative to the run date.
        """


@dataclass(frozen=True)
class Required(RowRule):
    """Require a non-null value."""

    kind = "required"

    def broken(self, run_date: date | None = None) -> Column:
        return isnull(self.column)


@dataclass(frozen=True)
class Range(RowRule):
    """Require a number between ``low`` and ``high``, inclusive. ``strict`` makes the lower bound exclusive."""

    kind = "range"
    low: int
    high: int | None = None
    strict: bool = False

    def broken(self, run_date: date | None = None) -> Column:
        value = col(self.column)
        too_low = value <= self.low if self.strict else value < self.low
        return too_low if self.high is None else too_low | (value > self.high)


@dataclass(frozen=True)
class CodeList(RowRule):
    """Require one of the allowed ``codes``, ignoring ASCII case and trailing spaces."""

    kind = "code"
    codes: tuple[str, ...]

    def broken(self, run_date: date | None = None) -> Column:
        return ~ascii_upper(rtrim(self.column)).isin(*self.codes)


@dataclass(frozen=True)
class DateOrder(RowRule):
    """Require a date or timestamp no earlier than the value in the column named by ``start``."""

    kind = "date_order"
    start: str

    def broken(self, run_date: date | None = None) -> Column:
        return col(self.column) < col(self.start)


@dataclass(frozen=True)
class DateWindow(RowRule):
    """Require a date between ``earliest`` and the run date offset by ``years`` and ``days``, inclusive."""

    kind = "date_window"
    earliest: date
    years: int = 0
    days: int = 0

    def too_early(self) -> Column:
        return col(self.column) < lit(self.earliest)

    def broken(self, run_date: date | None = None) -> Column:
        if run_date is None:
            raise ValueError(f"{self.name} needs the date of the run")
        max_date = date_add(add_months(lit(run_date), 12 * self.years), self.days)
        return self.too_early() | (col(self.column) > max_date)


@dataclass(frozen=True)
class MaxLength(RowRule):
    """Require a string of at most ``limit`` code points."""

    kind = "length"
    limit: int

    def broken(self, run_date: date | None = None) -> Column:
        return length(self.column) > self.limit


@dataclass(frozen=True)
class Uuid(RowRule):
    """Require a UUID string in 8-4-4-4-12 hexadecimal format."""

    kind = "uuid"

    def broken(self, run_date: date | None = None) -> Column:
        return ~is_uuid(col(self.column))


@dataclass(frozen=True)
class Xml(RowRule):
    """Require a single well-formed XML document."""

    kind = "xml"

    def broken(self, run_date: date | None = None) -> Column:
        return isnotnull(self.column) & ~is_well_formed(self.column)
