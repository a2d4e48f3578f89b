"""Logical run time. Jobs receive it as an argument so that any run can be reproduced or backfilled."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

BUSINESS_TIMEZONE = "Asia/Jakarta"
ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class RunClock:
    """A run timestamp and the business time zone used to derive its local dates."""

    instant: datetime
    zone: str = BUSINESS_TIMEZONE

    def __post_init__(self) -> None:
        if self.instant.tzinfo is None:
            raise ValueError("the run instant needs a UTC offset")

    @classmethod
    def closing(cls, day: date, zone: str = BUSINESS_TIMEZONE) -> "RunClock":
        """Return a clock set to local midnight at the end of ``day``."""
        return cls(
            datetime.combine(day + ONE_DAY, time(), ZoneInfo(zone)).astimezone(UTC),
            zone,
        )

    @property
    def local_time(self) -> datetime:
        """The naive local time used to timestamp rows."""
        return self.instant.astimezone(ZoneInfo(self.zone)).replace(tzinfo=None)

    @property
    def run_date(self) -> date:
        return self.local_time.date()

    @property
    def data_date(self) -> date:
        """The date a daily run loads: the last complete day in the business time zone."""
        return self.run_date - ONE_DAY


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return all dates from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + offset * ONE_DAY
        for offset in range((end_date - start_date).days + 1)
    ]


# Default job dates: the initial load covers everything up to the cutover, and daily runs follow until year end.
CUTOVER_DAY = date(2024, 8, 31)
CUTOVER_RUN = RunClock.closing(CUTOVER_DAY)
FIRST_DAILY_RUN = RunClock.closing(date(2024, 9, 1))
YEAR_END_RUN = RunClock.closing(date(2024, 12, 31))
