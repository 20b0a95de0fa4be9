"""Calendar months and their source file names."""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass
from datetime import date

# Format template and regex for the publisher's file names, which use a two-digit month and year.
FILE_NAME_TEMPLATE = "T_ONTIME_REPORTING-{month:02d}_{year:02d}.csv"
FILE_NAME_PATTERN = r"\AT_ONTIME_REPORTING-(0[1-9]|1[0-2])_([0-9]{2})\.csv\z"


@dataclass(frozen=True, order=True)
class Month:
    """A calendar month."""

    year: int
    month: int

    def __post_init__(self) -> None:
        if not 1 <= self.month <= 12:
            raise ValueError(f"month must be from 1 to 12, not {self.month}")

    @classmethod
    def parse(cls, label: str) -> Month:
        """Parse a label such as ``2023-01``."""
        year, month = label.split("-")
        return cls(int(year), int(month))

    @property
    def label(self) -> str:
        """The month as ``yyyy-MM``, which is also its ``year_month`` in the bronze table."""
        return f"{self.year:04d}-{self.month:02d}"

    @property
    def first_day(self) -> date:
        return date(self.year, self.month, 1)

    @property
    def last_day(self) -> date:
        return date(self.year, self.month, monthrange(self.year, self.month)[1])

    @property
    def file_name(self) -> str:
        """The source file name for this month."""
        return FILE_NAME_TEMPLATE.format(month=self.month, year=self.year % 100)


def months_between(start: Month, end: Month) -> list[Month]:
    """Return the months from ``start`` to ``end`` inclusive, or an empty list if ``start`` is after ``end``."""
    candidates = (
        Month(year, month)
        for year in range(start.year, end.year + 1)
        for month in range(1, 13)
    )
    return [month for month in candidates if start <= month <= end]


def months_of(year: int) -> list[Month]:
    """Return January through December of ``year``."""
    return months_between(Month(year, 1), Month(year, 12))
