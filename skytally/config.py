"""Configuration for the bronze table's scope, schema and validation thresholds."""

from __future__ import annotations

from dataclasses import dataclass

from skytally.months import Month, months_between
from skytally.schema import DERIVED_COLUMNS, LINEAGE_COLUMNS, OTHER_FIELDS, RAW_TYPES


@dataclass(frozen=True)
class Config:
    """Settings shared by all jobs.

    Attributes:
        airports: in-scope airport codes. A flight is in scope if its origin or destination exactly matches one.
        first_month, last_month: inclusive bounds of the historical range loaded by a full build.
        label_minutes: the minimum arrival delay for which the stored label ``is_delayed_15`` is 1.
        min_rows, max_rows: inclusive row count bounds for validation.
        header_aliases: (CSV header name, raw column name) pairs, such as
            ``skytally.schema.PUBLISHER_ALIASES``. Without an alias, header names must match exactly.
        ignore_header_case: whether to match header names and aliases case-insensitively.
        extra_columns: (header name, type) pairs for columns to keep in addition to the standard ones. The type must
            be int, bigint, double or string.
        keep_other_fields: whether to store all remaining fields as sorted ``Name=text`` entries in the
            ``other_fields`` column. Otherwise they are dropped with a warning.
    """

    airports: tuple[str, ...] = ("JFK", "LGA", "EWR")
    first_month: Month = Month(2023, 1)
    last_month: Month = Month(2024, 12)
    label_minutes: float = 15
    min_rows: int = 900_000
    max_rows: int = 1_200_000
    header_aliases: tuple[tuple[str, str], ...] = ()
    ignore_header_case: bool = False
    extra_columns: tuple[tuple[str, str], ...] = ()
    keep_other_fields: bool = False

    def __post_init__(self) -> None:
        if not self.airports:
            raise ValueError("the scope needs at least one airport")
        if self.first_month > self.last_month:
            raise ValueError(
                f"first month {self.first_month.label} is after last month {self.last_month.label}"
            )
        used_names = {
            name.lower()
            for name in (*RAW_TYPES, *DERIVED_COLUMNS, *LINEAGE_COLUMNS, OTHER_FIELDS)
        }
        for name, sql_type in self.extra_columns:
            if not name.isidentifier() or name.lower() in used_names:
                raise ValueError(
                    f"extra column {name!r} needs a plain name of its own; give it a header alias"
                )
            if sql_type not in RAW_TYPES.values():
                raise ValueError(
                    f"extra column {name} has the unknown type {sql_type!r}"
                )
            used_names.add(name.lower())

    @property
    def raw_types(self) -> dict[str, str]:
        """The columns read from source files, mapped to their SQL types."""
        return RAW_TYPES | dict(self.extra_columns)

    def column_for(self, header_name: str) -> str:
        """Resolve a header name to its column name, or return it unchanged if there is no match."""
        normalize = str.lower if self.ignore_header_case else str
        aliases = (
            *self.header_aliases,
            *((column, column) for column in self.raw_types),
        )
        return next(
            (
                column
                for alias, column in aliases
                if normalize(alias) == normalize(header_name)
            ),
            header_name,
        )

    @property
    def months(self) -> list[Month]:
        """The months in the historical range."""
        return months_between(self.first_month, self.last_month)

    @property
    def new_months(self) -> list[Month]:
        """The months after ``last_month`` through the end of the following year, which arrive and are scored later."""
        return months_between(self.last_month, Month(self.last_month.year + 1, 12))[1:]

    @property
    def all_months(self) -> list[Month]:
        """All months for which source files are accepted."""
        return self.months + self.new_months

    @property
    def holiday_years(self) -> range:
        """The years in which public holidays are flagged: the historical range plus the following year."""
        return range(self.first_month.year, self.last_month.year + 2)


DEFAULT = Config()
