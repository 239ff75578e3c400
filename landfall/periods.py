"""Calendar months and the extract and report names derived from them."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

# English month abbreviations, as they appear in extract and report names.
MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

# Base year for the two-digit years in extract names.
EXTRACT_CENTURY = 2000


class Month(NamedTuple):
    """A calendar month. Months sort chronologically and also serve as partition values."""

    year: int
    month: int

    @classmethod
    def of(cls, day: date) -> Month:
        return cls(day.year, day.month)

    @classmethod
    def parse(cls, text: str) -> Month:
        """Parse a `YYYY-MM` string."""
        return cls.of(date.fromisoformat(f"{text}-01"))

    @property
    def label(self) -> str:
        """The prefix of this month's reports, such as `jan2016`."""
        return f"{MONTH_NAMES[self.month - 1]}{self.year}"

    @property
    def extract_file(self) -> str:
        """The name of this month's extract, such as `i94_jan16_sub.parquet`."""
        short_year = self.year - EXTRACT_CENTURY
        if not 0 <= short_year <= 99:
            raise ValueError(f"No extract name stands for the year {self.year}.")
        return f"i94_{MONTH_NAMES[self.month - 1]}{short_year:02d}_sub.parquet"

    def through(self, end: Month) -> list[Month]:
        """Return all months from this one to `end`, inclusive."""
        indexes = range(self.year * 12 + self.month - 1, end.year * 12 + end.month)
        return [Month(index // 12, index % 12 + 1) for index in indexes]
