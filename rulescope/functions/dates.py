"""Date parsing and the date window used to match filings to regulations."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONTH_NAMES = "january|february|march|april|may|june|july|august|september|october|november|december"
_ISO_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Matches dates in lowercase text, such as '2025-03-05' or 'march 5, 2025'.
DATE_PATTERN = rf"{_ISO_DATE}|(?:{_MONTH_NAMES}) [0-9]{{1,2}}, [0-9]{{4}}"


def parse_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-mm-dd date, or return null if invalid. A plain cast would accept '2024'."""
    return F.regexp_extract(text, rf"\A(?!0000){_ISO_DATE}\z", 0).try_cast("date")


def written_date(text: Column) -> Column:
    """Parse a ``DATE_PATTERN`` match, or return null if it is not a valid calendar date."""
    is_long_format = text.contains(",") & ~text.endswith("0000")
    return F.when(is_long_format, F.try_to_date(text, "MMMM d, yyyy")).otherwise(
        parse_iso_date(text)
    )


@dataclass(frozen=True)
class FilingWindow:
    """Date range spanning ``months`` calendar months before and after a publication date.

    Month arithmetic clamps to the end of the month, so it is not reversible: 31 May minus three
    months is 29 February, but 29 February plus three months is 29 May. ``first_publication`` and
    ``last_publication`` provide the exact inverse, for jobs that start from the filing date.
    """

    months: int = 3

    def start(self, publication_date: Column | str) -> Column:
        """Return the earliest filing date in the window around ``publication_date``."""
        return F.add_months(publication_date, -self.months)

    def end(self, publication_date: Column | str) -> Column:
        """Return the latest filing date in the window around ``publication_date``."""
        return F.add_months(publication_date, self.months)

    def holds(self, publication_date: Column, filing_date: Column) -> Column:
        """Return whether ``filing_date`` is within the window. Both bounds are inclusive."""
        return filing_date.between(
            self.start(publication_date), self.end(publication_date)
        )

    def first_publication(self, filing_date: Column) -> Column:
        """Return the earliest publication date whose window contains ``filing_date``."""
        return _invert_add_months(filing_date, self.months)

    def last_publication(self, filing_date: Column) -> Column:
        """Return the latest publication date whose window contains ``filing_date``."""
        return F.date_sub(
            _invert_add_months(F.date_add(filing_date, 1), -self.months), 1
        )


def _invert_add_months(target: Column, months: int) -> Column:
    """Return the earliest date ``d`` such that ``add_months(d, months) >= target``."""
    candidate = F.add_months(target, -months)
    return F.when(
        F.add_months(candidate, months) < target, F.date_add(candidate, 1)
    ).otherwise(candidate)
