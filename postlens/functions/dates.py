"""Inclusive date ranges."""

import calendar
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

ONE_DAY = timedelta(days=1)


def day_literal(day: date) -> Column:
    """Return a date literal that is independent of the Python and JVM time zones."""
    return F.expr(f"DATE '{day.isoformat()}'")


@dataclass(frozen=True)
class Period:
    """A date range from `first` to `last`, inclusive."""

    first: date
    last: date

    @classmethod
    def month(cls, year: int, month: int) -> "Period":
        """Return the period covering the given calendar month."""
        return cls(
            date(year, month, 1), date(year, month, calendar.monthrange(year, month)[1])
        )

    def months(self) -> list["Period"]:
        """Return the full calendar months that overlap this period, in chronological order."""
        months = [Period.month(self.first.year, self.first.month)]
        while months[-1].last < self.last:
            next_month_start = months[-1].last + ONE_DAY
            months.append(Period.month(next_month_start.year, next_month_start.month))
        return months

    def contains(self, column: str) -> Column:
        """Return whether a date column falls within the period, or null for a null date."""
        if self.first == self.last:
            return F.col(column) == day_literal(self.first)
        return F.col(column).between(day_literal(self.first), day_literal(self.last))
