"""Column expressions for time arithmetic and parsing.

All of them work on zone-less timestamps (``timestamp_ntz``) and stay inside whole-stage
codegen: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_MINUTE = 60_000_000

# Full English weekday names, Monday first (ISO order), and month names, January first.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
MONTH_NAMES = ["January", "February", "March", "April", "May", "June",
               "July", "August", "September", "October", "November", "December"]

# Accepted text forms of a session end time, after surrounding white space is trimmed:
# 'YYYY-MM-DD HH:MM:SS' with an optional '.' and 1-6 fraction digits, 'YYYY-MM-DDTHH:MM:SS',
# and 'MM/DD/YYYY HH:MM:SS'.
ISO_SPACE = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?$"
ISO_T = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})$"
US_SLASH = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2})$"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal; its wall-clock value does not depend on any time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def micros_between(start, end) -> Column:
    """Microseconds from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))


def elapsed_days(start, end) -> Column:
    """Whole elapsed days from ``start`` to ``end``, rounded down: 44 hours is 1, -4 hours is -1."""
    return F.floor(micros_between(start, end) / F.lit(MICROS_PER_DAY))


def minutes_between(start, end) -> Column:
    """Elapsed minutes with fractions; negative when ``end`` precedes ``start``."""
    return micros_between(start, end) / F.lit(MICROS_PER_MINUTE)


def trim_space(text) -> Column:
    """Trim every kind of surrounding white space, not only blanks."""
    return F.regexp_replace(_c(text), r"^\s+|\s+$", "")


def _assemble(s: Column, pattern: str, y: int, mo: int, d: int, h: int, mi: int, sec: int, frac: int | None) -> Column:
    def part(i: int) -> Column:
        return F.regexp_extract(s, pattern, i)

    if frac is None:
        seconds = part(sec).try_cast("decimal(8,6)")
    else:
        fraction = F.rpad(part(frac), 6, "0")
        seconds = F.concat(part(sec), F.lit("."), fraction).try_cast("decimal(8,6)")
    stamp = F.try_make_timestamp_ntz(
        part(y).try_cast("int"), part(mo).try_cast("int"), part(d).try_cast("int"),
        part(h).try_cast("int"), part(mi).try_cast("int"), seconds,
    )
    # Spark rolls a seconds value of 60 into the next minute; such a time is impossible here.
    return F.when(part(sec).try_cast("int") < 60, stamp)


def parse_session_end(text) -> Column:
    """Parse session end text into ``timestamp_ntz``; anything unreadable becomes null.

    Microseconds are kept and shorter fractions are right-padded; no zone is applied.
    """
    s = trim_space(text)
    return (
        F.when(s.rlike(ISO_SPACE), _assemble(s, ISO_SPACE, 1, 2, 3, 4, 5, 6, 7))
        .when(s.rlike(ISO_T), _assemble(s, ISO_T, 1, 2, 3, 4, 5, 6, None))
        .when(s.rlike(US_SLASH), _assemble(s, US_SLASH, 3, 1, 2, 4, 5, 6, None))
    )


def weekday_index(ts) -> Column:
    """1 for Monday through 7 for Sunday."""
    return ((F.dayofweek(_c(ts)) + F.lit(5)) % F.lit(7)) + F.lit(1)


def weekday_name(ts) -> Column:
    """Full English weekday name of a timestamp's date."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), weekday_index(ts))


def month_name_of(month_number) -> Column:
    """Full English month name of a month number 1-12."""
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), _c(month_number))


def month_start(ts) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(_c(ts)), "month")
