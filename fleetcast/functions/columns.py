"""Time, label and key expressions.

All expressions are built-in Spark functions, so they stay inside whole-stage
code generation. Times are zone-less (TIMESTAMP_NTZ) throughout; arithmetic goes
through whole seconds since 1970-01-01 00:00 so that no session time zone is
involved and 3-hour buckets align to midnight.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reading times in the raw logs are text in exactly this layout.
TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

EPOCH_SQL = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch() -> Column:
    """1970-01-01 00:00 as a zone-less time."""
    return F.expr(EPOCH_SQL)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_time_text(c: str | Column) -> Column:
    """True when the text is exactly ``yyyy-MM-dd HH:mm:ss`` naming a real instant.

    No trimming and no other layouts are accepted; impossible dates such as
    February 30th or hour 24 are rejected. NULL text gives false.
    """
    return parse_time_text(c).isNotNull()


def parse_time_text(c: str | Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text to TIMESTAMP_NTZ; NULL when invalid."""
    c = _col(c)
    return F.when(c.rlike(TIME_TEXT_PATTERN), c.try_cast("timestamp_ntz"))


def strict_time(c: str | Column) -> Column:
    """Parsed time when the text is valid, else NULL (never raises)."""
    return parse_time_text(c)


def epoch_seconds(c: str | Column) -> Column:
    """Whole seconds since 1970-01-01 00:00 of a zone-less time."""
    return F.timestamp_diff("SECOND", epoch(), _col(c))


def from_epoch_seconds(c: Column) -> Column:
    """Zone-less time from whole seconds since 1970-01-01 00:00."""
    return F.timestamp_add("SECOND", c, epoch())


def hour_of(c: str | Column) -> Column:
    """The clock hour holding a time (time truncated to the hour)."""
    s = epoch_seconds(c)
    return from_epoch_seconds(s - F.pmod(s, F.lit(3600)))


def bucket_end(c: str | Column, hours: int = 3) -> Column:
    """End T of the midnight-aligned bucket ``[T - hours, T)`` holding a time.

    A 09:00 reading lands in the bucket labelled 12:00.
    """
    width = hours * 3600
    s = epoch_seconds(c)
    return from_epoch_seconds(s - F.pmod(s, F.lit(width)) + F.lit(width))


def elapsed_days(later: str | Column, earlier: str | Column) -> Column:
    """Fractional days between two times: seconds divided by 86400."""
    return F.timestamp_diff("SECOND", _col(earlier), _col(later)) / F.lit(86400.0)


def normalise_label(c: str | Column) -> Column:
    """Category text trimmed and lower-cased, so ``' COMP1 '`` reads ``comp1``."""
    return F.lower(F.trim(_col(c)))


def component_number(c: str | Column) -> Column:
    """The number ending a label, e.g. 2 for ``failure_comp2``; NULL if none."""
    digits = F.regexp_extract(_col(c), r"([0-9]+)$", 1)
    return F.when(digits != "", digits.cast("int"))
