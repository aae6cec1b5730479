"""Column expressions for the customer pipeline.

Every function returns a ``Column`` built from Spark's own expressions, so the
work stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Profile fields whose presence earns one completeness point each.
COMPLETENESS_FIELDS = ["first_name", "last_name", "email", "phone_number", "country", "city", "age"]

# Quality labels by completeness score: 7; 5-6; 3-4; 0-2.
QUALITY_COMPLETE = "Complete"
QUALITY_MOSTLY = "Mostly Complete"
QUALITY_PARTIAL = "Partially Complete"
QUALITY_POOR = "Poor"

# Age groups: under 18, 18-25, 26-35, 36-50, and everything else (NULL included).
AGE_UNDER_18 = "Under 18"
AGE_18_25 = "18-25"
AGE_26_35 = "26-35"
AGE_36_50 = "36-50"
AGE_51_PLUS = "51+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def street_info(number: Column | str, name: Column | str) -> Column:
    """``'12, Elm Road'``; NULL when either part is NULL."""
    return F.concat(_col(number).cast("string"), F.lit(", "), _col(name))


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by a space, skipping a NULL part ('' when both are NULL)."""
    return F.concat_ws(" ", _col(first), _col(last))


def age_group(age: Column | str, null_label: str | None = None) -> Column:
    """Bucket an age; a NULL age fails every comparison and lands in the last bucket.

    ``null_label`` gives NULL ages a bucket of their own instead.
    """
    a = _col(age)
    start = F.when(a.isNull(), F.lit(null_label)) if null_label is not None else F
    return (
        start.when(a < 18, AGE_UNDER_18)
        .when(a <= 25, AGE_18_25)
        .when(a <= 35, AGE_26_35)
        .when(a <= 50, AGE_36_50)
        .otherwise(AGE_51_PLUS)
    )


def completeness_score(fields: list[str] | None = None) -> Column:
    """Number of the profile fields that are not NULL; an empty string still counts."""
    cols = [F.col(c).isNotNull().cast("int") for c in (fields or COMPLETENESS_FIELDS)]
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total.cast("int")


def quality_label(score: Column | str) -> Column:
    s = _col(score)
    return (
        F.when(s == 7, QUALITY_COMPLETE)
        .when(s >= 5, QUALITY_MOSTLY)
        .when(s >= 3, QUALITY_PARTIAL)
        .otherwise(QUALITY_POOR)
    )


def raw_latency_seconds(injected: Column | str, processed: Column | str) -> Column:
    """Whole seconds between two clocks, each first cut down to its second.

    00.9 s to 01.1 s gives 1.  NULL when either clock is NULL.
    """
    return F.unix_seconds(_col(processed)) - F.unix_seconds(_col(injected))


def latency_seconds(injected: Column | str, processed: Column | str) -> Column:
    """As :func:`raw_latency_seconds`, with a negative difference clamped to 0 (NULL stays NULL)."""
    d = raw_latency_seconds(injected, processed)
    return F.when(d < 0, F.lit(0).cast("bigint")).otherwise(d).cast("bigint")


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / MICROS_PER_HOUR) * MICROS_PER_HOUR)
