"""Row-by-row parsing of raw numbers and times.

Each value is judged on its own text; no format is inferred from other rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallystack.functions.text import strip_ws

# Exact decimals with four places; magnitudes of 10^14 or more overflow it.
AMOUNT_TYPE = "decimal(18,4)"

# Optional sign, digits with an optional point and fraction (or a point and
# fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# yyyy-MM-dd, 'T' or space, HH:mm:ss, optional fraction, then an optional
# offset (Z, +HH:MM, +HHMM or the minus forms), possibly after one space.
TIMESTAMP_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})"
    r"(?:\.([0-9]+))? ?(Z|[+-][0-9]{2}:?[0-9]{2})?\z"
)


def _cast_matching(raw: Column, pattern: str, kind: str) -> Column:
    """``raw`` cast to ``kind`` where it matches ``pattern`` with white space around it stripped, else null.

    Few values have such white space, and stripping costs more than matching
    and casting together, so only text that does not match as it is gets stripped.
    """
    text = strip_ws(raw)
    stripped = F.when(text.rlike(pattern), text.try_cast(kind))
    return F.when(raw.rlike(pattern), raw.try_cast(kind)).otherwise(stripped)


def parse_decimal(raw: Column) -> Column:
    """Parse text to DECIMAL(18,4), rounding half up; anything else is null.

    '2.5' gives 2.5000 and '1e1' gives 10.0000; 'abc', '1,000', 'NaN', 'inf'
    and '' give null. A cast to double would accept 'NaN', which then compares
    greater than zero, so the text is validated first and cast to decimal.
    """
    return _cast_matching(raw, NUMBER_PATTERN, AMOUNT_TYPE)


def parse_utc_timestamp(raw: Column) -> Column:
    """Parse an ISO date-time text to a TIMESTAMP instant.

    Without an offset the text is read in the session time zone, which the
    jobs pin to UTC; with one it is local time and is converted. Impossible
    dates, bare clock times and other layouts give null. The text must match
    the strict layout first, because Spark's own timestamp cast also accepts
    forms such as a bare year or a bare clock time; the cast then parses the
    validated text with a hand-written parser, several times faster than a
    pattern-based one.
    """
    return _cast_matching(raw, TIMESTAMP_PATTERN, "timestamp")
