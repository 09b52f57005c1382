"""Column expressions for raw text: trimming, integer text and event time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout that click event times must follow exactly, in Spark's pattern syntax
# and as a regular expression (both with zero-padded fields).
EVENT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
EVENT_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Integer text: optional sign, then ASCII digits.
INTEGER_TEXT_REGEX = r"^[+-]?[0-9]+$"


# Unicode white space: ASCII controls TAB..CR and FS..US, space, NEL, no-break
# space, Ogham space, the general-punctuation spaces U+2000..U+200A, line and
# paragraph separators, narrow no-break space, math space, ideographic space.
WHITE_SPACE_CLASS = (r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A"
                     r"\u2028\u2029\u202F\u205F\u3000]")


def strip_unicode(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs, newlines, no-break spaces).

    ``trim`` only removes the ASCII space, so a user id typed with a tab or a
    no-break space would never match.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")


def blank_to_null(col: Column | str) -> Column:
    """Null for null, empty or white-space-only text, else the stripped text."""
    stripped = strip_unicode(col)
    return F.when(stripped != "", stripped)


def parse_bigint_text(col: Column | str) -> Column:
    """Integer text with optional sign and surrounding white space, else null.

    Values outside the bigint range are null too (``try_cast`` overflows to null).
    """
    c = F.col(col) if isinstance(col, str) else col
    stripped = strip_unicode(c)
    return F.when(stripped.rlike(INTEGER_TEXT_REGEX), stripped.try_cast("bigint"))


def parse_event_time(col: Column | str) -> Column:
    """Read text laid out exactly as ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp.

    Any other form (ISO with T or Z, day/month order, fractions, empty text,
    impossible dates) gives null instead of failing the job.  Requires the
    session time zone to be UTC (see ``riskstream.session.use_utc``).
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(EVENT_TIME_REGEX),
                  F.try_to_timestamp(c, F.lit(EVENT_TIME_PATTERN)))


def format_event_time(col: Column | str) -> Column:
    """Write a timestamp back in the event-time layout (UTC session)."""
    return F.date_format(col, EVENT_TIME_PATTERN)


# Epoch milliseconds that a timestamp can hold (about +-292,000 years).
_MAX_EPOCH_MILLIS = 9_223_372_036_854


def millis_to_timestamp(col: Column | str) -> Column:
    """Epoch milliseconds as a timestamp; null when null or out of range."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.between(-_MAX_EPOCH_MILLIS, _MAX_EPOCH_MILLIS), F.timestamp_millis(c))
