"""Column expressions that turn raw report text into typed values.

Everything here returns a ``Column`` built from Spark's own functions, so the
parsing runs inside whole-stage code generation with no Python on the
executors. All parsers are total: malformed input gives null instead of
raising, which matters because sessions run with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report time as exported: month/day/year, 12-hour clock, AM or PM.
REPORT_TIME_SHAPE = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} [AP]M$"
# Bar time: ISO date and 24-hour time separated by a space.
BAR_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# Plain decimal number text such as -12.5, 0 or 3.
DECIMAL_SHAPE = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"
# A police beat is one to four digits (leading zeros may have been lost).
BEAT_SHAPE = r"^\d{1,4}$"

# Offence-code classes, first matching rule wins: code prefix -> class.
VIOLENT_PREFIXES = [
    ("01", "HOMICIDE"),
    ("02", "CRIMINAL SEXUAL ASSAULT"),
    ("03", "ROBBERY"),
    ("04", "BATTERY"),
    ("05", "ASSAULT"),
]
# Whole codes classed as arson.
ARSON_CODES = ["1010", "1025"]
NON_VIOLENT = "NON-VIOLENT"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _int_at(s: Column, pos: int, length: int) -> Column:
    return F.substring(s, pos, length).try_cast("int")


def report_time(c: Column | str) -> Column:
    """Parse ``MM/dd/yyyy hh:mm:ss AM|PM`` to a ``TIMESTAMP_NTZ`` wall-clock time.

    The value is assembled field by field with ``try_make_timestamp_ntz`` so
    the session time zone never shifts it (a zone-aware parse moves times
    that fall into a daylight-saving gap). Impossible dates such as
    February 30, an hour outside 1-12, ISO text and empty text give null.
    """
    s = _col(c)
    h12 = _int_at(s, 12, 2)
    minute = _int_at(s, 15, 2)
    second = _int_at(s, 18, 2)
    hour = F.pmod(h12, F.lit(12)) + F.when(F.substring(s, 21, 2) == "PM", 12).otherwise(0)
    ts = F.try_make_timestamp_ntz(
        _int_at(s, 7, 4), _int_at(s, 1, 2), _int_at(s, 4, 2), hour, minute, second
    )
    valid = (
        s.rlike(REPORT_TIME_SHAPE)
        & h12.between(1, 12)
        & (minute < 60)
        & (second < 60)
    )
    return F.when(valid, ts)


def bar_time(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` to ``TIMESTAMP_NTZ``; bad text gives null."""
    s = _col(c)
    hour = _int_at(s, 12, 2)
    minute = _int_at(s, 15, 2)
    second = _int_at(s, 18, 2)
    ts = F.try_make_timestamp_ntz(
        _int_at(s, 1, 4), _int_at(s, 6, 2), _int_at(s, 9, 2), hour, minute, second
    )
    valid = s.rlike(BAR_TIME_SHAPE) & (hour < 24) & (minute < 60) & (second < 60)
    return F.when(valid, ts)


def decimal_text(c: Column | str) -> Column:
    """Number text to double; anything that is not a plain decimal gives null."""
    s = _col(c)
    return F.when(s.rlike(DECIMAL_SHAPE), F.trim(s).try_cast("double"))


def text_bool(c: Column | str) -> Column:
    """``'true'`` -> true, ``'false'`` -> false, anything else (null included) -> null."""
    s = _col(c)
    return F.when(s == "true", F.lit(True)).when(s == "false", F.lit(False))


def is_true_text(c: Column | str) -> Column:
    """True exactly when the text is ``'true'``; never null."""
    return F.coalesce(_col(c) == "true", F.lit(False))


def pad_beat(c: Column | str) -> Column:
    """Left-pad a beat with zeros to four characters (``553`` -> ``0553``)."""
    return F.when(F.length(_col(c)) < 4, F.lpad(_col(c), 4, "0")).otherwise(_col(c))


def valid_beat(c: Column | str) -> Column:
    """True when the beat text is one to four digits."""
    return F.coalesce(_col(c).rlike(BEAT_SHAPE), F.lit(False))


def block_code(c: Column | str) -> Column:
    """The first five characters of a block address (``012XX W ...`` -> ``012XX``)."""
    return F.substring(_col(c), 1, 5)


def violent_class(c: Column | str) -> Column:
    """Class of an offence code by the first matching rule; null is non-violent."""
    code = _col(c)
    expr = None
    for prefix, label in VIOLENT_PREFIXES:
        cond = code.startswith(prefix)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.when(code.isin(ARSON_CODES), "ARSON").otherwise(NON_VIOLENT)


def is_violent(c: Column | str) -> Column:
    return violent_class(c) != NON_VIOLENT


def trimmed(c: Column | str) -> Column:
    """Text with surrounding white space removed; null stays null."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")
