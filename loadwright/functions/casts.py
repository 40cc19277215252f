"""Lenient casts from staged text to contract types.

A value that does not parse becomes NULL on its own, without touching other rows or
columns. Number syntax is checked with one pattern so that engine-specific spellings
(Java's ``1d``, ``NaN``, ``Infinity``) never slip through.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain decimal number, optionally signed, with an optional exponent; blanks around it allowed.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# An ISO calendar date, optionally followed by a time part that is ignored.
DATE_PATTERN = (
    r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?\s*$"
)
# An ISO local date-time: date, then optionally T or space and hh:mm[:ss[.fraction]].
DATETIME_PATTERN = (
    r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?\s*$"
)

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def wall_time(value) -> Column:
    """A zone-free timestamp literal (``timestamp_ntz``) for a naive datetime.

    Built from its ISO text, so no session or machine time zone can shift it.
    """
    return F.lit(value.isoformat(sep=" ")).cast(T.TimestampNTZType())


def text_to_double(c: Column) -> Column:
    return F.when(c.rlike(NUMBER_PATTERN), F.trim(c).try_cast("double"))


def text_to_int(c: Column) -> Column:
    d = text_to_double(c)
    return F.when((d % 1 == 0) & d.between(INT_MIN, INT_MAX), d.cast("int"))


def text_to_date(c: Column) -> Column:
    return F.when(c.rlike(DATE_PATTERN), F.regexp_extract(c, "[0-9]{4}-[0-9]{2}-[0-9]{2}", 0).try_cast("date"))


def text_to_timestamp(c: Column) -> Column:
    return F.when(
        c.rlike(DATETIME_PATTERN), F.trim(c).try_cast(T.TimestampNTZType())
    )


def text_to_boolean(c: Column) -> Column:
    v = F.lower(F.trim(c))
    return (
        F.when(v.isin("1", "true", "yes"), F.lit(True))
        .when(v.isin("0", "false", "no"), F.lit(False))
    )


_TEXT_CASTS = {
    T.IntegerType(): text_to_int,
    T.DoubleType(): text_to_double,
    T.DateType(): text_to_date,
    T.TimestampNTZType(): text_to_timestamp,
    T.BooleanType(): text_to_boolean,
}


def lenient_cast(c: Column, source: T.DataType, target: T.DataType) -> Column:
    """Cast ``c`` (of type ``source``) to ``target``; failures become NULL.

    Already-typed input passes through, so aligning aligned rows changes nothing.
    """
    if source == target:
        if isinstance(target, T.DoubleType):
            return F.nanvl(c, F.lit(None).cast("double"))
        return c
    if isinstance(target, T.StringType):
        return c.cast("string")
    text = c if isinstance(source, T.StringType) else c.cast("string")
    return _TEXT_CASTS.get(target, lambda x: x.try_cast(target))(text)
