"""Column expressions that turn feed text into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python on the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysift import schemas

# A plain decimal number: optional minus, digits, at most one point, at least one digit.
NUMBER_PATTERN = r"^\s*(-?(?:[0-9]+\.?[0-9]*|\.[0-9]+))\s*$"

# Accepted timestamp layouts. Hours, minutes and seconds are range-checked by the
# pattern; calendar validity (month lengths, leap years) by the constructor.
ISO_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
US_TIME_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]\z"


def text_or_empty(col: Column | str) -> Column:
    """Text kept exactly as it arrived; a null becomes ''."""
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(""))


def parse_amount(col: Column | str) -> Column:
    """Amount text to decimal(15,2), rounded half away from zero.

    Surrounding white space is ignored. Anything that is not a plain decimal
    number (commas, currency signs, 'NaN', two points) or that reaches 10^13 in
    size gives null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(NUMBER_PATTERN),
                  F.regexp_extract(c, NUMBER_PATTERN, 1).try_cast(schemas.AMOUNT_TYPE))


def parse_weight(col: Column | str) -> Column:
    """Weight text to decimal(5,2); null when not a plain number or outside -999.99..999.99."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(NUMBER_PATTERN),
                  F.regexp_extract(c, NUMBER_PATTERN, 1).try_cast(schemas.WEIGHT_TYPE))


def parse_event_time(col: Column | str) -> Column:
    """Transaction date text to a zone-less timestamp.

    Accepts 'yyyy-MM-dd HH:mm:ss' (or with 'T'), optionally with a 1-6 digit
    fraction, 'yyyy-MM-dd' (midnight) and 'MM/dd/yyyy HH:mm'. Impossible
    calendar dates and any other text give null.
    """
    s = F.col(col) if isinstance(col, str) else col

    def part(start: int, length: int) -> Column:
        return F.substring(s, start, length).cast("int")

    iso = F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
        F.substring(s, 18, 9).cast("decimal(8,6)"))
    day = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2),
                                   F.lit(0), F.lit(0), F.lit(0).cast("decimal(8,6)"))
    us = F.try_make_timestamp_ntz(part(7, 4), part(1, 2), part(4, 2), part(12, 2), part(15, 2),
                                  F.lit(0).cast("decimal(8,6)"))
    return (F.when(s.rlike(ISO_TIME_PATTERN), iso)
            .when(s.rlike(ISO_DATE_PATTERN), day)
            .when(s.rlike(US_TIME_PATTERN), us))
