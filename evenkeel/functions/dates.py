"""Strict date parsing. Malformed strings and invalid dates return null instead of raising.

Spark's parser accepts many formats that are invalid in the feeds (``2025``, ``2025-3-4 noon``), so
the format is validated first and the parser only checks that the calendar date exists.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, regexp_replace, try_to_date, when

from evenkeel.functions.values import ColumnOrName, as_column

_YEAR = r"(?!0000)\d{4}"
_DASHED_DATE_PATTERN = rf"\A(\d\d)-(\d\d)-({_YEAR})\z"
_LONG_YEAR_DATE_PATTERN = rf"\A *(\d\d?)/(\d\d?)/({_YEAR}) *\z"
_SHORT_YEAR_DATE_PATTERN = r"\A *(\d\d?)/(\d\d?)/(\d\d) *\z"


def parse_iso_date(column: str) -> Column:
    """Parse strictly as ``yyyy-MM-dd``.

    This runs on every order, so it checks individual characters; a regex would be several times
    slower. With both dashes and the last digit verified, the parser accepts only digits in between.
    """
    quoted_col = f"`{column}`"
    return expr(f"""CASE WHEN octet_length({quoted_col}) = 10 AND {quoted_col} >= '0001'
            AND substr({quoted_col}, 5, 1) = '-' AND substr({quoted_col}, 8, 1) = '-'
            AND contains('0123456789', substr({quoted_col}, 10, 1))
        THEN try_to_date({quoted_col}) END""")


def parse_dashed_date(text: ColumnOrName) -> Column:
    """Parse strictly as ``dd-MM-yyyy``."""
    return _parse_day_month_year(text, _DASHED_DATE_PATTERN)


def long_year_day(text: ColumnOrName) -> Column:
    """Parse ``d/M/yyyy``, ignoring surrounding spaces."""
    return _parse_day_month_year(text, _LONG_YEAR_DATE_PATTERN)


def parse_short_year_date(text: ColumnOrName) -> Column:
    """Parse ``d/M/yy`` as a date in the years 2000 to 2099, ignoring surrounding spaces."""
    return _parse_day_month_year(text, _SHORT_YEAR_DATE_PATTERN, century="20")


def slashed_day(text: ColumnOrName) -> Column:
    """Parse a column that mixes ``d/M/yyyy`` and ``d/M/yy`` dates."""
    return coalesce(long_year_day(text), parse_short_year_date(text))


def _parse_day_month_year(
    text: ColumnOrName, pattern: str, century: str = ""
) -> Column:
    text = as_column(text)
    ymd_text = regexp_replace(text, pattern, f"{century}$3-$2-$1")
    return when(text.rlike(pattern), try_to_date(ymd_text))
