"""Strict casts for untrusted text: malformed values become null.

Spark's built-in casts are lenient. They parse '2021' as a date and '1.5d', '0x1p3' or 'NaN' as
numbers, so each cast is guarded by a regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_NUMBER_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"


def parse_date(text: Column) -> Column:
    """Parse a yyyy-M-d date, returning null if it is invalid. ``text`` must be trimmed."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation, returning null if invalid. ``text`` must be trimmed.

    An overflow such as '1e999' parses as infinity; pass the result through :func:`finite_or_null`.
    """
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def finite_or_null(number: Column) -> Column:
    """Replace infinities and NaN with null."""
    return when(F.abs(number) < float("inf"), number)
