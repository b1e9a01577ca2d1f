"""Strict parsing of a single CSV line.

Spark's CSV reader silently repairs bad quoting. A load that must account for every line needs to
reject such lines instead, so each line is validated before it is split.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    octet_length,
    regexp_extract_all,
    split,
    when,
)

_BOM = "\N{BYTE ORDER MARK}"
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?>"(?:[^"]++|"")*+"|[^",]*+)'


def strip_bom_and_cr(line: Column) -> Column:
    """Strip one leading byte-order mark and one trailing carriage return."""
    # Slicing bytes is far cheaper than counting characters or matching a regex.
    bom_size = when(line.startswith(_BOM), len(_BOM.encode())).otherwise(0)
    cr_size = when(line.endswith("\r"), 1).otherwise(0)
    return (
        line.cast("binary")
        .substr(bom_size + 1, octet_length(line) - bom_size - cr_size)
        .cast("string")
    )


def is_well_formed(line: Column, width: int | None = None) -> Column:
    """True if the line has valid quoting and, if ``width`` is given, exactly that many fields.

    Quotes may only enclose whole fields, and embedded quotes must be escaped by doubling.
    """
    quantifier = "*" if width is None else f"{{{width - 1}}}"
    return line.rlike(rf"\A{_FIELD}(?:,{_FIELD}){quantifier}+\z")


def is_header(line: Column, column_names: Sequence[str]) -> Column:
    """True if the fields, quoted or not, exactly match ``column_names``."""
    header_pattern = ",".join(
        f'(?:{name}|"{name}")' for name in map(re.escape, column_names)
    )
    return line.rlike(rf"\A{header_pattern}\z")


def split_fields(line: Column) -> Column:
    """Split a well-formed line into fields, preserving their quotes."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(line.contains('"'), quoted_fields).otherwise(split(line, ",", -1))


def unquote_field(column: str) -> Column:
    """Strip the enclosing quotes from a :func:`split_fields` field and unescape embedded ones."""
    inner = f"substr(`{column}`, 2, length(`{column}`) - 2)"
    return expr(
        f"""if(startswith(`{column}`, '"'), replace({inner}, '""', '"'), `{column}`)"""
    )
