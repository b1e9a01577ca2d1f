"""Text cleaning expressions that are compatible with Spark's code generation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    initcap,
    length,
    lit,
    lower,
    replace,
    substring,
    translate,
    when,
)

# The code points with the Unicode White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))

# One byte longer than a packed UUID.
_ID_PADDING = 17


def sql_string_literal(text: str) -> str:
    """Quote ``text`` as a Spark SQL literal, escaping ``$`` to prevent ``${...}`` substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def trim_whitespace(column: str) -> Column:
    """Strip Unicode whitespace from both ends; Spark's ``trim`` only strips ASCII spaces.

    Most values begin and end with a visible ASCII character. Checking those two bytes first is
    several times cheaper than searching the list of whitespace characters.
    """
    return expr(f"""CASE WHEN `{column}` >= '!' AND `{column}` < '~'
                  AND substring(CAST(`{column}` AS BINARY), -1) >= X'21'
                  AND substring(CAST(`{column}` AS BINARY), -1) <= X'7E'
                 THEN `{column}`
                 ELSE btrim(`{column}`, {sql_string_literal(WHITE_SPACE)}) END""")


def title_case(text: Column) -> Column:
    """Lower-case, then capitalise the first character and those after a space or hyphen."""
    hyphen, padded_hyphen = lit("-"), lit("- ")
    return replace(
        initcap(replace(lower(text), hyphen, padded_hyphen)), padded_hyphen, hyphen
    )


def is_non_empty(column: str) -> Column:
    """True for text that is neither null nor empty; never returns null."""
    return col(column).isNotNull() & (col(column) != "")


def pack_id_sql(column: str) -> str:
    """Return SQL that losslessly encodes an id as binary, for shuffles that only group by the id.

    A lower-case UUID takes 16 bytes instead of 36. Any other id is padded to more than 16 bytes, so
    the two encodings never collide.
    """
    uuid_pattern = "-".join("[0-9a-f]" * digits for digits in (8, 4, 4, 4, 12))
    return f"""CASE WHEN octet_length({column}) = 36 AND {column} RLIKE '{uuid_pattern}'
                    THEN unhex(replace({column}, '-', ''))
                    ELSE binary(concat({column}, space({_ID_PADDING}))) END"""


def unpack_id(column: str) -> Column:
    """Decode an id that was encoded by :func:`pack_id_sql`."""
    groups = ((1, 4), (5, 2), (7, 2), (9, 2), (11, 6))
    uuid = lower(
        concat_ws("-", *(F.hex(substring(column, *group)) for group in groups))
    )
    unpadded_id = substring(column, 1, length(column) - _ID_PADDING).cast("string")
    return when(length(column) < _ID_PADDING, uuid).otherwise(unpadded_id)


def descending_key(column: str) -> Column:
    """Return a string sort key that reverses the order of ``column``, with nulls last."""
    hex_digits = "0123456789ABCDEF"
    inverted_hex = translate(F.hex(column), hex_digits, hex_digits[::-1])
    return coalesce(concat(inverted_hex, lit("Y")), lit("Z"))
