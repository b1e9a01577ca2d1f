"""Tests for column expressions against hand-picked values and pure Python equivalents."""

import csv
import io
import re
from datetime import date
from itertools import product

import pyarrow as pa
from pyspark.sql.functions import array, col

from ordermill.functions.csv_fields import (
    is_well_formed,
    split_fields,
    unquote_field,
    strip_bom_and_cr,
)
from ordermill.functions.parsing import finite_or_null, parse_date, parse_number
from ordermill.functions.text import (
    WHITE_SPACE,
    sql_string_literal,
    title_case,
    trim_whitespace,
)


def evaluate(spark, expression, **columns) -> list:
    return (
        spark.createDataFrame(pa.table(columns))
        .select(expression)
        .toArrow()[0]
        .to_pylist()
    )


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for n in range(max_length + 1)
        for chars in product(alphabet, repeat=n)
    ]


def test_trim_strips_only_unicode_whitespace(spark):
    texts = generate_all_strings("a~é \t\x1f\N{NO-BREAK SPACE}\N{ZERO WIDTH SPACE}", 4)
    texts += [f"{space}a{space}b{space}" for space in WHITE_SPACE]
    assert evaluate(spark, trim_whitespace("t"), t=texts) == [
        text.strip(WHITE_SPACE) for text in texts
    ]
    assert len(WHITE_SPACE) == 25 and WHITE_SPACE.isspace()


def test_title_case_splits_words_only_on_spaces_and_hyphens(spark):
    texts = generate_all_strings("aÉ -'\t1", 5)
    expected = [
        re.sub(r"(?<![^ -])[^ -]", lambda m: m[0].upper(), t.lower()) for t in texts
    ]
    assert evaluate(spark, title_case(col("t")), t=texts) == expected


def test_sql_string_literal_round_trips(spark):
    for text in ("it's", "a\\", "\\n", "100\\%", "${spark.master}", "x\ny", ""):
        assert spark.sql(f"SELECT {sql_string_literal(text)}").first()[0] == text


def test_parse_date_accepts_only_valid_dates_in_expected_format(spark):
    valid = {"2021-1-5": date(2021, 1, 5), "2024-02-29": date(2024, 2, 29)}
    invalid = [
        "2021",
        "2021-01",
        "20210105",
        "2021-02-30",
        "2021-01-05 10:00",
        "0000-01-01",
        "",
        None,
    ]
    parsed = evaluate(spark, parse_date(col("t")), t=[*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_number_parsing_accepts_only_finite_decimal_notation(spark):
    valid = {
        "1e3": 1000.0,
        "+5.": 5.0,
        ".5": 0.5,
        "-1.5E-2": -0.015,
        "007": 7.0,
        "1e-999": 0.0,
    }
    invalid = [
        "1,000",
        "1.5d",
        "$5",
        "",
        ".",
        "1e",
        "NaN",
        "inf",
        "1e999",
        "0x1p3",
        "1\n",
        "٣",
        None,
    ]
    parsed = evaluate(
        spark, finite_or_null(parse_number(col("t"))), t=[*valid, *invalid]
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_csv_fields_round_trip_through_csv_writer(spark):
    records = [
        list(fields) for fields in product(generate_all_strings('a", ', 2), repeat=2)
    ]
    records.append(['"' * 50_000, "a," * 50_000])
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerows(records)
        lines = buffer.getvalue().splitlines()
        assert all(evaluate(spark, is_well_formed(col("t"), width=2), t=lines))
        first, second = zip(
            *evaluate(spark, split_fields(col("t")), t=lines), strict=True
        )
        assert (
            evaluate(
                spark, array(unquote_field("a"), unquote_field("b")), a=first, b=second
            )
            == records
        )


def test_invalid_quoting_is_not_well_formed(spark):
    lines = ['"a,b', 'a",b', '"a"b,c', ' "a",b', '"a" ,b', '"a"",b', 'a""b']
    assert evaluate(spark, is_well_formed(col("t")), t=lines) == [False] * len(lines)


def test_strips_only_one_leading_bom_and_one_trailing_cr(spark):
    bom = "\N{BYTE ORDER MARK}"
    lines = [f"{bom}a\r", f"{bom}{bom}a\r\r", f"a{bom}\rb", "a\r\n"]
    expected = ["a", f"{bom}a\r", f"a{bom}\rb", "a\r\n"]
    assert evaluate(spark, strip_bom_and_cr(col("t")), t=lines) == expected
