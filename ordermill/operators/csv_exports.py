"""Classification of raw CSV export lines as records, headers, blanks or rejects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    format_string,
    min_by,
    when,
)

from ordermill.functions.csv_fields import (
    is_header,
    is_well_formed,
    split_fields,
    unquote_field,
    strip_bom_and_cr,
)
from ordermill.functions.text import is_non_empty
from ordermill.schema import ORDER_COLUMNS

LINE_KEY = ("file_name", "line_no")
LINE_KINDS = ("blank", "header", "accepted", "rejected")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``content`` (BOM and CR stripped) and ``kind``, classifying each line independently."""
    content = col("content")
    kind = (
        when(~is_non_empty("content"), "blank")
        .when(is_header(content, ORDER_COLUMNS), "header")
        .when(is_well_formed(content, len(ORDER_COLUMNS)), "accepted")
        .otherwise("rejected")
    )
    return lines.withColumn("content", strip_bom_and_cr(col("line_text"))).withColumn(
        "kind", kind
    )


def accepted_records(classified_lines: DataFrame) -> DataFrame:
    """Parse accepted lines into the feed's 15 string columns; empty fields become null."""
    field_exprs = (
        f"get(fields, {index}) AS {name}" for index, name in enumerate(ORDER_COLUMNS)
    )
    return (
        classified_lines.filter(col("kind") == "accepted")
        .withColumn("fields", split_fields(col("content")))
        .selectExpr(*LINE_KEY, *field_exprs)
        .withColumns({name: unquote_field(name) for name in ORDER_COLUMNS})
        .replace("", None, list(ORDER_COLUMNS))
    )


def rejected_lines(classified_lines: DataFrame) -> DataFrame:
    """Return the raw text of each rejected line with its rejection reason."""
    content = col("content")
    field_count = array_size(split_fields(content))
    field_count_error = format_string(
        f"%d fields, not {len(ORDER_COLUMNS)}", field_count
    )
    reason = when(is_well_formed(content), field_count_error).otherwise(
        "unsound quoting"
    )
    return classified_lines.filter(col("kind") == "rejected").select(
        *LINE_KEY, "line_text", reason.alias("reason")
    )


def build_load_report(classified_lines: DataFrame) -> DataFrame:
    """Report each file's line counts by kind, leading header flag and first rejected line number."""
    kind = col("kind")
    return classified_lines.groupBy("file_name").agg(
        count("*").alias("total_lines"),
        *(count_if(kind == name).alias(f"{name}_lines") for name in LINE_KINDS),
        min_by(kind == "header", "line_no").alias("starts_with_header"),
        F.min(when(kind == "rejected", col("line_no"))).alias("first_rejected_line"),
    )
