"""Validations that fail the job, unlike the quality checks, which only report."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, raise_error, when, xxhash64


class ValidationError(Exception):
    """Raised when a table violates an invariant and must not be published."""


def validate(
    df: DataFrame,
    table_name: str,
    *,
    unique: str | None = None,
    row_count: int | None = None,
    forbid: Mapping[str, Column] | None = None,
) -> int:
    """Validate a table and return its row count. A valid table normally needs a single pass.

    The ``unique`` column must have no duplicates (including nulls), the table must have
    ``row_count`` rows, and no row may match a condition in ``forbid``, whose keys describe the
    violations.
    """
    rules = dict(forbid or {})
    counts = [F.count("*").alias("rows")]
    counts += [count_if(condition).alias(label) for label, condition in rules.items()]
    if unique:
        duplicates_label = f"a repeated {unique}"
        sums = [F.sum(column).alias(column) for column in ("rows", *rules)]
        sums.append(F.sum(col("rows") - 1).alias(duplicates_label))
        # Distinct hashes imply distinct values, so values are shuffled only if a hash repeats.
        metrics = df.groupBy(xxhash64(unique)).agg(*counts).agg(*sums).first().asDict()
        if metrics[duplicates_label]:
            metrics = df.groupBy(unique).agg(*counts).agg(*sums).first().asDict()
    else:
        metrics = df.agg(*counts).first().asDict()
    total_rows = metrics.pop("rows") or 0
    errors = [f"{count} rows with {label}" for label, count in metrics.items() if count]
    if row_count is not None and total_rows != row_count:
        errors.append(f"{total_rows} rows instead of {row_count}")
    if errors:
        raise ValidationError(f"{table_name} has {'; '.join(errors)}")
    return total_rows


def validate_share_totals(
    report: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the report with a lazy assertion that each group's ``share_pct`` sums to 100.

    The check runs on the small aggregated result, so the orders are not scanned again.
    """
    group_window = Window.partitionBy(*group_cols)
    rounding_tolerance = F.sum(0.005 + 1e-12 * F.abs("share_pct")).over(group_window)
    is_invalid = F.abs(F.sum("share_pct").over(group_window) - 100) > rounding_tolerance
    error = raise_error("The shares of the report do not add up to 100")
    return report.withColumn(
        "share_pct", when(is_invalid, error).otherwise(col("share_pct"))
    )
