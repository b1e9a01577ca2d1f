"""Data dictionary generation: column descriptions and column profiling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    map_from_arrays,
    max_by,
    posexplode,
    struct,
    trim,
    unix_date,
    when,
)
from pyspark.sql.types import DateType, DoubleType, StructField


def get_latest_descriptions(notes: DataFrame) -> DataFrame:
    """Return the latest non-blank description for each table (null ``column_name``) and column."""
    latest_description = max_by("description", struct("revised_on", "note_id"))
    return (
        notes.filter(trim("description") != "")
        .groupBy("table_name", "column_name")
        .agg(latest_description.alias("description"))
    )


def _to_value_struct(field: StructField) -> Column:
    """Wrap any column in a common struct type. Doubles and dates skip the slow cast to string."""
    text, number = lit(None), lit(None)
    if isinstance(field.dataType, DoubleType):
        number = col(field.name)
    elif isinstance(field.dataType, DateType):
        number = unix_date(field.name)
    else:
        text = col(field.name)
    return struct(
        text.cast("string").alias("text"), number.cast("double").alias("number")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column's type and its null, empty-string and exact distinct counts in one scan."""
    is_null = col("text").isNull() & col("number").isNull()
    profile = (
        df.select(
            posexplode(array(*map(_to_value_struct, df.schema))).alias(
                "position", "cell"
            )
        )
        .groupBy("position", "cell.text", "cell.number")
        .count()
        .groupBy("position")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count"))).alias("null_count"),
            F.sum(when(col("text") == "", col("count"))).alias("empty_count"),
            count_if(~is_null).alias("distinct_count"),
        )
    )
    column_names, data_types = zip(*df.dtypes)
    column_metadata = df.sparkSession.range(1, numPartitions=1).select(
        posexplode(
            map_from_arrays(lit(list(column_names)), lit(list(data_types)))
        ).alias("position", "column_name", "data_type")
    )
    return column_metadata.join(profile, "position", "left").fillna(0).drop("position")


def build_data_dictionary(
    df: DataFrame, table_name: str, notes: DataFrame
) -> DataFrame:
    """Return one row per table column with its latest description and its profile."""
    profile = profile_columns(df)
    descriptions = get_latest_descriptions(
        notes.filter(col("table_name") == table_name)
    )
    return profile.join(descriptions, "column_name", "left").select(
        "column_name", "data_type", "description", *profile.columns[2:]
    )


def filled_rows(df: DataFrame) -> DataFrame:
    """Count non-null values per column, plus the total row count under a null ``column_name``."""
    counts = [(None, F.count("*")), *((name, F.count(name)) for name in df.columns)]
    entries = (
        struct(
            lit(name).cast("string").alias("column_name"), count.alias("filled_rows")
        )
        for name, count in counts
    )
    return df.agg(array(*entries).alias("entries")).select(inline("entries"))
