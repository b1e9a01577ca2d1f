"""DataFrame transformations shared by several operators."""

from collections.abc import Mapping
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from ordermill.llm.runtime import to_utf8_bytes
from ordermill.operators.joins import lookup_join

# Sample each label from many hash strata to spread its candidates across tasks.
_TEXTS_PER_STRATUM = 20


def join_lookup(
    df: DataFrame, keys: Mapping[str, Column], lookup: DataFrame
) -> DataFrame:
    """Add the value columns of ``lookup`` to ``df`` using a null-safe join on ``keys``.

    Lookup values replace columns of the same name. Input columns are packed into a struct during
    the join to avoid name collisions. Hot keys are salted.
    """
    packed = df.select(
        struct("*").alias("row"), *(keys[name].alias(name) for name in keys)
    )
    value_cols = [name for name in lookup.columns if name not in keys]
    passthrough_cols = (
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in value_cols
    )
    return lookup_join(packed, lookup, list(keys), spread_by=[]).select(
        *passthrough_cols, *value_cols
    )


def with_global_position(df: DataFrame, amount: Column) -> DataFrame:
    """Convert ``position`` from a running sum of ``amount`` within each ``part`` to a global one.

    This is the second pass of a prefix sum: only the partition totals are summed sequentially.
    ``df`` must be materialized so that ``part`` and ``position`` are stable across reads.
    """
    totals = df.groupBy("part").agg(F.sum(amount).alias("total"))
    offset = F.sum("total").over(Window.orderBy("part")) - col("total")
    return (
        lookup_join(
            df, totals.select("part", offset.alias("before")), ["part"], ["position"]
        )
        .withColumn("position", col("before") + col("position"))
        .drop("part", "before")
    )


def text_digest() -> Column:
    return xxhash64(to_utf8_bytes("text")).alias("digest")


def sample_texts(
    docs: DataFrame, label_digests: DataFrame, max_per_label: int
) -> DataFrame:
    """Sample up to ``max_per_label`` distinct texts per label as ``label``, ``digest``, ``text``.

    ``label_digests`` must be materialized and hold distinct pairs of ``label`` and
    :func:`text_digest`. The caller must bound the number of labels. Each label is downsampled by
    hash to about twice the target size and then ranked by hash, so the sample is deterministic and
    duplicate texts count once. Only the sampled texts are shuffled.
    """
    num_strata = ceil(max_per_label / _TEXTS_PER_STRATUM)
    rank = row_number().over(Window.partitionBy("label", "stratum").orderBy("digest"))
    sampled_digests = (
        label_digests.join(broadcast(label_digests.groupBy("label").count()), "label")
        .filter(pmod(xxhash64("digest"), col("count")) < 2 * max_per_label)
        .withColumn("stratum", pmod("digest", lit(num_strata)))
        .withColumn("rank", rank)
        .filter(col("rank") <= max_per_label // num_strata)
        .select("label", "digest")
    )
    texts = docs.select(text_digest(), to_utf8_bytes("text").alias("text"))
    return texts.join(broadcast(sampled_digests), "digest").distinct()
