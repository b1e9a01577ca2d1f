"""Mix sources to target weights by upsampling and downsampling documents.

``document_sizes`` measures the corpus, ``plan_mix`` converts weights to a sampling rate for each
source, and ``resample_documents`` produces the mix.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ordermill.llm.frames import with_global_position, join_lookup
from ordermill.llm.text import word_count
from ordermill.operators.joins import null_safe_join
from ordermill.sources.workspace import spill_to_parquet

# ``monotonically_increasing_id`` stores the row number within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 1 << 33


def document_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Materialize ``doc_id``, ``source`` and ``size`` (word count by default; null counts as 0)."""
    size = word_count("text") if size is None else coalesce(size, lit(0)).cast("long")
    return spill_to_parquet(docs.select("doc_id", "source", size.alias("size")))


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign the weights in ``pattern`` round-robin to sources sorted by code point, nulls last."""
    sorted_sources = docs.select("source").distinct().orderBy(asc_nulls_last("source"))
    indexed_sources = sorted_sources.withColumns(
        {
            "part": spark_partition_id(),
            "position": monotonically_increasing_id() % _ROWS_PER_PARTITION,
        }
    )
    weight_idx = (col("position") % len(pattern)).cast("int")
    return with_global_position(spill_to_parquet(indexed_sources), lit(1)).select(
        "source", lit([float(weight) for weight in pattern])[weight_idx].alias("weight")
    )


def _size_per_weight(sources: DataFrame, budget: float, max_repeats: float) -> float:
    """Compute the size allocated per unit of weight, redistributing the excess of capped sources.

    Each water-filling iteration but the last caps at least one more source. Only aggregates are
    collected to the driver.
    """
    unit_size, prev_num_capped = 0.0, None
    while True:
        is_capped = col("weight") * unit_size >= col("source_size") * max_repeats
        total_size, capped_size, uncapped_weight, num_capped = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
            count_if(is_capped),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return unit_size
        unit_size = max(
            unit_size,
            (budget * total_size - max_repeats * capped_size) / uncapped_weight,
        )
        prev_num_capped = num_capped


def _sample_copy_count() -> Column:
    """Round ``rate`` stochastically, rounding up with probability equal to its fractional part."""
    uniform_draw = shiftrightunsigned(xxhash64("doc_id", "source", "seed"), 11) / float(
        1 << 53
    )
    return floor("rate") + (uniform_draw < col("rate") % 1).cast("long")


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: float = 3.0,
    seeds: Sequence[int] = range(32),
) -> DataFrame:
    """Return ``source_size``, ``target``, ``rate`` and ``seed`` for each source in ``sizes``.

    A total of ``budget`` times the corpus size is allocated in proportion to each source's
    ``weight`` in ``weights``. Sources are capped at ``max_repeats`` times their own size, and the
    excess is redistributed until none exceeds its cap or all are capped. Null is treated as a
    regular source. Sources with zero size or no positive weight get nothing. If a source has
    multiple weights, the largest is used.

    A few long documents can push a small source far from its target, so each source is sampled
    with the seed in ``seeds`` that gets closest, with ties going to the smallest seed. Pass a
    single seed for plain independent sampling.
    """
    if budget < 0 or max_repeats <= 0 or not seeds:
        raise ValueError(
            "Mixing needs a budget of 0 or more, positive max_repeats and a seed."
        )
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    valid_weights = weights.filter("weight > 0 AND weight < double('inf')")
    max_weights = valid_weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = spill_to_parquet(
        null_safe_join(totals, max_weights, ["source"], "left").fillna({"weight": 0})
    )

    uncapped_target = col("weight") * _size_per_weight(sources, budget, max_repeats)
    target = least(uncapped_target, col("source_size") * float(max_repeats))
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    rates = sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )

    seed_errors = (
        join_lookup(sizes, {"source": col("source")}, rates)
        .withColumn("seed", explode(lit(list(seeds))))
        .groupBy(*rates.columns, "seed")
        .agg(
            F.abs(F.sum(col("size") * _sample_copy_count()) - col("target")).alias(
                "miss"
            )
        )
    )
    best_seed = F.min(struct("miss", "seed"))["seed"].alias("seed")
    return spill_to_parquet(seed_errors.groupBy(*rates.columns).agg(best_seed))


def with_copy_counts(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add or replace the ``plan`` columns and ``copies``, each row's number of copies in the mix.

    Sampling uses a hash of id, source and seed, so it is deterministic across reruns and task
    retries. Rows in a source with the same id (including null) get the same count. Sources missing
    from the plan get zero copies.
    """
    docs_with_plan = join_lookup(docs, {"source": col("source")}, plan)
    return docs_with_plan.withColumn("copies", coalesce(_sample_copy_count(), lit(0)))


def resample_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit each row unchanged, as many times as :func:`with_copy_counts` assigns, in hash order.

    This order interleaves sources and separates copies of a document, which would otherwise be
    packed into the same training sequences.
    """
    docs_with_counts = with_copy_counts(
        docs.select(struct("*").alias("doc"), "doc_id", "source"), plan
    )
    copies = docs_with_counts.select(
        "doc", posexplode(array_repeat(spark_partition_id(), col("copies").cast("int")))
    )
    # Include the partition id in the hash to avoid skew when many rows share a doc_id.
    keyed_copies = copies.select(
        "doc", xxhash64("doc.doc_id", "pos", "col").alias("place")
    )
    return (
        keyed_copies.repartition("place").sortWithinPartitions("place").select("doc.*")
    )
