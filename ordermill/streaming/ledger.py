"""Convert a stream of order versions into signed entries (additions and retractions) for summing.

An aggregation that keeps only an order's latest version cannot tell which version to retract. The
state therefore holds the candidate versions from every batch, and the latest candidate from earlier
batches is the one that was previously emitted.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, collect_list, current_timestamp, struct

from ordermill.operators.merges import VERSION_COLUMNS, filter_keyed_updates
from ordermill.schema import ORDER
from ordermill.sources.shipping import ship_package


def _latest_of_each_chunk(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep only the latest version of each order within each Arrow batch.

    If an order has duplicates, its latest version is carried over to the next batch, so a hot key
    spanning consecutive batches is reduced to one row.
    """
    carryover = []
    sort_keys = [(name, "ascending") for name in VERSION_COLUMNS]
    for chunk in chunks:
        table = pa.Table.from_batches([*carryover, chunk]).sort_by(sort_keys)
        order_ids = table[ORDER].to_pandas()
        is_duplicate = order_ids.duplicated(keep=False)
        is_latest = ~order_ids.duplicated(keep="last")
        carryover = table.filter(pa.array(is_duplicate & is_latest)).to_batches()
        yield from table.filter(pa.array(~is_duplicate)).to_batches()
    yield from carryover


def build_signed_entries(updates_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Emit ``columns`` with ``sign`` 1 for each version that becomes its order's latest.

    The superseded version is retracted with ``sign`` -1. Versions are deduplicated before the
    shuffle, so a hot order key neither overloads one task nor bloats the state store.
    """
    ship_package(updates_df.sparkSession)
    entries_df = filter_keyed_updates(updates_df).select(
        ORDER, *VERSION_COLUMNS, struct(*columns).alias("entry")
    )
    # In a stream this is the batch timestamp, which stays the same when Spark replays a batch.
    batch_time = current_timestamp()
    prior_candidates = F.filter(
        "contenders", lambda candidate: candidate["batch"] != batch_time
    )
    return (
        entries_df.mapInArrow(_latest_of_each_chunk, entries_df.schema)
        .select(
            ORDER,
            struct(*VERSION_COLUMNS, "entry").alias("version"),
            batch_time.alias("batch"),
        )
        .groupBy(ORDER)
        .agg(collect_list(struct("version", "batch")).alias("contenders"))
        .select(
            array_max("contenders.version").alias("latest"),
            array_max(prior_candidates["version"]).alias("booked"),
        )
        .where("latest IS DISTINCT FROM booked")
        .selectExpr("stack(2, latest.entry, 1L, booked.entry, -1L) AS (entry, sign)")
        .where("entry IS NOT NULL")
        .select("entry.*", "sign")
    )
