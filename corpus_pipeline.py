"""Pipeline that turns raw documents into packed training sequences.

Filters out documents in unknown languages, then toxic documents, then near-duplicates (keeping one
per cluster). The remaining documents are resampled by source and packed. Run it with
``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.

Each stage takes the session, the previous stage's output and the data directory. Every stage but
the last preserves the input schema, including any extra columns. Texts are never truncated, and an
empty input produces an empty result.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from ordermill.llm.jobs import SOURCE_WEIGHTS
from ordermill.llm.language import drop_rejected, fit_languages
from ordermill.llm.mixing import (
    document_sizes,
    plan_mix,
    resample_documents,
    assign_cyclic_weights,
)
from ordermill.llm.packing import pack_documents
from ordermill.llm.simhash import drop_near_duplicates
from ordermill.llm.toxicity import drop_toxic, fit_toxicity
from ordermill.session import build_session
from ordermill.sources.inputs import table_path
from ordermill.sources.workspace import spill_to_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that have no letters or match none of the languages in the ``lang`` column.

    Null and empty texts are dropped. Rows with a null ``lang`` are scored like any other row, and
    duplicates are preserved.
    """
    return drop_rejected(docs, fit_languages(docs))


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the ``labels`` table.

    Rows without an id or label are scored like any other row, and duplicates get the same result.
    The score of a null or empty text is the classifier's bias. If there are no labels, all rows
    are kept.
    """
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return drop_toxic(docs, fit_toxicity(docs, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of SimHashes linked by a Hamming distance of at most 2.

    Duplicate rows collapse to one row, as do all texts without words. A row with a null id is kept
    only if every id in its cluster is null.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight; copies keep their ``doc_id``.

    A null source is treated as its own source, and a null text has size 0. Duplicate rows share
    the same random draw.
    """
    sizes = document_sizes(docs)
    return resample_documents(
        docs, plan_mix(sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokens into sequences of 1,024, returning one row per document chunk with its token ids.

    Every row is packed, including duplicates. A null or empty text yields only the end token.
    """
    return pack_documents(docs, sequence_length=1024)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = spill_to_parquet(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder that holds the tables documents and labels"
    )
    parser.add_argument("output_dir", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
