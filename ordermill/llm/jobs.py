"""Jobs that run the corpus operators on the tables in a data directory.

``documents`` has doc_id, text, lang and source; ``labels`` has doc_id and toxic; ``embeddings`` has
vec_id, embedding and label; ``pages`` has page_id and url.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, create_map, lit, lower, lpad

from ordermill.llm.embedding_dedup import link_embeddings
from ordermill.llm.fingerprints import SCALE, fingerprint_documents, text_fingerprint
from ordermill.llm.language import fit_languages, identify_language
from ordermill.llm.language_model import fit_ngram_model, score_documents
from ordermill.llm.mixing import (
    document_sizes,
    plan_mix,
    assign_cyclic_weights,
    with_copy_counts,
)
from ordermill.llm.packing import pack_documents
from ordermill.llm.simhash import near_duplicate_groups
from ordermill.llm.token_counts import apply_edits, count_tokens, with_edits
from ordermill.llm.toxicity import fit_toxicity, score_toxicity
from ordermill.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from ordermill.sources.inputs import table_path

SOURCE_WEIGHTS = (5, 2, 1)

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``. Rows with a null id are never held out."""
    assigned_fold = crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    return assigned_fold.eqNullSafe(fold)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with its cosine similarity and a rejection flag.

    One fifth of the documents is held out from training so accuracy can be measured on the output.
    """
    docs = _table(spark, data_dir, "documents")
    held_out = _is_held_out(5, 0)
    predictions = identify_language(
        docs.select("doc_id", "text"), fit_languages(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on 80% of the corpus."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _is_held_out(5, 0)
    model = fit_toxicity(docs.filter(~held_out), _table(spark, data_dir, "labels"))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 2
) -> DataFrame:
    """Score each document's log10 probability with an n-gram model trained on 6/7 of the corpus."""
    docs = _table(spark, data_dir, "documents")
    held_out = _is_held_out(7, 2)
    model = fit_ngram_model(docs.filter(~held_out), order)
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.totals.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: str | None = None
) -> DataFrame:
    """Return each page's host and path, its longest matching rule, and whether it is allowed.

    ``rules`` is the path to a Parquet table of url and verdict that replaces the built-in rules.
    """
    if rules:
        rules_df = spark.read.parquet(rules)
    else:
        rule_map = create_map(
            *(lit(part) for rule in URL_RULES.items() for part in rule)
        )
        rules_df = spark.tvf.explode(rule_map).toDF("url", "verdict")
    return apply_url_rules(
        _table(spark, data_dir, "pages").select("page_id", "url"), rules_df
    ).drop("url")


def simhash_groups(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Return each document's 3-word-shingle SimHash and the lowest id among its near duplicates."""
    groups = near_duplicate_groups(
        _table(spark, data_dir, "documents"), 3, max_distance
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def embedding_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.93
) -> DataFrame:
    """Return each vector's links to same-label near duplicates, their lowest id and a keep flag."""
    return link_embeddings(_table(spark, data_dir, "embeddings"), threshold)


def document_sketches(
    spark: SparkSession, data_dir: str, scale: int = SCALE
) -> DataFrame:
    """Return each document's sketch (about one in ``scale`` of its shingles) and its digest."""
    sketched = fingerprint_documents(_table(spark, data_dir, "documents"), scale=scale)
    fingerprint = text_fingerprint(col("sketch"), "text")
    return sketched.select("doc_id", "sketch", fingerprint.alias("fingerprint"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return the documents with their token counts and the trees for incremental recounting."""
    return count_tokens(_table(spark, data_dir, "documents"), tokenizer)


def edit_documents(
    spark: SparkSession, data_dir: str, edits: str, tokenizer: str | None = None
) -> DataFrame:
    """Apply ``edits`` to documents produced by ``token_counts`` and update their counts."""
    docs = _table(spark, data_dir, "documents")
    return apply_edits(with_edits(docs, spark.read.parquet(edits)), tokenizer)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix the same size as the corpus.

    Sources are weighted 5, 2 and 1 round-robin, and none is repeated more than three times.
    """
    sizes = document_sizes(_table(spark, data_dir, "documents"))
    mixed = with_copy_counts(
        sizes, plan_mix(sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS))
    )
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    sequence_length: int = 1024,
    tokenizer: str | None = None,
) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    pieces = pack_documents(
        _table(spark, data_dir, "documents"), sequence_length, tokenizer
    )
    return pieces.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
