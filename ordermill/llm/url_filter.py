"""Allowing and blocking URLs by a list, with built-in functions only.

A list can have more entries than any executor could hold, while most URLs are on none. So a
blocked Bloom filter of bounded size is broadcast in its place, and only what passes the filter is
joined with the list itself, which removes the false positives.
"""

from functools import reduce
from math import ceil
from operator import and_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    expr,
    length,
    lit,
    pmod,
    raise_error,
    regexp_extract,
    size,
    split,
    translate,
    when,
    xxhash64,
)

from ordermill.llm.frames import join_lookup
from ordermill.operators.joins import fits_broadcast, salted_join
from ordermill.sources.workspace import spill_to_parquet

ALLOW, BLOCK = "allow", "block"

# A block is one cache line of eight 64-bit words, and a key sets one bit in each word.
_WORDS_PER_BLOCK = 8
_BITS_PER_KEY = 16

# 32 MB. A longer list passes more false positives on to the join; the result stays exact.
MAX_BLOCKS = 1 << 19

_URL_PARTS = r"://([^/?#]*)([^?#]*)"


def canonical_parts(url: Column) -> dict[str, Column]:
    """The ``host`` with A-Z in lower case, and the ``path``; both empty without a '://'.

    Scheme, query and fragment are dropped. A port or user name stays part of the host.
    """
    host, path = (coalesce(regexp_extract(url, _URL_PARTS, n), lit("")) for n in (1, 2))
    return {"host": translate(host, ascii_uppercase, ascii_lowercase), "path": path}


class BlockedBloomFilter:
    """The texts in the column ``key`` as a table of at most ``blocks`` rows of bits."""

    def __init__(self, keys: DataFrame, blocks: int):
        self._block = pmod(xxhash64("key"), lit(blocks)).alias("block")
        self._bits = {
            f"word{word}": expr(
                f"shiftleft(1L, int(xxhash64(1, key) >> {6 * word} & 63))"
            )
            for word in range(_WORDS_PER_BLOCK)
        }
        words = (bit_or(bit).alias(word) for word, bit in self._bits.items())
        self._table = keys.groupBy(self._block).agg(*words)

    def possible_hits(self, rows: DataFrame) -> DataFrame:
        """The rows whose ``key`` is in the filter, and a few more."""
        all_set = reduce(
            and_, (bit.bitwiseAND(col(w)) != 0 for w, bit in self._bits.items())
        )
        probed = rows.select("*", self._block).join(broadcast(self._table), "block")
        return probed.filter(all_set).select(*rows.columns)


def _canonicalize_rules(rules: DataFrame) -> DataFrame:
    """The list in canonical form, one row per ``key`` (host and path) and scope."""
    url = expr("if(url RLIKE '^[^/?#]*://', url, '://' || url)")
    exact = col("exact").eqNullSafe(True) if "exact" in rules.columns else lit(False)
    complaint = concat(lit("A rule must allow or block, not "), "verdict")
    verdict = when(col("verdict").isin(ALLOW, BLOCK), col("verdict"))
    return (
        rules.select("url", "verdict", exact.alias("exact"))
        .dropna()
        .withColumns(canonical_parts(url))
        .filter("host != ''")
        .groupBy(
            concat("host", "path").alias("key"), col("host").alias("domain"), "exact"
        )
        .agg(
            bool_or(verdict.otherwise(raise_error(complaint)) == BLOCK).alias("blocks")
        )
    )


def _generate_candidate_keys(
    urls: DataFrame, entries: DataFrame, max_blocks: int
) -> DataFrame:
    """Each parent domain with each start of the path, as far as the filter lets them through.

    Domains are probed first, so the paths of unlisted hosts are never cut up. Only as many labels
    and characters are tried as some entry has.
    """
    keys, label_counts, path_lengths = entries.selectExpr(
        "count(*) + count_if(key != domain)",
        r"collect_set(size(split(domain, '\\.')))",
        "collect_set(length(key) - length(domain))",
    ).first()
    blocks = min(
        max_blocks, max(1, ceil(keys * _BITS_PER_KEY / (64 * _WORDS_PER_BLOCK)))
    )
    listed = BlockedBloomFilter(
        entries.selectExpr("explode(array(key, domain)) AS key"), blocks
    )

    def each(numbers: list[int], most: Column) -> Column:
        known = lit(sorted(numbers)).cast("array<int>")
        return explode(F.filter(known, lambda number: number <= most)).alias("taken")

    domains = (
        urls.withColumn("labels", split("host", r"\."))
        .select("host", "path", each(label_counts, size("labels")))
        .selectExpr("host", "path", "substring_index(host, '.', -taken) AS key")
    )
    starts = (
        listed.possible_hits(domains)
        .select("*", each(path_lengths, length("path")))
        .selectExpr("host", "path", "key || left(path, taken) AS key")
    )
    return listed.possible_hits(starts)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    unlisted: str = ALLOW,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule`` and ``verdict`` for the ``url`` of each row.

    ``rules`` has a ``url``, with or without scheme, and a ``verdict``. A rule fits its host and all
    subdomains wherever the path starts with its own; if its optional column ``exact`` is true, it
    fits only that very host and path. The longest rule wins, then the longer host, then the exact
    one, then the one that blocks. Rules without host or verdict are ignored.

    A URL that no rule fits, as a null or malformed one, has a null rule and the verdict
    ``unlisted``. Repeated rows stay repeated. Pages are shuffled only if the listed URLs among
    them are too many to broadcast.
    """
    entries = spill_to_parquet(_canonicalize_rules(rules))
    parts = canonical_parts(col("url"))
    candidates = _generate_candidate_keys(
        pages.select("url").withColumns(parts), entries, max_blocks
    )
    if fits_broadcast(entries):
        hits = candidates.join(broadcast(entries), "key")
    else:
        hashed = entries.hint("shuffle_hash")
        hits = salted_join(candidates, hashed, ["key"], ["host", "path"], "inner")
    best = (
        hits.filter("NOT exact OR key = host || path")
        .groupBy("host", "path")
        .agg(
            expr("max(struct(length(key), length(domain), exact, blocks, key)) AS best")
        )
        .selectExpr(
            "host",
            "path",
            "best.key AS rule",
            f"if(best.blocks, '{BLOCK}', '{ALLOW}') AS verdict",
        )
    )
    judged = join_lookup(
        pages.withColumns(parts), {n: col(n) for n in parts}, spill_to_parquet(best)
    )
    return judged.withColumn("verdict", coalesce("verdict", lit(unlisted)))
