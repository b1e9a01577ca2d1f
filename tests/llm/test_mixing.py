"""Compare source mixing with a pure-Python reference for quota redistribution."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from ordermill.llm import jobs, mixing
from tests.builders import read_rows
from tests.compare import values
from tests.llm.corpus import documents, make_edge_case_rows, split_words


def redistribute_quotas(sizes: dict, weight_pattern=(5, 2, 1)) -> dict:
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle(weight_pattern))
    )
    capped = {}
    while True:
        remaining, uncapped = (
            sum(sizes.values()) - sum(capped.values()),
            sizes.keys() - capped,
        )
        quotas = {
            s: Fraction(remaining * weights[s], sum(map(weights.get, uncapped)))
            for s in uncapped
        }
        newly_capped = {
            name: 3 * sizes[name] for name in uncapped if quotas[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return {name: float(target) for name, target in (quotas | capped).items()}
        capped |= newly_capped


def build_mix_plan(docs, **options):
    sizes = mixing.document_sizes(docs)
    return mixing.plan_mix(
        sizes, mixing.assign_cyclic_weights(sizes, (5, 2, 1)), **options
    )


def test_job_meets_source_targets(spark, medium_dir):
    docs = {row["doc_id"]: row for row in read_rows(medium_dir, "documents")}
    mixed = jobs.source_mix(spark, medium_dir).collect()
    sizes = Counter()
    sampled_sizes = Counter()
    assert sorted(row.doc_id for row in mixed) == sorted(docs)
    for row in mixed:
        assert row.size == len(split_words(docs[row.doc_id]["text"]))
        assert row.copies - math.floor(row.target / row.source_size) in (0, 1)
        assert row.taken <= 3 * row.size
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    assert {row.source: row.source_size for row in mixed} == sizes
    assert {row.source: row.target for row in mixed} == pytest.approx(
        redistribute_quotas(sizes)
    )
    assert sampled_sizes == pytest.approx(redistribute_quotas(sizes), rel=0.1)


def test_redistributes_excess_until_no_source_exceeds_cap(spark, without_broadcasts):
    sizes = {
        "B": 1,
        "a": 40,
        "b": 0,
        "é": 130,
        "\N{GRINNING FACE}": 900,
        "": 60,
        None: 20,
    }
    rows = [{"source": name, "text": "w " * size} for name, size in sizes.items()]
    targets = dict(values(build_mix_plan(documents(spark, rows)), "source", "target"))
    assert targets == pytest.approx(redistribute_quotas(sizes))
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))


def test_extra_copy_probability_equals_fractional_rate(spark):
    docs = documents(spark, ["word"] * 4000)
    mixed_df = mixing.resample_documents(
        docs, build_mix_plan(docs, budget=2.3, seeds=[0])
    )
    doc_ids = [row.doc_id for row in mixed_df.collect()]
    copy_histogram = Counter(Counter(doc_ids).values())
    assert copy_histogram.keys() == {2, 3} and copy_histogram[
        3
    ] / 4000 == pytest.approx(0.3, abs=0.025)
    assert sum(first == second for first, second in zip(doc_ids, doc_ids[1:])) < 20


def test_resampling_is_deterministic_regardless_of_row_order(spark):
    rows = [
        {"doc_id": n, "source": f"s{n % 4}", "text": "w " * (n % 9)} for n in range(200)
    ]
    mixes = []
    for _ in range(2):
        random.Random(len(mixes)).shuffle(rows)
        docs = documents(spark, rows)
        mixes.append(
            values(mixing.resample_documents(docs, build_mix_plan(docs)), "doc_id")
        )
    assert mixes[0] == mixes[1]


def test_uses_only_positive_weights_and_enforces_cap_when_budget_is_unmet(spark):
    docs = documents(spark, ({"source": name, "text": "w w"} for name in "abcde"))
    values_sql = "('a', 1D), ('a', -1), ('b', NULL), ('c', 0), ('d', double('nan')), ('unknown', 9)"
    weights = spark.sql(f"VALUES {values_sql} AS weights (source, weight)")
    plan = mixing.plan_mix(mixing.document_sizes(docs), weights)
    assert values(plan.filter("rate > 0"), "source", "target", "rate") == [("a", 6, 3)]


def test_edge_case_rows_are_replicated_unchanged(odd_docs):
    plan = build_mix_plan(odd_docs, budget=3)
    mixed_df = mixing.resample_documents(odd_docs, plan)
    assert mixed_df.columns == odd_docs.columns
    assert Counter(mixed_df.collect()) == Counter(odd_docs.collect() * 3)
    assert values(mixing.with_copy_counts(odd_docs, plan), "copies") == [3] * len(
        make_edge_case_rows()
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_corpus_without_words_returns_empty_mix(spark, texts):
    docs = documents(spark, texts)
    assert mixing.resample_documents(docs, build_mix_plan(docs)).collect() == []
