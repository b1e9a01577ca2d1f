"""Compare exact jobs that are hard to express in SQL with brute-force Python implementations."""

import random
from collections import Counter
from datetime import date

import numpy as np
import pytest

from ordermill.functions.lifecycle import SEGMENTS
from ordermill.plans.customers.jobs import segment_projection
from ordermill.plans.quality.jobs import city_spelling_matches
from ordermill.schema import CITY
from tests.builders import line, read_rows, write_data_folder
from tests.compare import REFERENCE_SQL, run_sql


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def find_nearest_city_matches(data_dir: str, max_edits: int) -> set[tuple]:
    country_by_city = {
        row["city"]: row["country"] for row in read_rows(data_dir, "city_countries")
    }
    name_counts = Counter(row[CITY] for row in read_rows(data_dir, "order_lines"))
    matches = set()
    for name in name_counts.keys() - country_by_city.keys() - {None, ""}:
        distances = {
            city: edit_distance(name.lower(), city.lower())
            for city in country_by_city
            if abs(len(city) - len(name)) <= max_edits
        }
        min_distance = min(distances.values(), default=max_edits + 1)
        if min_distance <= max_edits:
            nearest = sorted(
                city for city, distance in distances.items() if distance == min_distance
            )
            matches.add(
                (
                    name,
                    nearest[0],
                    country_by_city[nearest[0]],
                    min_distance,
                    len(nearest),
                    name_counts[name],
                )
            )
    return matches


@pytest.fixture(scope="module")
def scrambled_dir(tmp_path_factory):
    """Write random city names, using a small alphabet to produce every kind of near match."""
    rng = random.Random(11)

    def generate_names(count: int) -> list[str]:
        return [
            "".join(rng.choices("abéÉ\U0001f600", k=rng.randrange(11)))
            for _ in range(count)
        ]

    return write_data_folder(
        tmp_path_factory.mktemp("scrambled"),
        order_lines=[line(city=name) for name in generate_names(1500)],
        city_countries=[
            {"city": name, "country": name[:2]} for name in set(generate_names(60))
        ],
    )


@pytest.mark.parametrize(
    ("data", "max_edits"),
    [
        ("medium", 2),
        ("awkward", 2),
        ("empty", 2),
        *(("scrambled", edits) for edits in (1, 2, 3)),
    ],
)
def test_city_spelling_matches_equal_brute_force(spark, request, data, max_edits):
    data_dir = request.getfixturevalue(f"{data}_dir")
    actual = city_spelling_matches(spark, data_dir, max_edits).collect()
    assert sorted(map(tuple, actual)) == sorted(
        find_nearest_city_matches(data_dir, max_edits)
    )


@pytest.mark.parametrize("data", ["medium", "awkward", "empty"])
def test_segment_projection_follows_transition_matrix(spark, request, data):
    data_dir = request.getfixturevalue(f"{data}_dir")
    origins = [*SEGMENTS, "none"]
    transitions, sizes = np.zeros((5, 4)), np.zeros(4)
    for row in run_sql(REFERENCE_SQL["segment_transitions"], data_dir).to_pylist():
        snapshot, origin, target, customers = row.values()
        if snapshot >= date(2024, 4, 1):
            transitions[origins.index(origin), SEGMENTS.index(target)] += customers
        if snapshot == date(2025, 3, 1):
            sizes[SEGMENTS.index(target)] += customers
    counts = transitions[:4] + np.diag(transitions[:4].sum(axis=1) == 0)
    expected = {}
    for month in range(13):
        expected |= {(month, name): size for name, size in zip(SEGMENTS, sizes)}
        sizes = transitions[4] / 12 + sizes @ (
            counts / counts.sum(axis=1, keepdims=True)
        )

    projected = segment_projection(spark, data_dir).collect()
    assert len(projected) == 52
    assert {(month, name): size for month, name, size in projected} == pytest.approx(
        expected
    )
