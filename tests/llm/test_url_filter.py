"""Compare URL verdicts with brute-force rule matching. All hosts are fictitious."""

import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ordermill.llm import jobs
from ordermill.llm.url_filter import MAX_BLOCKS, BlockedBloomFilter, apply_url_rules
from tests.compare import assert_matches_sql, values
from tests.llm.corpus import with_clashing_columns

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http:///es/",
    "http://org",
    "http://org/",
    "http://notorg/",
    "http://EXAMPLE.Org/es/x",
    "http://example.org/ES/x",
    "http://ÉXAMPLE.org/es/",
    "http://badexample.org/es/",
    "http://a..example.org/en/12",
    "http://a..example.org/en/12",
    "http://example.org:80/es/",
    "http://example.org?/es/",
    "http://x.com/de#/",
    "http://x.net/?to=http://x.com/de/",
    "a\nb://x.com/de/\nc",
    f"http://{'a.' * 20_000}com/fr/{'b' * 100_000}",
]


def create_pages_table(urls) -> pa.Table:
    ids = pa.array(range(len(urls)), pa.int64())
    return pa.table({"page_id": ids, "url": pa.array(urls, pa.string())})


def create_rules_df(spark, rules):
    schema = pa.schema({"url": "string", "verdict": "string", "exact": "bool"})
    rows = [dict(zip(schema.names, rule)) for rule in rules]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def test_job_matches_reference_sql_without_python_workers(spark, medium_dir):
    verdicts = jobs.url_verdicts(spark, medium_dir)
    assert_matches_sql(verdicts, "url_verdicts", medium_dir)
    plan = verdicts._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|NestedLoop|html", plan)


@pytest.mark.parametrize("urls", [EDGE_CASE_URLS, []])
def test_edge_case_urls_and_empty_input_match_reference_sql(spark, tmp_path, urls):
    pq.write_table(create_pages_table(urls), tmp_path / "pages.parquet")
    assert_matches_sql(
        jobs.url_verdicts(spark, str(tmp_path)), "url_verdicts", str(tmp_path)
    )


@pytest.mark.parametrize("max_blocks", [1, MAX_BLOCKS])
def test_large_rule_set_is_exact_even_with_saturated_bloom_filter(
    spark, without_broadcasts, max_blocks
):
    rng = random.Random(1)

    def generate_host_path(max_labels: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "c", "ab", "d"], k=rng.randint(2, max_labels))
        )
        return host, "".join(["/", *rng.choices("xy/", k=3)][: rng.randrange(5)])

    rules = [
        (*generate_host_path(4), rng.choice(["allow", "block"]), rng.random() < 0.3)
        for _ in range(300)
    ]
    host_paths = [generate_host_path(5) for _ in range(1000)] + [("a.a", "/x")] * 500

    def compute_expected_row(host: str, path: str) -> tuple:
        matching_rules = [
            (len(domain + prefix), len(domain), exact, verdict, domain + prefix)
            for domain, prefix, verdict, exact in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
            if not exact or (domain, prefix) == (host, path)
        ]
        return host, path, *max(matching_rules, default=("unlisted", None))[-2:]

    pages = spark.createDataFrame(
        create_pages_table([f"https://{h}{p}?q" for h, p in host_paths])
    )
    rules_df = create_rules_df(
        spark, [(host + path, *rest) for host, path, *rest in rules]
    )
    verdicts = apply_url_rules(pages, rules_df, "unlisted", max_blocks)
    expected = Counter(compute_expected_row(*host_path) for host_path in host_paths)
    assert Counter(values(verdicts, "host", "path", "verdict", "rule")) == expected


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(40_000).selectExpr("id", "string(id) AS key")
    candidates = BlockedBloomFilter(keys.where("id < 3200"), blocks=100).possible_hits(
        keys
    )
    ids = values(candidates, "id")
    assert ids[:3200] == list(range(3200)) and len(ids) < 3200 + 150


def test_normalises_rules_and_preserves_extra_columns(spark):
    pages = with_clashing_columns(
        spark.createDataFrame(create_pages_table(["ftp://w.shop.test/a/b"]))
    )
    rules = [
        ("HTTP://Shop.TEST/a?x", "block"),
        (None, "allow"),
        ("", "allow"),
        ("test", None),
    ]
    (row,) = apply_url_rules(
        pages, with_clashing_columns(create_rules_df(spark, rules))
    ).collect()
    assert (row.rule, row.verdict, row.key, row["a.b"]) == (
        "shop.test/a",
        "block",
        *["extra"] * 2,
    )
    assert values(
        apply_url_rules(pages, create_rules_df(spark, [])), "rule", "verdict"
    ) == [(None, "allow")]
    with pytest.raises(Exception, match="allow or block, not ban"):
        apply_url_rules(pages, create_rules_df(spark, [("test", "ban")]))
