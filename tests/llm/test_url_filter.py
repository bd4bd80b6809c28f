"""All hostnames in this module are synthetic test data."""

import random
import re

import pyarrow as pa
from pyspark.sql.functions import col

from platewatch.llm.bloom_cascade import BloomCascade
from platewatch.llm.url_filter import classify_urls
from tests.llm.corpus import sorted_rows, table, with_conflicting_columns

EDGE_CASE_URLS = [
    None,
    "",
    "a.org/x",
    "://",
    "x://A.ORG?q=/x",
    "x://É.org/x#y\n/z",
    "x://borg/x",
    f"x://{'a.' * 9000}org/",
]


def run_url_filter(spark, urls, rules, **kwargs):
    pages_df = with_conflicting_columns(
        table(spark, urls, page_id=pa.int64(), url=pa.string())
    )
    return classify_urls(
        pages_df,
        table(spark, rules, verdict=pa.string(), host=pa.string(), path=pa.string()),
        **kwargs,
    )


def reference_url_verdict(url, rules):
    host, path = (
        url_match.groups()
        if (url_match := re.search("://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
        for verdict, suffix, prefix in rules
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def test_bloom_cascade_is_exact_over_universe_despite_high_false_positive_rate(spark):
    universe_df = spark.range(5_000).select("id", col("id").cast("string").alias("key"))
    cascade = BloomCascade.build(
        universe_df.where("id % 10 = 0"), universe_df, shrink=4
    )
    assert len(cascade.levels) >= 3
    members_df = universe_df.where(cascade.contains(col("key")))
    assert sorted(row.id for row in members_df.collect()) == list(range(0, 5_000, 10))


def test_verdicts_match_brute_force_across_multiple_passes(spark):
    rng = random.Random(9)

    def random_host_and_path():
        host = ".".join(
            [
                *rng.choices(["a", "b", "ab"], k=rng.randrange(3)),
                rng.choice(["org", "com"]),
            ]
        )
        return host, "/".join(["", *rng.choices(["x", "xy", ""], k=rng.randrange(3))])

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path()) for _ in range(60)
    ]
    invalid_rules = [
        ("block", None, "/"),
        ("maybe", "org", "/x/x/"),
        (None, "org", "/"),
        ("block", "org", "x"),
    ]
    urls = [
        *enumerate(f"https://{''.join(random_host_and_path())}" for _ in range(400)),
        *((None, url) for url in EDGE_CASE_URLS * 2),
    ]
    result_df = run_url_filter(
        spark, urls, rules + invalid_rules, rules_per_pass=40, shrink=8
    )
    assert sorted_rows(result_df, "*") == sorted_rows(
        (page_id, *reference_url_verdict(url, rules)) for page_id, url in urls
    )
    assert not re.search(
        "Join|Exchange|Python|Arrow",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_handles_empty_rules_and_empty_pages(spark):
    assert sorted_rows(
        run_url_filter(spark, [(1, "x://a/b")], [], default="block"), "*"
    ) == [(1, "a", "/b", None, "block")]
    assert run_url_filter(spark, [], [("block", "org", None)]).isEmpty()
