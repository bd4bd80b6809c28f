"""Allows or blocks URLs by host and path rules, without joining the pages to the rules. Only native functions run."""

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    left,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    xxhash64,
)

from platewatch.llm.bloom_cascade import SHRINK_FACTOR, BloomCascade
from platewatch.llm.workspace import Workspace

ALLOW, BLOCK = "allow", "block"
# Bounds the filters that travel with one pass over the pages to 8 MB. Longer lists take several passes.
RULES_PER_PASS = 1_000_000

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    rules_per_pass: int = RULES_PER_PASS,
    shrink: float = SHRINK_FACTOR,
) -> DataFrame:
    """Per row of ``pages``: ``page_id``, the ``host`` and ``path`` of its ``url``, the deciding ``rule``, ``verdict``.

    ``rules`` have a ``host``, a ``path`` that is empty or starts with a slash, and a ``verdict``. A rule fits its
    host and all subdomains if the URL's path starts with its own. The longest rule wins, then the one with the longer
    host, then the one that blocks. Without a rule, ``rule`` is null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path. A rule's null path is empty; rules without a host
    or a known verdict are ignored. Repeated rows are judged alike. The filters are exact for the URLs of ``pages``
    only, so that table must not change until the result has been used.
    """
    scratch = Workspace(pages.sparkSession, "urls")
    listed = scratch.keep(_build_rule_keys(rules))
    count, depths, lengths = listed.agg(
        F.count("*"), collect_set("depth"), collect_set("length")
    ).first()
    url = coalesce(col("url").cast("string"), lit(""))
    judged = pages.select(
        "page_id",
        _ascii_lower(regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
        regexp_extract(url, _URL_PATTERN, 2).alias("path"),
        array().cast("array<string>").alias("fitting"),
    )

    candidates = _candidate_keys(depths, lengths)
    universe = judged.select(explode(candidates).alias("key"))
    passes = math.ceil(count / rules_per_pass)
    for number in range(passes):
        share = listed.where(pmod(xxhash64("key"), lit(passes)) == number)
        cascade = BloomCascade.build(share, universe, shrink)
        judged = scratch.keep(judged) if number else judged
        judged = judged.withColumn(
            "fitting", concat("fitting", F.filter(candidates, cascade.contains))
        )

    decided = judged.withColumn(
        "best", array_max(transform("fitting", _parse_rule_precedence))
    )
    verdict = coalesce("best.verdict", lit(default))
    return decided.select(
        "page_id", "host", "path", "best.rule", verdict.alias("verdict")
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _key(verdict: Column, host: Column, path: Column) -> Column:
    return concat(verdict, lit(" "), host, path)


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    """Each usable rule's ``key``, with the number of labels in its host and the length of its path."""
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    usable = rules.where(
        host.rlike(r"\A[^/]+\z")
        & path.rlike(r"\A(/|\z)")
        & col("verdict").isin(ALLOW, BLOCK)
    )
    key = _key(col("verdict"), host, path)
    depth = size(split(host, r"\."))
    return usable.select(
        key.alias("key"), depth.alias("depth"), F.length(path).alias("length")
    )


def _candidate_keys(depths: list[int], lengths: list[int]) -> Column:
    """The keys of all rules that would fit a URL and have a shape that some listed rule has."""
    depths, lengths = (
        lit(sorted(numbers)).cast("array<int>") for numbers in (depths, lengths)
    )
    hosts = transform(
        depths,
        lambda depth: call_function("substring_index", col("host"), lit("."), -depth),
    )
    paths = array_distinct(transform(lengths, lambda length: left(col("path"), length)))

    def keys_of(host: Column) -> Column:
        both = transform(
            paths,
            lambda path: array(
                _key(lit(ALLOW), host, path), _key(lit(BLOCK), host, path)
            ),
        )
        return flatten(both)

    return flatten(transform(array_distinct(hosts), keys_of))


def _parse_rule_precedence(key: Column) -> Column:
    """A key taken apart, as a struct whose order is the rules' precedence."""
    verdict = substring_index(key, " ", 1)
    rule = substr(key, F.length(verdict) + 2)
    host_length = F.length(substring_index(rule, "/", 1))
    return struct(
        F.length(rule), host_length, verdict.alias("verdict"), rule.alias("rule")
    )
