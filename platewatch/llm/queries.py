"""Corpus queries that run the operators on a directory of tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    col,
    concat_ws,
    format_string,
    inline,
    lit,
    row_number,
    sha2,
    size,
    struct,
    transform,
)

from platewatch.llm import (
    decontamination,
    line_dedup,
    perplexity,
    quality_rules,
    simhash,
    token_counts,
    url_filter,
)
from platewatch.llm.markup.extraction import extract_text
from platewatch.llm.mixing import SourceMixer
from platewatch.llm.pii import detection, patterns
from platewatch.operators.relational import repartition_if_small
from platewatch.sources.warehouse import Warehouse

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
# Each rule is (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` as stored."""
    return Warehouse(spark, data_dir).read_as_stored(name)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if needed to use all cores."""
    return repartition_if_small(read_table(spark, data_dir, "documents"), "doc_id")


def read_trusted_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents that qualify as trusted according to the labels table."""
    return perplexity.select_trusted_texts(
        read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )


def assign_source_weights(docs: DataFrame) -> DataFrame:
    """Assign ``SOURCE_WEIGHTS`` by source name, nulls last. Only distinct names are sorted in a single partition."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit(list(SOURCE_WEIGHTS))[source_index % len(SOURCE_WEIGHTS)]
    return docs.select("source").distinct().withColumn("weight", weight)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the pattern matches, plus all spans as a string."""
    docs = read_documents(spark, data_dir)
    pii_df = detection.detect_pii(docs, detection.train_on_corpus(docs))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii_df.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in patterns.KINDS
        ),
        sha2(format_spans(filter_spans(*patterns.KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of words in benchmark passages and a digest of the matched item IDs."""
    docs = read_documents(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's perplexity with a model of the trusted texts and apply its language's threshold."""
    return perplexity.classify_quality(
        read_documents(spark, data_dir), read_trusted_texts(spark, data_dir)
    ).drop("document")


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's surface statistics and check for outliers within its language and source."""
    return quality_rules.evaluate_quality_rules(read_documents(spark, data_dir))


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    path = token_counts.get_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    counts_df = token_counts.count_tokens(read_documents(spark, data_dir), path)
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks", "n_widenings"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict for each page's URL and the matching rule from ``URL_RULES``."""
    rule_structs = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(inline(rule_structs))
        .toDF("verdict", "host", "path")
    )
    return url_filter.classify_urls(read_table(spark, data_dir, "pages"), rules)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's title and visible text."""
    return extract_text(
        repartition_if_small(read_table(spark, data_dir, "pages"), "page_id")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return line_dedup.deduplicate_lines(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document for a corpus-sized mix, capped at three epochs."""
    docs = read_documents(spark, data_dir)
    return SourceMixer(docs, assign_source_weights(docs)).report()


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the lowest ID in its near-duplicate cluster."""
    clusters_df = simhash.near_duplicates(read_documents(spark, data_dir))
    return clusters_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))
