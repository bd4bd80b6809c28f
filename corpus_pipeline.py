"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source weighting.

Each stage takes the Spark session, the previous stage's output, and the data directory that holds the labels, the
benchmark and the original texts. Texts are never truncated. All document columns are preserved, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from platewatch.llm import queries
from platewatch.llm.decontamination import remove_contaminated
from platewatch.llm.line_dedup import remove_repeated_lines
from platewatch.llm.mixing import SourceMixer
from platewatch.llm.perplexity import remove_low_quality
from platewatch.llm.simhash import deduplicate_by_original_text, remove_near_duplicates
from platewatch.llm.workspace import Workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null and empty texts, and those with high perplexity for their language. Duplicates are treated alike."""
    return remove_low_quality(docs, queries.read_trusted_texts(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and recompute ``n_chars``. Also drops duplicate rows and documents left empty."""
    return remove_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id among near-duplicates, by original or current text. Blank texts count as duplicates."""
    simhash_params = {"shingle_words": 3, "max_distance": 2}
    deduplicated_df = deduplicate_by_original_text(
        docs, queries.read_documents(spark, sf_dir), **simhash_params
    )
    return remove_near_duplicates(deduplicated_df, **simhash_params)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark. Null and empty texts are kept."""
    return remove_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times, indexed by ``epoch``, to match the source weights (null is a source too)."""
    return SourceMixer(docs, queries.assign_source_weights(docs)).documents()


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    workspace = Workspace(spark, "corpus")
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = workspace.keep(stage(spark, docs, sf_dir))
    return docs
