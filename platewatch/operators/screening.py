"""Validate feed records and deduplicate them to the latest version of each inspection.

A feed has the 16 string fields and a unique ``record_no`` of any orderable type that increases in arrival order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    lit,
    pmod,
    shiftright,
    struct,
    unix_date,
    when,
    xxhash64,
)

from platewatch.files import Scratch
from platewatch.functions.parsing import calendar_date, whole_number
from platewatch.operators.relational import top_n_per_key, top_n
from platewatch.schemas import FEED_FIELDS
from platewatch.session import fits_broadcast, estimate_input_bytes

_IDENTITY_COLUMNS = ("record_no", "inspection_id", "inspection_date")
# Fraction of the feed sampled to find a cutoff for the latest records, and the approximate stored size of a record.
_SAMPLE_FRACTION = 0.01
_RECORD_BYTES = 150
# Number of 64-bit words in the duplicate ID bitmap. This caps the broadcast size regardless of feed size.
_DUPLICATE_BITMAP_WORDS = 2**20


def parse_id_and_date(feed: DataFrame) -> DataFrame:
    """Replace the raw inspection ID and date with their parsed values, or null if invalid."""
    return feed.withColumns(
        {
            "inspection_id": whole_number("inspection_id"),
            "inspection_date": calendar_date("inspection_date"),
        }
    )


def filter_valid_records(feed: DataFrame) -> DataFrame:
    """Parse the ID and date and return all records where both are valid, without deduplicating."""
    return parse_id_and_date(feed).dropna(subset=["inspection_id", "inspection_date"])


def best_versions(records: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the latest valid parsed record per inspection and ``within`` group, by date and then arrival order."""
    latest = top_n_per_key(
        records,
        ["inspection_id", *within],
        [desc_nulls_last("inspection_date"), desc("record_no")],
    )
    # A single predicate on both columns is not pushed down below the window, where it would parse them a second time.
    return latest.where(
        _rejection_reason(col("inspection_id"), col("inspection_date")).isNull()
    )


def accepted(feed: DataFrame) -> DataFrame:
    """Return the latest valid record for each inspection, with its ID and date parsed."""
    return best_versions(parse_id_and_date(feed))


def deduplicate_with_bitmap(feed: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the same records as ``accepted`` without shuffling unique IDs, for callers that need the long text columns.

    Duplicates are detected from the ID column alone and recorded in a bitmap. A hash collision is harmless: it only
    sends a unique ID through the deduplication window too.
    """
    if fits_broadcast(feed):
        return accepted(feed)
    records = parse_id_and_date(feed)
    id_hash = xxhash64("inspection_id")
    word_index = pmod(shiftright(id_hash, 6), lit(_DUPLICATE_BITMAP_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), id_hash.bitwiseAND(63).cast("int")
    )
    duplicate_ids = records.groupBy("inspection_id").count().where(col("count") > 1)
    bitmap = scratch.keep(
        duplicate_ids.groupBy(word_index.alias("_word")).agg(
            bit_or(bit_mask).alias("_bits")
        )
    )

    with_bitmap = records.join(broadcast(bitmap), word_index == col("_word"), "left")
    may_be_duplicate = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
    unique_records, possible_duplicates = (
        with_bitmap.where(condition).drop("_word", "_bits")
        for condition in (~may_be_duplicate, may_be_duplicate)
    )
    return unique_records.dropna(
        subset=["inspection_id", "inspection_date"]
    ).unionByName(best_versions(possible_duplicates))


def get_accepted_for_inspections(
    feed: DataFrame, inspections: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the accepted records for the given ``inspections``, joined with that DataFrame's columns.

    Records are selected using only IDs and dates. Materializing the selection gives it a known size, so it is
    broadcast when small and the feed's long text columns are not shuffled.
    """
    selected = accepted(feed.select(*_IDENTITY_COLUMNS)).join(
        inspections, "inspection_id"
    )
    return feed.drop("inspection_id", "inspection_date").join(
        scratch.keep(selected), "record_no"
    )


def rejected(feed: DataFrame) -> DataFrame:
    """Return records with an invalid ID or date, including their raw fields and the rejection ``reason``."""
    reason = _rejection_reason(
        whole_number("inspection_id"), calendar_date("inspection_date")
    )
    return feed.where(reason.isNotNull()).select(
        "record_no", reason.alias("reason"), *FEED_FIELDS
    )


def classify_records(feed: DataFrame) -> DataFrame:
    """Return each record's parsed ID and date with a ``verdict`` of accepted, superseded, bad_id or bad_date."""
    records = feed.select(*_IDENTITY_COLUMNS)
    # Join back on the unique record number to avoid skew from IDs with many versions.
    accepted_records = accepted(records).select(
        "record_no", lit("accepted").alias("verdict")
    )
    status = coalesce(
        _rejection_reason(col("inspection_id"), col("inspection_date")),
        "verdict",
        lit("superseded"),
    )
    return (
        parse_id_and_date(records)
        .join(accepted_records, "record_no", "left")
        .withColumn("verdict", status)
    )


def get_latest_records(
    feed: DataFrame, count: int, page_size: int, offset: int = 0
) -> DataFrame:
    """Return the latest ``count`` inspections after ``offset``, ranked and paginated as in a limited download."""
    candidates = best_versions(_prefilter_latest_candidates(feed, offset + count))
    ranked = top_n(
        candidates, [desc("inspection_date"), desc("inspection_id")], offset + count
    )
    page_no = ceil(col("rank_no") / page_size).cast("int")
    return ranked.where(col("rank_no") > offset).withColumn("page_no", page_no)


def _prefilter_latest_candidates(feed: DataFrame, count: int) -> DataFrame:
    """Parse the feed and prune records that cannot be among its latest ``count`` inspections.

    If a sample already has ``count`` inspections ranked ahead of a record, so does the full feed. Filtering on a
    cutoff from the sample avoids most of the shuffle for a large feed without changing the result.
    """
    records = parse_id_and_date(feed)
    if estimate_input_bytes(feed) * _SAMPLE_FRACTION < count * _RECORD_BYTES:
        return records
    sort_key = struct(unix_date("inspection_date").alias("day"), "inspection_id")
    latest_sampled = (
        accepted(feed.select(*_IDENTITY_COLUMNS).sample(_SAMPLE_FRACTION, seed=0))
        .orderBy(sort_key.desc())
        .limit(count)
    )
    sampled_count, cutoff = latest_sampled.agg(F.count("*"), F.min(sort_key)).first()
    if cutoff is None or sampled_count < count:
        return records
    return records.where(
        sort_key
        >= struct(*(lit(value).alias(name) for name, value in cutoff.asDict().items()))
    )


def _rejection_reason(inspection_id: Column, inspection_date: Column) -> Column:
    return when(inspection_id.isNull(), "bad_id").when(
        inspection_date.isNull(), "bad_date"
    )
