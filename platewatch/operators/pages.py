"""Extract raw records from the logged responses of the paginated JSON feed."""

import secrets
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    regexp_replace,
    struct,
    when,
)

from platewatch.files import Scratch
from platewatch.functions.ratios import total
from platewatch.operators.relational import top_n_per_key
from platewatch.operators.salting import salted_join
from platewatch.schemas import FEED_FIELDS

HTTP_OK = 200
RECORD_POSITION_COLUMNS = ("run_id", "row_offset", "item_no")
SUCCESS_STATUSES = ("complete", "limit_reached")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# Randomized so that a response body cannot spoof the envelope.
_SENTINEL = f"seal_{secrets.token_hex(8)}"
_RESPONSE_COLUMNS = ("log_row", "page_id", "run_id", "row_offset", "row_limit")


@dataclass(frozen=True)
class ExtractionResult:
    """The extracted ``records``, and a ``runs`` summary with each run's counts and final status."""

    records: DataFrame
    runs: DataFrame


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each ``body`` into an ``envelope`` column for ``page_records``, keeping only feed fields, as strings.

    Spark's JSON parser accepts a single object as an array and ignores trailing text. Wrapping the body in an
    envelope, with a sentinel directly after it, turns both cases into errors.
    """
    pages_schema = (
        "array<array<struct<"
        + ", ".join(f"{field} string" for field in FEED_FIELDS)
        + ">>>"
    )
    body = _quote_json_numbers(when(col("http_status") == HTTP_OK, col("body")))
    envelope = concat(
        lit(f'{{"{_SENTINEL}":['), body, lit(f',[{{"inspection_id":"{_SENTINEL}"}}]]}}')
    )
    return responses.withColumn(
        "envelope",
        from_json(
            envelope, f"{_SENTINEL} {pages_schema}, damage string", _STRICT_JSON_OPTIONS
        ),
    )


def page_records() -> Column:
    """Return a parsed response's records, or null unless it has status 200 and a well-formed array of objects."""
    content = col("envelope")[_SENTINEL]
    records = get(content, 0)
    sentinel = get(get(content, 1), 0)["inspection_id"]
    return when(
        (sentinel == _SENTINEL)
        & col("envelope.damage").isNull()
        & forall(records, isnotnull),
        records,
    )


def explode_records(parsed_responses: DataFrame, *keys: str) -> DataFrame:
    """Explode each valid response into one row per record, with a 1-based ``item_no``."""
    items = parsed_responses.select(
        *keys, posexplode(page_records()).alias("position", "record")
    )
    return items.select(*keys, (col("position") + 1).alias("item_no"), "record.*")


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate logged responses by ``page_id``, keeping the earliest fetch."""
    return top_n_per_key(responses, ["page_id"], ["fetched_at"])


def extract_records(
    responses: DataFrame, limits: DataFrame | None = None
) -> ExtractionResult:
    """Extract each run's records from offset 0 up to the first gap or the first short or empty page.

    If an offset has several responses, the first valid one is used. The run summary matches ``build_run_report``.
    Bodies are parsed once and materialized, so the stop conditions only need an index of page sizes.
    """
    scratch = Scratch(responses.sparkSession, "pages")
    items = scratch.keep(_explode_items(responses))
    page_index = scratch.keep(
        _with_reached_flag(_build_page_index(items.where(col("item_no") == 1)))
    )
    records = items.join(
        page_index.where(col("reached") & (col("size") > 0)), "log_row", "left_semi"
    )
    return ExtractionResult(
        records.select(*RECORD_POSITION_COLUMNS, *FEED_FIELDS),
        _summarize_runs(page_index, limits),
    )


def index_pages(responses: DataFrame) -> DataFrame:
    """Return the page ``size`` and ``is_last`` flag per run and offset, or nulls if no response was valid."""
    return Scratch(responses.sparkSession, "page-index").keep(
        _build_page_index(_sized(responses))
    )


def build_run_report(
    page_index: DataFrame, limits: DataFrame | None = None
) -> DataFrame:
    """Summarize the output of ``index_pages`` into page and record counts and an ``ending`` status per run.

    The status is 'complete' after a short or empty page, 'limit_reached' at the run's ``record_limit`` in ``limits``,
    'error' if every request for its next page failed, and otherwise 'missing_page'.
    """
    return _summarize_runs(_with_reached_flag(page_index), limits)


def to_feed(records: DataFrame) -> DataFrame:
    """Add ``record_no``, using each record's position in the response log as its arrival order."""
    return records.withColumn("record_no", struct(*RECORD_POSITION_COLUMNS))


def _quote_json_numbers(body: Column) -> Column:
    """Quote numeric field values so that the parser preserves their text instead of converting them to doubles.

    Numbers in nested arrays or objects are not quoted, so ``[41.80,1e3]`` is parsed as ``[41.8,1000.0]``.
    """

    def build_nested_pattern(depth: int) -> str:
        inner_pattern = f"|{build_nested_pattern(depth - 1)}" if depth else ""
        return rf'[\[{{](?:[^"\[\]{{}}]++|{_JSON_STRING}{inner_pattern})*+[\]}}]'

    skip_pattern = (
        rf'(?:[^":]++|{_JSON_STRING}|:\s*+(?:{build_nested_pattern(8)}|(?![-0-9])))*+'
    )
    return regexp_replace(body, rf"\G({skip_pattern}:\s*+)({_JSON_NUMBER})", '$1"$2"')


def _summarize_runs(page_index: DataFrame, limits: DataFrame | None) -> DataFrame:
    size, is_reached = col("size"), col("reached")
    is_extracted = is_reached & size.isNotNull()
    status = when(bool_or(is_extracted & col("is_last")), "complete").when(
        bool_or(is_reached & size.isNull()), "error"
    )
    runs = page_index.groupBy("run_id").agg(
        count_if(is_extracted).alias("pages_taken"),
        total(when(is_extracted, size)).alias("records_taken"),
        status.otherwise("missing_page").alias("ending"),
    )
    if limits is None:
        return runs
    status = when(
        col("records_taken") >= col("record_limit"), "limit_reached"
    ).otherwise(col("ending"))
    return (
        runs.join(limits, "run_id", "left")
        .withColumn("ending", status)
        .select(runs.columns)
    )


def _sized(responses: DataFrame) -> DataFrame:
    """Return each response's ``records`` and their count. ``log_row`` distinguishes duplicate responses."""
    parsed = parse_responses(responses).withColumns(
        {"log_row": monotonically_increasing_id(), "records": page_records()}
    )
    return parsed.select(
        *_RESPONSE_COLUMNS, array_size("records").alias("size"), "records"
    )


def _explode_items(responses: DataFrame) -> DataFrame:
    """Explode responses into one row per record, keeping a placeholder row for each response with no records."""
    items = _sized(responses).select(
        *_RESPONSE_COLUMNS,
        "size",
        posexplode_outer("records").alias("position", "record"),
    )
    return items.select(
        *_RESPONSE_COLUMNS,
        "size",
        (coalesce("position", lit(0)) + 1).alias("item_no"),
        "record.*",
    )


def _build_page_index(sized_responses: DataFrame) -> DataFrame:
    """Return the log row and size of the first valid response per run and offset, or nulls if there is none."""
    size = col("size")
    page = struct(
        "page_id",
        "log_row",
        size,
        ((size == 0) | (size < col("row_limit"))).alias("is_last"),
    )
    by_offset = sized_responses.groupBy("run_id", "row_offset")
    return by_offset.agg(F.min(when(size.isNotNull(), page)).alias("page")).select(
        "run_id", "row_offset", "page.*"
    )


def _with_reached_flag(page_index: DataFrame) -> DataFrame:
    """Add a ``reached`` flag indicating whether the run's pagination reaches each offset.

    A page is contiguous if it starts at offset 0 or where a full page ends. Up to the first non-contiguous or final
    page, these pages can only form a single chain from 0, so no traversal or sort is needed.
    """
    offset = col("row_offset")
    size = col("size")
    is_last = col("is_last")
    next_offsets = page_index.where(~is_last).select(
        "run_id", (offset + size).alias("row_offset"), lit(True).alias("follows")
    )
    linked_pages = page_index.join(
        next_offsets.distinct(), ["run_id", "row_offset"], "left"
    )
    is_contiguous = (offset == 0) | col("follows").isNotNull()

    first_excluded = when(size.isNotNull() & ~is_contiguous, offset).when(
        is_last, offset + 1
    )
    stop_offsets = linked_pages.groupBy("run_id").agg(
        F.min(first_excluded).alias("stop")
    )
    is_reached = is_contiguous & (col("stop").isNull() | (offset < col("stop")))
    return salted_join(
        linked_pages, stop_offsets, ["run_id"], "left", "row_offset", like=page_index
    ).withColumn("reached", is_reached)
