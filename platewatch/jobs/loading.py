"""Insert-only loads into the star schema.

Parent tables are written first, and each write skips existing rows. Loads are therefore idempotent, and one that
was interrupted between two tables can be completed by rerunning it.
"""

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from platewatch.files import Scratch
from platewatch.functions.grammars import TAGGED, Grammar
from platewatch.functions.parsing import whole_number
from platewatch.functions.text import fingerprint
from platewatch.jobs.stock import WarehouseSnapshot
from platewatch.operators.audits import count_rows
from platewatch.operators.batches import (
    BATCH_COLUMN,
    StarBatch,
    build_direct_batch,
    build_combined_batch,
)
from platewatch.operators.citations import parse_citations
from platewatch.operators.cleaning import (
    DIMENSION_COLUMNS,
    clean_business,
    clean_inspections,
    clean_location,
)
from platewatch.operators.relational import (
    get_max_key,
    filter_new_rows,
    repartition_if_small,
    anti_join,
    with_surrogate_keys,
)
from platewatch.operators.screening import (
    accepted,
    get_accepted_for_inspections,
    rejected,
)
from platewatch.operators.star import Star, resolve_keys, find_uncited_inspections
from platewatch.rules import DEFAULT_RULES, Rules
from platewatch.schemas import (
    FACT_INSPECTIONS,
    FACT_VIOLATIONS,
    KEYED_DIMENSIONS,
    QUARANTINED_RECORDS,
    STAR_TABLES,
    Table,
)
from platewatch.session import fits_broadcast, run_concurrently
from platewatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Writes a table's new rows and returns them as written.
TableWriter = Callable[[Table, DataFrame], DataFrame]


@dataclass(frozen=True)
class LoadReport:
    """The number of inspections that passed validation, plus the inserted rows and their count per table."""

    accepted: int
    inserted: Mapping[str, int]
    new_rows: Mapping[Table, DataFrame]


@dataclass(frozen=True)
class _DimensionRows:
    """The existing and newly inserted dimension rows that a batch's facts can reference."""

    earlier: DataFrame
    added: DataFrame

    def rows(self) -> DataFrame:
        return self.earlier.unionByName(self.added.select(self.earlier.columns))


def load_feed(
    feed: DataFrame,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
    grammar: Grammar = TAGGED,
) -> LoadReport:
    """Validate and clean ``feed`` as one batch, and insert the new rows into the star schema."""
    with Scratch(warehouse.spark, "batch") as scratch:
        clean = partial(clean_inspections, rules=rules, grammar=grammar)
        inspections, snapshot = prepare_load(
            feed, clean, warehouse, STAR_TABLES, scratch
        )
        new_rows = insert_batch(
            build_direct_batch(inspections, rules, grammar), snapshot
        )
        counts = count_rows(
            {
                "accepted": inspections,
                **{table.name: df for table, df in new_rows.items()},
            }
        )
    report = LoadReport(counts.pop("accepted"), counts, new_rows)
    log.info(
        "Accepted %d inspections and inserted %s.", report.accepted, report.inserted
    )
    return report


def prepare_load(
    feed: DataFrame,
    clean: Callable[[DataFrame], DataFrame],
    warehouse: Warehouse,
    tables: Iterable[Table],
    scratch: Scratch,
) -> tuple[DataFrame, WarehouseSnapshot]:
    """Snapshot ``tables``, then concurrently clean the feed and quarantine its invalid records.

    Returns the cleaned inspections and the snapshot. The inspections are materialized in ``scratch`` because several
    tables are derived from them.
    """
    snapshot = WarehouseSnapshot(warehouse, tables, scratch)
    steps = {
        "cleaned": lambda: scratch.keep(
            clean(
                repartition_if_small(
                    blank_loaded_violations(feed, snapshot), "record_no"
                )
            )
        ),
        "rejected": lambda: quarantine_invalid_records(feed, warehouse),
    }
    return run_concurrently(warehouse.spark, steps)["cleaned"], snapshot


def blank_loaded_violations(feed: DataFrame, stock: WarehouseSnapshot) -> DataFrame:
    """Null out the long ``violations`` text of inspections already loaded with citations, to avoid shuffling it.

    If there are too many ids to broadcast, the join itself would shuffle the text, so the feed is returned unchanged.
    """
    parsed_id = whole_number("inspection_id")
    loaded_ids = stock.settled(feed.select(parsed_id.alias("inspection_id")))
    if loaded_ids is None or not fits_broadcast(loaded_ids):
        return feed
    joined = feed.join(
        loaded_ids.toDF("_settled"), parsed_id == col("_settled"), "left"
    )
    return joined.withColumn(
        "violations", when(col("_settled").isNull(), col("violations"))
    ).drop("_settled")


def prepare_download_load(
    feed: DataFrame,
    warehouse: Warehouse,
    scratch: Scratch,
    rules: Rules = DEFAULT_RULES,
) -> tuple[StarBatch, WarehouseSnapshot]:
    """Run ``prepare_load`` for a feed whose downloads are validated and deduplicated separately and applied in order."""
    clean = partial(clean_inspections, rules=rules, within=[BATCH_COLUMN])
    inspections, snapshot = prepare_load(feed, clean, warehouse, STAR_TABLES, scratch)
    return build_combined_batch(inspections, scratch, rules), snapshot


def quarantine_invalid_records(feed: DataFrame, warehouse: Warehouse) -> None:
    """Append records with an invalid id or date to the quarantine table, skipping those already in it."""
    rejects = rejected(feed).withColumn("record_no", col("record_no").cast("string"))
    # Different feeds can reuse a record number, so deduplicate on a fingerprint of all columns.
    rejects = rejects.withColumn(
        "fingerprint", fingerprint(*rejects.columns)
    ).distinct()
    with Scratch(warehouse.spark, "rejects") as scratch:
        if warehouse.has(QUARANTINED_RECORDS):
            rejects = filter_new_rows(
                warehouse.read(QUARANTINED_RECORDS), rejects, "fingerprint", scratch
            )
        warehouse.append(QUARANTINED_RECORDS, rejects)


def insert_batch(
    batch: StarBatch, stock: WarehouseSnapshot, store: TableWriter | None = None
) -> dict[Table, DataFrame]:
    """Insert the dimensions, inspections and violations missing from ``stock``, in that order; return the new rows.

    An inspection's citations are inserted only if it has none stored, whether or not its fact row already exists.
    If ``store`` is omitted, rows are appended to the warehouse.
    """

    def build_new_citations() -> DataFrame:
        return stock.numbered(
            FACT_VIOLATIONS,
            batch.citations_of(stock.not_in(FACT_VIOLATIONS, batch.cited)),
        )

    store = store or stock.append
    steps = {
        "dimensions": lambda: _insert_dimensions(batch.dimensions, stock, store),
        "inspections": lambda: stock.not_in(FACT_INSPECTIONS, batch.inspections),
        "citations": build_new_citations,
    }
    results = run_concurrently(stock.spark, steps)
    new_rows = {
        table: dimension.added for table, dimension in results["dimensions"].items()
    }
    facts = resolve_keys(
        results["inspections"], Star(lambda table: results["dimensions"][table].rows())
    )
    new_rows[FACT_INSPECTIONS] = store(FACT_INSPECTIONS, facts)
    new_rows[FACT_VIOLATIONS] = store(FACT_VIOLATIONS, results["citations"])
    return new_rows


def append_dimensions(
    feed: DataFrame, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> dict[Table, DataFrame]:
    """Insert only the feed's new facility types, locations and establishments, and return the new rows by table."""
    attributes = clean_location(clean_business(accepted(feed), rules), rules).select(
        *DIMENSION_COLUMNS
    )
    with Scratch(warehouse.spark, "batch") as scratch:
        steps = {
            "cleaned": lambda: scratch.keep(attributes),
            "stock": lambda: WarehouseSnapshot(
                warehouse,
                [*KEYED_DIMENSIONS, *filter(warehouse.has, [FACT_INSPECTIONS])],
                scratch,
            ),
        }
        results = run_concurrently(warehouse.spark, steps)
        candidates = build_direct_batch(results["cleaned"], rules).dimensions
        snapshot = results["stock"]
        dimensions = _insert_dimensions(
            {table: candidates[table] for table in KEYED_DIMENSIONS},
            snapshot,
            snapshot.append,
        )
    return {table: dimension.added for table, dimension in dimensions.items()}


def append_missing_citations(
    feed: DataFrame,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
    grammar: Grammar = TAGGED,
) -> DataFrame:
    """Backfill citations from the feed for stored inspections that have none, and return the new rows."""
    warehouse.recover()
    star = warehouse.star()
    scratch = Scratch(warehouse.spark, "citations")
    key = FACT_VIOLATIONS.key
    uncited = find_uncited_inspections(star)
    citations = parse_citations(
        get_accepted_for_inspections(feed, uncited, scratch),
        ["inspection_id"],
        grammar,
        rules,
    )
    new_citations = with_surrogate_keys(
        citations, key, get_max_key(star.violations, key), scratch=scratch
    )
    warehouse.append(FACT_VIOLATIONS, new_citations)
    return new_citations.select(key, *citations.columns)


def _insert_dimensions(
    candidates: Mapping[Table, DataFrame], stock: WarehouseSnapshot, store: TableWriter
) -> dict[Table, _DimensionRows]:
    """Insert the candidates whose natural key is new, processing all dimensions concurrently."""

    def insert(table: Table) -> _DimensionRows:
        existing = stock.covering(table, candidates[table])
        new_rows = stock.numbered(
            table, anti_join(candidates[table], existing, table.identity)
        )
        return _DimensionRows(existing, store(table, new_rows))

    return run_concurrently(
        stock.spark, {table: partial(insert, table) for table in candidates}
    )
