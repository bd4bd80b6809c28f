"""Jobs that update, delete or compact stored rows.

Parquet files are immutable, and a failed overwrite would lose a table that cannot be rebuilt. Files are therefore
swapped only after their replacements are fully written: just the affected files for deletes and corrections, and the
whole table for compaction. Jobs with a ``source`` and a ``target`` write the changed tables to the target warehouse,
where they must not exist yet.
"""

import logging
import math
from collections.abc import Iterable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from platewatch.files import Scratch
from platewatch.functions.grammars import TAGGED
from platewatch.jobs.stock import WarehouseSnapshot
from platewatch.operators import corrections, dimensions, history
from platewatch.operators.citations import explode_citations
from platewatch.operators.cleaning import clean_inspections
from platewatch.operators.reconciliation import find_ignored_corrections
from platewatch.operators.relational import find_existing_keys, union_all, anti_join
from platewatch.operators.screening import parse_id_and_date
from platewatch.rules import DEFAULT_RULES, Rules
from platewatch.schemas import (
    DIM_DATE,
    DIM_ESTABLISHMENT,
    FACT_INSPECTIONS,
    FACT_VIOLATIONS,
    INSPECTION_TABLES,
    Table,
)
from platewatch.session import run_concurrently
from platewatch.sources.changes import Change
from platewatch.sources.layout import ID, ID_BLOCK, Layout
from platewatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ROWS_PER_FILE = 1_000_000


class CompactionResult(NamedTuple):
    """A table's file and row counts before and after compaction."""

    files_before: int
    rows_before: int
    files_after: int
    rows_after: int


class DeleteResult(NamedTuple):
    """The number of inspections deleted and data files replaced."""

    inspections: int
    files: int


def upsert_establishments(
    feed: DataFrame, source: Warehouse, target: Warehouse, rules: Rules = DEFAULT_RULES
) -> None:
    """Upsert the feed's establishments, aliases, risk levels and dates, and write the dimension to ``target``."""
    with Scratch(source.spark, "businesses") as scratch:
        updates = scratch.keep(
            dimensions.establishments(clean_inspections(feed, rules))
        )
        snapshot = WarehouseSnapshot(
            source, filter(source.has, (DIM_ESTABLISHMENT, FACT_INSPECTIONS)), scratch
        )
        max_key = snapshot.highest(DIM_ESTABLISHMENT.key)
        merged = corrections.merge_establishments(
            source.read(DIM_ESTABLISHMENT), updates, max_key
        )
        _write_new_versions({DIM_ESTABLISHMENT: merged}, target)


def delete_inspections(requests: DataFrame, warehouse: Warehouse) -> DeleteResult:
    """Delete in place the inspections whose ``inspection_id`` is in ``requests``, along with their citations.

    Duplicate, null and unknown ids are ignored, so orphaned citations with an unknown id are kept.
    The job is idempotent: it can be rerun after an interruption, and replaces no files if it already completed.
    """
    key = FACT_INSPECTIONS.key
    with Scratch(warehouse.spark, "voided") as scratch, Change(warehouse) as change:
        requested_ids = requests.select(key).dropna().distinct()
        ids = scratch.keep(
            find_existing_keys(
                warehouse.read_near(FACT_INSPECTIONS, requested_ids), requested_ids, key
            )
        )
        if deleted_count := ids.count():
            for table in (FACT_VIOLATIONS, FACT_INSPECTIONS):
                change.rewrite(
                    table, ids, partial(corrections.without_inspections, table, ids)
                )
    log.info(
        "Deleted %d inspections, replacing these numbers of files: %s.",
        deleted_count,
        change.replaced,
    )
    return DeleteResult(deleted_count, sum(change.replaced.values()))


def backfill_history(source: Warehouse, target: Warehouse) -> None:
    """Recompute each inspection's time since the previous visit and prior failure count, and write to ``target``."""
    source.recover()
    _write_new_versions(
        {FACT_INSPECTIONS: history.backfill_facts(source.star())}, target
    )


def apply_corrections(
    feed: DataFrame, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Update the outcome, date and citations of stored inspections that differ from the feed, and return their ids.

    Only the affected files are replaced, in a single transaction across both fact tables. The job is idempotent: it
    can be rerun after an interruption, and changes nothing if it already completed.
    """
    key = FACT_INSPECTIONS.key
    with Scratch(warehouse.spark, "corrections") as scratch, Change(
        warehouse
    ) as change:
        pruned_facts = warehouse.read_near(
            FACT_INSPECTIONS, parse_id_and_date(feed).select(key).dropna()
        )
        changed_ids = (
            find_ignored_corrections(feed, pruned_facts, rules).select(key).distinct()
        )
        ids = Scratch(warehouse.spark, "corrected").keep(changed_ids)
        if ids.isEmpty():
            return ids

        record_numbers = scratch.keep(
            parse_id_and_date(feed).join(ids, key, "left_semi").select("record_no")
        )
        updates = scratch.keep(
            clean_inspections(
                feed.join(record_numbers, "record_no", "left_semi"), rules
            )
        )
        warehouse.append(
            DIM_DATE,
            anti_join(
                dimensions.dates(updates), warehouse.read(DIM_DATE), DIM_DATE.identity
            ),
        )

        citations = explode_citations(updates, [key], col("entries"), TAGGED, rules)
        new_citations = WarehouseSnapshot(
            warehouse, [FACT_VIOLATIONS], scratch
        ).numbered(FACT_VIOLATIONS, citations)
        change.rewrite(
            FACT_VIOLATIONS,
            ids,
            partial(corrections.without_inspections, FACT_VIOLATIONS, ids),
        )
        change.insert(FACT_VIOLATIONS, new_citations)
        change.rewrite(
            FACT_INSPECTIONS,
            ids,
            lambda facts: corrections.corrected_facts(facts, updates),
        )
    return ids


def compact(
    warehouse: Warehouse,
    tables: Iterable[Table],
    file_rows: int = ROWS_PER_FILE,
    layout: Layout | None = None,
) -> dict[str, CompactionResult]:
    """Compact each table's small files into files of about ``file_rows`` rows, sorted by key.

    Parquet has no indexes, but sorting lets a key lookup skip all but one file using min/max statistics. Inspection
    and citation tables keep their partitioning and bucketing unless ``layout`` is given. The original files are
    removed only after the new row count has been verified.
    """
    warehouse.recover()
    steps = {
        table.name: partial(_compact_table, warehouse, table, file_rows, layout)
        for table in tables
    }
    results = run_concurrently(warehouse.spark, steps)
    log.info("Compacted %s.", results)
    return results


def profile_partitions(warehouse: Warehouse, tables: Iterable[Table]) -> DataFrame:
    """Return the row count and id range of each partition of the given tables, showing how much a lookup must scan."""

    def profile(table: Table) -> DataFrame:
        df = warehouse.layout(table).scan(
            warehouse.spark, table, warehouse.path(table.name)
        )
        partitions = df.groupBy(lit(table.name).alias("table_name"), ID_BLOCK)
        return partitions.agg(
            count("*").alias("row_count"),
            F.min(ID).alias("lowest_id"),
            F.max(ID).alias("highest_id"),
        )

    return union_all(map(profile, tables))


def _compact_table(
    warehouse: Warehouse, table: Table, file_rows: int, layout: Layout | None
) -> CompactionResult:
    layout = (
        layout if layout and table in INSPECTION_TABLES else warehouse.layout(table)
    )
    original = warehouse.read(table)
    files_before = len(original.inputFiles())
    rows_before = original.count()
    with warehouse.replacing(table.name) as temp_path:
        layout.write_sorted(
            table, original, temp_path, parts=max(math.ceil(rows_before / file_rows), 1)
        )
        compacted = layout.scan(warehouse.spark, table, temp_path)
        result = CompactionResult(
            files_before, rows_before, len(compacted.inputFiles()), compacted.count()
        )
        if result.rows_after != rows_before:
            raise RuntimeError(
                f"Compacting {table.name} changed its number of rows: {result}."
            )
    return result


def _write_new_versions(versions: Mapping[Table, DataFrame], target: Warehouse) -> None:
    if existing := [table.name for table in versions if target.has(table)]:
        raise FileExistsError(f"{target.location} already has {', '.join(existing)}.")
    target.append_all(versions)
