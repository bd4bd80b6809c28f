"""Two-step load: feed to staging tables, then staging to star schema. Each step can run and restart independently."""

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from platewatch.files import Scratch
from platewatch.functions.grammars import DELIMITED
from platewatch.jobs.loading import insert_batch, prepare_load
from platewatch.jobs.staging_progress import StagingProgress
from platewatch.jobs.stock import WarehouseSnapshot
from platewatch.operators.audits import count_rows
from platewatch.operators.batches import build_staged_batch
from platewatch.operators.citations import parse_citations
from platewatch.operators.relational import filter_new_rows, repartition_if_small
from platewatch.operators.salting import split_matched_unmatched
from platewatch.operators.screening import deduplicate_with_bitmap
from platewatch.operators.staging import conform_inspections, stage_fields
from platewatch.rules import DEFAULT_RULES, Rules
from platewatch.schemas import (
    BIGINT,
    FACT_INSPECTIONS,
    RAW_INSPECTIONS,
    RAW_VIOLATIONS,
    STAGING_TABLES,
    STAR_TABLES,
    Field,
    Table,
)
from platewatch.session import settings
from platewatch.sources.layout import UNSORTED_APPEND_CONF
from platewatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# The maximum citation id in staging before this job's first write.
STAGING_BASELINE = Table("staging_baseline", (Field("violation_id", BIGINT),))


def stage_feed(
    feed: DataFrame, staging: Warehouse, rules: Rules = DEFAULT_RULES
) -> dict[str, int]:
    """Append the feed's new inspections and their citations to staging, and return both tables' row counts.

    Citations are written first, because the inspection row is what marks an inspection as processed.
    """
    with Scratch(staging.spark, "staging") as scratch, settings(
        staging.spark, UNSORTED_APPEND_CONF
    ):

        def to_staging_rows(records: DataFrame) -> DataFrame:
            staged = stage_fields(deduplicate_with_bitmap(records, scratch), rules)
            return staged.select(*RAW_INSPECTIONS.columns, "violations")

        batch, snapshot = prepare_load(
            feed, to_staging_rows, staging, STAGING_TABLES, scratch
        )
        inspections = snapshot.not_in(RAW_INSPECTIONS, batch)
        uncited = filter_new_rows(
            _get_job_citations(staging, snapshot), inspections, "inspection_id", scratch
        )
        citations = parse_citations(uncited, ["inspection_id"], DELIMITED, rules)
        staging.append(RAW_VIOLATIONS, snapshot.numbered(RAW_VIOLATIONS, citations))
        staging.append(RAW_INSPECTIONS, inspections)
    return _report_row_counts(staging, STAGING_TABLES)


def build_star(
    staging: Warehouse,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
    from_start: bool = False,
) -> dict[str, int]:
    """Incrementally load new staging rows into the star schema, and return the row counts of its six tables.

    Each staged file is read once, unless ``from_start`` is set or the warehouse has no facts. A citation stays pending
    until its inspection fact is loaded, by either the staged or the direct route. Late-arriving citations are inserted
    if their inspection has none, but do not update the counts on its fact row.
    """
    key = FACT_INSPECTIONS.key
    with Scratch(warehouse.spark, "batch") as scratch, settings(
        warehouse.spark, UNSORTED_APPEND_CONF
    ):
        snapshot = WarehouseSnapshot(warehouse, STAR_TABLES, scratch)
        progress = StagingProgress(
            staging, warehouse, from_start or not snapshot.size(FACT_INSPECTIONS)
        )
        citations = progress.citations.dropna(subset=key)
        inspections = scratch.keep(
            conform_inspections(
                repartition_if_small(progress.inspections, key), citations, rules
            )
        )
        parent_ids = inspections.select(key)
        if snapshot.size(FACT_INSPECTIONS):
            unmatched_ids = scratch.keep(
                citations.select(key).distinct().join(parent_ids, key, "left_anti")
            )
            parent_ids = parent_ids.union(
                scratch.keep(snapshot.among(FACT_INSPECTIONS, unmatched_ids))
            )
        insert = partial(
            insert_batch,
            build_staged_batch(inspections, citations, parent_ids, rules, scratch),
            snapshot,
        )
        _, pending_citations = split_matched_unmatched(
            citations, parent_ids, key, RAW_VIOLATIONS.key, scratch
        )
        progress.carry(insert, pending_citations)
    return _report_row_counts(warehouse, STAR_TABLES)


def run_staged_route(
    feed: DataFrame,
    staging: Warehouse,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
) -> dict[str, int]:
    """Stage the feed, build the star schema, and return the row counts of all eight tables."""
    return stage_feed(feed, staging, rules) | build_star(staging, warehouse, rules)


def _get_job_citations(staging: Warehouse, snapshot: WarehouseSnapshot) -> DataFrame:
    """Return the citations this job has written, including any from runs that failed before writing inspections.

    Staging can also hold orphaned citations that predate this job. The baseline, saved on first use, excludes them.
    """
    key = RAW_VIOLATIONS.key
    violations = snapshot.rows(RAW_VIOLATIONS)
    if staging.has(STAGING_BASELINE) and (
        baseline := staging.read(STAGING_BASELINE).first()
    ):
        return violations.where(col(key) > baseline[key])
    staging.append(
        STAGING_BASELINE,
        staging.spark.range(1, numPartitions=1).withColumn(
            key, lit(snapshot.highest(key))
        ),
    )
    return violations.limit(0)


def _report_row_counts(warehouse: Warehouse, tables: Iterable[Table]) -> dict[str, int]:
    row_counts = count_rows(warehouse.read_all(tables))
    log.info("Row counts in %s: %s.", warehouse.location, row_counts)
    return row_counts
