"""The direct route: build the raw copy, star schema, risk mart, views and management report from logged responses."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame

from platewatch.functions.grammars import TAGGED, Grammar
from platewatch.jobs.extraction import extract_feed
from platewatch.jobs.loading import load_feed
from platewatch.jobs.marts import refresh_marts, store_reports
from platewatch.operators import history, pages
from platewatch.operators.management import build_management_report
from platewatch.operators.screening import rejected
from platewatch.rules import DEFAULT_RULES, Rules
from platewatch.schemas import STAR_TABLES
from platewatch.session import run_concurrently
from platewatch.sources.layout import PARTITIONED
from platewatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DirectRunResult:
    """Record counts for a run and its stored reports by name. ``reports`` is empty if nothing was extracted."""

    extracted: int = 0
    rejected: int = 0
    superseded: int = 0
    reports: Mapping[str, DataFrame] = field(default_factory=dict)


def run_direct_route(
    responses_df: DataFrame,
    warehouse: Warehouse,
    as_of: date | None = None,
    rules: Rules = DEFAULT_RULES,
    grammar: Grammar = TAGGED,
) -> DirectRunResult:
    """Run the pipeline end to end, from logged feed responses to stored reports. Reruns are idempotent."""
    warehouse.create(STAR_TABLES, PARTITIONED)
    records_df, extracted_count = extract_feed(responses_df, warehouse)
    if not extracted_count:
        log.warning("Nothing was extracted, so nothing is loaded.")
        return DirectRunResult()

    feed_df = pages.to_feed(records_df)
    load_result = load_feed(feed_df, warehouse, rules, grammar)
    results = run_concurrently(
        warehouse.spark,
        {
            "marts": lambda: refresh_marts(warehouse, as_of, rules).reports,
            "management": lambda: store_reports(
                build_management_report(warehouse.star()), warehouse
            ),
            "rejected": rejected(feed_df).count,
        },
    )
    superseded_count = extracted_count - results["rejected"] - load_result.accepted
    return DirectRunResult(
        extracted_count,
        results["rejected"],
        superseded_count,
        {**results["marts"], **results["management"]},
    )


def load_and_refresh(
    feed_df: DataFrame,
    warehouse: Warehouse,
    as_of: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Incrementally load new and late-arriving records, rebuild the mart, and return it with each row's change."""
    warehouse.create(STAR_TABLES, PARTITIONED)
    # The file listing is captured here, so this lazy DataFrame reads only the files that existed before the load.
    before_df = history.build_establishment_histories(warehouse.star())
    load_feed(feed_df, warehouse, rules)
    return history.diff_marts(before_df, refresh_marts(warehouse, as_of, rules).mart)
