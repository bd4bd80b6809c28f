"""Build candidate rows for all six star schema tables from each route's cleaned inspections."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from platewatch.files import Scratch
from platewatch.functions.grammars import TAGGED, Grammar
from platewatch.operators import dimensions
from platewatch.operators.citations import explode_citations
from platewatch.operators.relational import top_n_per_key
from platewatch.operators.staging import conform_violations
from platewatch.rules import DEFAULT_RULES, Rules
from platewatch.schemas import (
    DIM_DATE,
    DIM_ESTABLISHMENT,
    DIM_FACILITY_TYPE,
    DIM_GEOGRAPHY,
    Table,
)

BATCH_COLUMN = "batch_no"


@dataclass(frozen=True)
class StarBatch:
    """Candidate rows linked by natural keys, before surrogate keys are assigned.

    ``inspections`` holds the fact rows. ``citations_of`` returns the citations for a subset of ``cited``, which
    avoids parsing or shuffling long violations text that has already been loaded.
    """

    dimensions: Mapping[Table, DataFrame]
    inspections: DataFrame
    cited: DataFrame
    citations_of: Callable[[DataFrame], DataFrame]


def build_direct_batch(
    inspections: DataFrame,
    rules: Rules = DEFAULT_RULES,
    grammar: Grammar = TAGGED,
    within: Sequence[str] = (),
) -> StarBatch:
    """Build the direct route's batch from cleaned inspections, separately for each ``within`` group."""

    def extract_citations(cited: DataFrame) -> DataFrame:
        return explode_citations(
            cited, [*within, "inspection_id"], col("entries"), grammar, rules
        )

    candidates = {
        DIM_DATE: dimensions.dates(inspections, within),
        DIM_FACILITY_TYPE: dimensions.facility_types(inspections, rules, within),
        DIM_GEOGRAPHY: dimensions.geographies(
            inspections, dimensions.latest_first_order(), rules, within
        ),
        DIM_ESTABLISHMENT: dimensions.establishments(inspections, within),
    }
    return StarBatch(candidates, inspections, inspections, extract_citations)


def build_combined_batch(
    inspections: DataFrame, scratch: Scratch, rules: Rules = DEFAULT_RULES
) -> StarBatch:
    """Build one batch equivalent to loading several downloads sequentially, each cleaned within its ``batch_no``.

    Loads are insert-only, so each key takes its row from the earliest download that contains it. All rows keep the
    ``batch_no`` of that download.
    """
    per_download = build_direct_batch(inspections, rules, within=[BATCH_COLUMN])
    candidates = {
        table: top_n_per_key(df, table.identity, [BATCH_COLUMN])
        for table, df in per_download.dimensions.items()
    }

    # Each inspection has at most one row per download here. Materialize only the duplicates' keys and flags, no text.
    join_keys = ["inspection_id", BATCH_COLUMN]
    batch_no = col(BATCH_COLUMN)
    window = Window.partitionBy("inspection_id")
    cited_batch_no = when(col("total_violations_count") > 0, batch_no)
    flagged = inspections.select(
        *join_keys,
        (batch_no > F.min(batch_no).over(window)).alias("seen_before"),
        (batch_no > F.min(cited_batch_no).over(window)).alias("cited_before"),
    )
    duplicates = scratch.keep(flagged.where("seen_before"))
    first_seen = inspections.join(duplicates, join_keys, "left_anti")
    first_cited = inspections.join(
        duplicates.where("cited_before"), join_keys, "left_anti"
    )
    return StarBatch(candidates, first_seen, first_cited, per_download.citations_of)


def build_staged_batch(
    inspections: DataFrame,
    violations: DataFrame,
    cited: DataFrame,
    rules: Rules = DEFAULT_RULES,
    scratch: Scratch | None = None,
) -> StarBatch:
    """Build the staged route's batch from conformed ``inspections`` and staged ``violations`` for ids in ``cited``."""
    candidates = {
        DIM_DATE: dimensions.dates(inspections),
        DIM_FACILITY_TYPE: dimensions.facility_types(inspections, rules),
        DIM_GEOGRAPHY: dimensions.geographies(
            inspections, dimensions.lowest_id_first_order(), rules
        ),
        DIM_ESTABLISHMENT: dimensions.first_seen_establishments(inspections),
    }
    return StarBatch(
        candidates,
        inspections,
        cited,
        partial(conform_violations, violations, scratch=scratch),
    )
