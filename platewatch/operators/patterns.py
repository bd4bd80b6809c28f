"""Citation pattern analysis: failure lift per code, recurrent violations and frequent itemsets."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_if,
    floor,
    lit,
    row_number,
    size,
    sort_array,
    try_divide,
    when,
)

from platewatch.files import Scratch
from platewatch.functions.ratios import percentage
from platewatch.operators.history import (
    VISIT_ORDER,
    failed,
    filter_known_establishments,
    get_visits,
)
from platewatch.operators.sequences import with_window_columns
from platewatch.operators.star import Star
from platewatch.rules import DEFAULT_RULES, MISSING_CODE, Rules
from platewatch.session import SEGMENT_ROWS


def get_distinct_cited_codes(star: Star) -> DataFrame:
    """Return the distinct violation codes per inspection, ignoring repeat citations and differences in wording."""
    return star.violations.select("inspection_id", "violation_code").distinct()


def violation_failure_lift(star: Star) -> DataFrame:
    """Compute the failure rate of the inspections citing each code, and its ``lift`` over the overall rate."""
    overall_rate = star.facts.agg(try_divide(count_if(failed()), count("*"))).scalar()
    return (
        get_distinct_cited_codes(star)
        .join(star.facts, "inspection_id")
        .groupBy("violation_code")
        .agg(
            count("*").alias("inspections_cited"),
            count_if(failed()).alias("failed_inspections"),
        )
        .withColumn(
            "failure_rate_pct", percentage("failed_inspections", "inspections_cited")
        )
        .withColumn(
            "lift",
            try_divide(
                col("failed_inspections") / col("inspections_cited"), overall_rate
            ),
        )
    )


def recurrent_violations(star: Star, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find establishments cited for the same priority code on multiple visits, with their longest consecutive run.

    Runs are first computed within blocks of visit numbers. Only runs that touch a block boundary are then merged in
    a shared window partition, so no task sorts an establishment's full history.
    """
    group_keys = ["establishment_key", "violation_code"]
    block_size = SEGMENT_ROWS.get(star.facts.sparkSession)
    numbered_visits = with_window_columns(
        get_visits(star), "establishment_key", VISIT_ORDER
    ).withColumnRenamed("place", "visit")
    priority_citations = get_distinct_cited_codes(star).where(
        col("violation_code").between(*rules.priority_codes)
    )
    cited_visits = numbered_visits.join(priority_citations, "inspection_id").withColumn(
        "block", floor(col("visit") / block_size)
    )

    # Gaps and islands: the visit number minus the row number is constant within a consecutive run.
    block_window = Window.partitionBy(*group_keys, "block").orderBy("visit")
    partial_runs = (
        cited_visits.withColumn("piece", col("visit") - row_number().over(block_window))
        .groupBy(*group_keys, "block", "piece")
        .agg(
            F.min("visit").alias("start"),
            count("*").alias("length"),
            F.min("inspection_date").alias("first_cited"),
            F.max("inspection_date").alias("last_cited"),
        )
    )

    start = col("start")
    end = col("start") + col("length")
    is_interior = (start > col("block") * block_size) & (
        end < (col("block") + 1) * block_size
    )
    merge_window = (
        Window.partitionBy(*group_keys, "alone")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    date_range_aggs = [
        F.min("first_cited").alias("first_cited"),
        F.max("last_cited").alias("last_cited"),
    ]
    runs = (
        partial_runs.withColumn("alone", when(is_interior, start))
        .withColumn("run", end - F.sum("length").over(merge_window))
        .groupBy(*group_keys, "alone", "run")
        .agg(F.sum("length").alias("length"), *date_range_aggs)
    )
    summary = runs.groupBy(*group_keys).agg(
        F.sum("length").alias("visits_cited"),
        *date_range_aggs,
        F.max("length").alias("longest_run")
    )
    return filter_known_establishments(summary.where(col("visits_cited") >= 2), star)


def frequent_violation_sets(
    star: Star, min_support_pct: int = 1, min_inspections: int = 5
) -> DataFrame:
    """Use FP-Growth to find code sets of any size that meet both support thresholds among failed inspections."""
    failures = star.facts.where(failed()).select("inspection_id")
    coded_citations = (
        get_distinct_cited_codes(star)
        .where(col("violation_code") != MISSING_CODE)
        .join(failures, "inspection_id", "left_semi")
    )
    baskets = (
        coded_citations.groupBy("inspection_id")
        .agg(collect_set("violation_code").alias("items"))
        .select("items")
    )
    baskets = Scratch(baskets.sparkSession, "baskets").keep(baskets)

    failure_count = failures.count()
    min_count = max(min_inspections, (failure_count * min_support_pct + 99) // 100)
    # FPGrowth uses ceil(minSupport * basket count) as its threshold, so subtracting 0.5 yields exactly min_count.
    min_support = min((min_count - 0.5) / max(baskets.count(), 1), 1.0)
    itemsets = FPGrowth(minSupport=min_support).fit(baskets).freqItemsets
    return itemsets.where(col("freq") >= min_count).select(
        array_join(sort_array("items").cast("array<string>"), ",").alias("codes"),
        size("items").alias("set_size"),
        col("freq").alias("inspections"),
        try_divide(col("freq") * 100, lit(failure_count)).alias("support_pct"),
    )
