"""Tests that compare sketch estimates with exact results and evaluate models on holdout data."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql.functions import col, when

from platewatch.operators import history, models
from platewatch.operators.estimates import GAP_QUANTILES, active_establishments
from platewatch.plans import insights
from platewatch.plans.risk_sql import INSPECTION_HISTORY, RISK_MART_REFRESH
from platewatch.plans.sql_fragments import severity_tier
from platewatch.rules import CORE_TIER, PRIORITY_TIER, SERIOUS_TIER
from platewatch.schemas import (
    COUNT_COLUMNS,
    DIM_DATE,
    DIM_ESTABLISHMENT,
    DIM_GEOGRAPHY,
    FACT_INSPECTIONS,
    RAW_VIOLATIONS,
)
from platewatch.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    date_row,
    make_df,
    run_sql,
    make_star,
    sorted_tuples,
)


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def area_under_curve(scores, labels):
    positives = labels.sum()
    concordant_pairs = (
        scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2
    )
    return concordant_pairs / (positives * (len(labels) - positives))


def test_approx_distinct_licenses_are_close_to_exact_count(spark, data_dir):
    exact = run_sql(
        f"""SELECT zip_code, inspection_year, count(*), count(DISTINCT license_number) FROM ({INSPECTION_HISTORY})
        WHERE zip_code <> '00000' GROUP BY zip_code, ROLLUP (inspection_year) ORDER BY 1, 2 NULLS FIRST""",
        data_dir,
    )
    estimates = sorted_tuples(insights.approx_active_establishments(spark, data_dir))
    for (*group, estimate), row in zip(estimates, exact.to_pylist(), strict=True):
        *exact_group, exact_count = row.values()
        assert group == exact_group
        assert estimate >= 1 and abs(estimate - exact_count) <= max(
            2, 0.05 * exact_count
        )


def test_high_cardinality_sketch_deduplicates_licenses_across_years(spark):
    date_rows = [date_row(date(year, 1, 1)) for year in (2020, 2021)]
    keys_by_day = {20200101: range(40_000), 20210101: range(20_000, 60_000)}
    star = make_star(
        spark,
        {
            DIM_DATE: date_rows,
            DIM_GEOGRAPHY: [{"geography_key": 1, "zip_code": "21301"}],
            DIM_ESTABLISHMENT: [
                {"establishment_key": key, "license_number": key}
                for key in range(60_000)
            ],
            FACT_INSPECTIONS: [
                {"date_key": day, "establishment_key": key, "geography_key": 1}
                for day in keys_by_day
                for key in keys_by_day[day]
            ],
        },
    )
    estimates = dict(
        sorted_tuples(active_establishments(star), "year", "approx_establishments")
    )
    assert estimates == pytest.approx(
        {2020: 40_000, 2021: 40_000, None: 60_000}, rel=0.05
    )


def test_gap_percentiles_are_within_rank_tolerance(spark, data_dir):
    exact = run_sql(
        f"""SELECT risk_level, inspection_type, list_sort(list(days_since_prior_inspection)) AS gaps
        FROM ({RISK_MART_REFRESH}) WHERE inspection_visit_number > 1 GROUP BY ALL""",
        data_dir,
    )
    gaps_by_group = {
        (row["risk_level"], row["inspection_type"]): row["gaps"]
        for row in exact.to_pylist()
    }
    for row in insights.approx_gap_percentiles(spark, data_dir).collect():
        gaps = gaps_by_group.pop((row.risk_level, row.inspection_type))
        assert row.gaps == len(gaps)
        for column, quantile in GAP_QUANTILES.items():
            min_rank = bisect_left(gaps, row[column]) + 1
            max_rank = bisect_right(gaps, row[column])
            tolerance = 0.005 * len(gaps) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * len(gaps) <= max_rank + tolerance
            )
    assert not gaps_by_group


def test_failure_model_scores_every_inspection_from_cutoff_date(spark, data_dir):
    scored_df = insights.failure_risk_model(spark, data_dir)
    expected_sql = f"""SELECT inspection_id, establishment_key, inspection_date, is_failure FROM ({INSPECTION_HISTORY})
        WHERE inspection_date >= DATE '2021-01-01'"""
    valid_df = scored_df.where(col("failure_probability").between(0, 1))
    assert_same_rows(
        valid_df.drop("failure_probability"), run_sql(expected_sql, data_dir)
    )


def test_failure_model_beats_history_and_base_rate_baselines(spark, large_dir):
    mart = run_sql(RISK_MART_REFRESH, large_dir).to_pandas()
    scored_df = insights.failure_risk_model(spark, large_dir).select(
        "inspection_id", "failure_probability"
    )
    holdout = mart.merge(scored_df.toArrow().to_pandas())
    prior_failure_rate = (holdout.cumulative_prior_failures + 1) / (
        holdout.inspection_visit_number + 4
    )
    base_rate = mart[mart.inspection_year < 2021].is_failure.mean()

    assert len(holdout) >= 5_000
    model_auc, baseline_auc = (
        area_under_curve(scores, holdout.is_failure)
        for scores in (holdout.failure_probability, prior_failure_rate)
    )
    assert model_auc >= baseline_auc + 0.01
    assert ((holdout.failure_probability - holdout.is_failure) ** 2).mean() < (
        (base_rate - holdout.is_failure) ** 2
    ).mean()


def test_failure_model_has_no_target_leakage(spark, hostile_dir):
    mart = history.build_risk_mart(Warehouse(spark, hostile_dir).star())
    outcomes = {
        "results": "Fail",
        "is_failure": 1,
        "is_consecutive_failure": 1,
        "is_chronic_offender": 1,
    }
    outcomes |= dict.fromkeys(COUNT_COLUMNS, 50)
    is_scored = col("inspection_year") >= 2021
    altered_mart = mart.withColumns(
        {
            name: when(is_scored, value).otherwise(col(name))
            for name, value in outcomes.items()
        }
    )
    original_scores, altered_scores = (
        dict(
            sorted_tuples(
                models.score_failure_risk(df, date(2021, 1, 1)),
                "inspection_id",
                "failure_probability",
            )
        )
        for df in (mart, altered_mart)
    )
    assert altered_scores == pytest.approx(original_scores, abs=1e-6)


def test_severity_model_predicts_tier_for_every_holdout_or_uncoded_text(
    spark, data_dir
):
    expected_sql = f"""
    SELECT violation_id, if(coded, 'holdout', 'uncoded') AS row_kind,
        CASE WHEN coded THEN {severity_tier("violation_code")} END AS code_tier
    FROM (SELECT *, coalesce(violation_code, 0) <> 0 AS coded FROM raw_violations)
    WHERE if(coded, violation_id % 5 = 0 AND inspector_comment <> '',
             inspector_comment <> '' OR violation_description <> '')"""
    predictions_df = insights.comment_severity_model(spark, data_dir)
    valid_df = predictions_df.where(
        col("predicted_tier").isin(PRIORITY_TIER, SERIOUS_TIER, CORE_TIER)
    )
    assert_same_rows(valid_df.drop("predicted_tier"), run_sql(expected_sql, data_dir))


def test_severity_model_beats_majority_class_baseline(spark, large_dir):
    holdout = (
        insights.comment_severity_model(spark, large_dir)
        .where("row_kind = 'holdout'")
        .toArrow()
        .to_pandas()
    )
    baseline_accuracy = holdout.code_tier.value_counts(normalize=True).max()
    assert len(holdout) >= 1_000
    assert (
        holdout.predicted_tier == holdout.code_tier
    ).mean() >= baseline_accuracy + 0.1


def test_severity_model_ignores_case_and_excludes_holdout_from_training(spark):
    training = [(1, 3, "raw fish warm"), (2, 20, "no test strips")]
    mislabeled_holdout = [(5 * i, 40, "RAW FISH WARM") for i in range(1, 9)]
    rows = [
        {
            "violation_id": violation_id,
            "violation_code": code,
            "inspector_comment": comment,
        }
        for violation_id, code, comment in [
            *training,
            *mislabeled_holdout,
            (51, None, "No Test Strips"),
        ]
    ]
    predictions_df = models.suggest_severity(make_df(spark, RAW_VIOLATIONS, rows))
    expected = {("holdout", PRIORITY_TIER), ("uncoded", SERIOUS_TIER)}
    assert set(sorted_tuples(predictions_df, "row_kind", "predicted_tier")) == expected
