"""Test inspection histories, scores and trends against small, hand-computed cases."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

from platewatch.operators import audits, history, overdue, reports, zips
from platewatch.rules import DEFAULT_RULES
from platewatch.schemas import (
    DIM_DATE,
    DIM_ESTABLISHMENT,
    DIM_GEOGRAPHY,
    FACT_INSPECTIONS,
    FACT_VIOLATIONS,
)
from tests.support import date_row, make_star, sorted_tuples


def make_star_from_visits(spark, visits, risk_levels=None):
    """Build a star schema from (establishment key, ISO date, result) tuples, with inspection IDs starting at 1."""
    date_rows = {day: date_row(date.fromisoformat(day)) for _, day, _ in visits}
    facts = [
        {
            "inspection_id": inspection_id,
            "establishment_key": key,
            "date_key": date_rows[day]["date_key"],
            "results": result,
            "is_failure": int(result == "Fail"),
        }
        for inspection_id, (key, day, result) in enumerate(visits, 1)
    ]
    establishments = [
        {
            "establishment_key": key,
            "license_number": key,
            "dba_name": "SHOP",
            "risk_level": (risk_levels or {}).get(key),
        }
        for key in {key for key, _, _ in visits}
    ]
    return make_star(
        spark,
        {
            DIM_DATE: date_rows.values(),
            DIM_ESTABLISHMENT: establishments,
            FACT_INSPECTIONS: facts,
        },
    )


def test_history_uses_only_prior_inspections(spark):
    dates = [
        "2023-01-10",
        "2023-01-20",
        "2023-01-20",
        "2023-06-01",
        "2024-01-01",
        "2024-03-01",
    ]
    results = ["Fail", "Fail", "Pass", "Pass", "Fail", "Pass"]
    mart = history.build_risk_mart(
        make_star_from_visits(
            spark, [(1, *visit) for visit in zip(dates, results, strict=True)]
        )
    )
    assert sorted_tuples(mart, "inspection_id", *history.HISTORY_COLUMNS[2:]) == [
        (1, None, 0, 0, 0, None, 1, 0),
        (2, "Fail", 10, 1, 1, 1.0, 2, 1),
        (3, "Fail", 0, 0, 2, 1.0, 3, 1),
        (4, "Pass", 132, 0, 2, 0.67, 4, 1),
        (5, "Pass", 214, 0, 2, 0.33, 5, 1),
        (6, "Fail", 60, 0, 3, 0.33, 6, 1),
    ]


def test_nonconsecutive_failures_count_as_chronic_offender_without_flagging_inspections(
    spark,
):
    star = make_star_from_visits(
        spark,
        [
            (1, "2023-01-01", "Fail"),
            (1, "2023-02-01", "Pass"),
            (1, "2023-03-01", "Fail"),
        ],
    )
    assert sorted_tuples(history.summarize_mart(history.build_risk_mart(star))) == [
        (3, 0)
    ]
    offenders = reports.chronic_offenders(star, as_of=date(2023, 3, 11))
    columns = (
        "total_failures",
        "failure_probability_pct",
        "days_since_last_inspection",
    )
    assert sorted_tuples(offenders, *columns) == [(2, 66.67, 10)]


def test_overdue_only_when_mandated_interval_is_exceeded(spark):
    visits = [
        (1, "2023-01-01", "Pass"),
        (2, "2022-12-31", "Pass"),
        (3, "2021-12-31", "Fail"),
        (4, "2020-12-30", "Out of Business"),
        (4, "2020-12-31", "Pass"),
        (5, "2020-12-31", "Pass"),
        (6, "2020-12-31", "Out Of Business"),
    ]
    star = make_star_from_visits(
        spark, visits, {1: "High", 2: "HIGH", 3: "Medium", 4: "Low", 6: "High"}
    )
    columns = (
        "license_number",
        "days_since_last_inspection",
        "inspection_mandate_days",
        "overdue_status",
    )
    assert sorted_tuples(
        overdue.overdue_inspections(star, date(2024, 1, 1)), *columns
    ) == [
        (1, 365, 365, "Up to Date"),
        (2, 366, 365, "CRITICAL OVERDUE"),
        (3, 731, 730, "MODERATE OVERDUE"),
        (4, 1096, 1095, "LOW OVERDUE"),
        (5, 1096, 365, "Up to Date"),
    ]
    no_mandates_df = overdue.overdue_inspections(
        star, date(2024, 1, 1), replace(DEFAULT_RULES, mandates=())
    )
    assert set(sorted_tuples(no_mandates_df, *columns[2:])) == {(365, "Up to Date")}


def test_overdue_as_of_date_defaults_to_today(spark):
    overdue_df = overdue.overdue_inspections(
        make_star_from_visits(spark, [(1, "2020-01-01", "Pass")])
    )
    assert (
        abs(
            overdue_df.first().days_since_last_inspection
            - (date.today() - date(2020, 1, 1)).days
        )
        <= 1
    )


def test_hotspot_score_is_capped_but_tier_uses_uncapped_score(spark):
    totals = spark.createDataFrame(
        [
            ("00001", 10, 5, 10),
            ("00002", 10, 0, 30),
            ("00003", 500, 333, 0),
            ("00004", 10, 1, 2),
            ("00005", 9, 9, 9),
        ],
        "zip_code string, inspections bigint, failures bigint, priority_violations bigint",
    )
    assert sorted_tuples(
        zips.score_hotspots(totals),
        "zip_code",
        "composite_hotspot_score",
        "hotspot_tier",
    ) == [
        ("00001", 45.0, "HIGH HOTSPOT"),
        ("00002", 40.0, "HIGH HOTSPOT"),
        ("00003", 40.0, "MODERATE HOTSPOT"),
        ("00004", 9.0, "LOW HOTSPOT"),
    ]


def test_centroid_is_weighted_by_inspection_count(spark):
    latitudes = {1: Decimal("-1.000000"), 2: Decimal("-1.000002"), 3: None}
    star = make_star(
        spark,
        {
            DIM_GEOGRAPHY: [
                {"geography_key": key, "zip_code": "21301", "latitude": lat}
                for key, lat in latitudes.items()
            ],
            DIM_ESTABLISHMENT: [{"establishment_key": 1, "license_number": 1}],
            FACT_INSPECTIONS: [
                {"geography_key": key, "establishment_key": 1}
                for key in [1] * 6 + [2] * 2 + [3] * 5
            ],
        },
    )
    centroids = sorted_tuples(
        zips.hotspot_scores(star), "centroid_latitude", "centroid_longitude"
    )
    assert centroids == [(Decimal("-1.000001"), None)]


def test_tied_violations_have_same_cumulative_share(spark):
    star = make_star(
        spark,
        {
            FACT_VIOLATIONS: [
                {"violation_code": code} for code in (1, 1, 1, 1, 2, 2, 3, 3, 4, 5)
            ]
        },
    )
    shares = sorted_tuples(
        reports.violation_pareto(star),
        "violation_code",
        "pct_of_all_citations",
        "cumulative_share_pct",
    )
    assert shares == [(1, 40, 40), (2, 20, 80), (3, 20, 80), (4, 10, 100), (5, 10, 100)]


def test_moving_average_uses_row_frame_and_rounded_rates(spark):
    monthly_results = {
        1: ["Fail", "Pass", "Pass"],
        2: ["Fail", "Pass"],
        5: ["Pass"] * 4,
        6: ["Fail"],
    }
    star = make_star_from_visits(
        spark,
        [
            (1, f"2023-0{month}-01", result)
            for month in monthly_results
            for result in monthly_results[month]
        ],
    )
    trend = sorted_tuples(
        reports.monthly_trend(star),
        "month",
        "monthly_fail_rate",
        "moving_avg_fail_rate_3mo",
    )
    assert trend == [(1, 33.33, 33.33), (2, 50, 41.67), (5, 0, 27.78), (6, 100, 50)]


def test_constraint_audit_counts_all_violating_rows(spark):
    geographies = [
        {"geography_key": 1, "street_address": "A"},
        {"geography_key": 1, "street_address": "A"},
        {"geography_key": None, "street_address": "A", "zip_code": "1" * 11},
        {"geography_key": 2},
    ]
    facts = [
        {
            "inspection_id": inspection_id,
            "geography_key": key,
            "inspection_type": "",
            "results": "",
            "is_failure": 0,
        }
        for inspection_id, key in enumerate([1, 9, 9, None])
    ]
    audit = audits.constraint_audit(
        make_star(spark, {DIM_GEOGRAPHY: geographies, FACT_INSPECTIONS: facts})
    )
    assert sorted_tuples(audit.where("bad_rows > 0")) == [
        ("dim_geography", "not_null", 2),
        ("dim_geography", "primary_key", 3),
        ("dim_geography", "unique", 2),
        ("dim_geography", "width", 1),
        ("fact_inspections", "foreign_key:geography_key", 2),
    ]
