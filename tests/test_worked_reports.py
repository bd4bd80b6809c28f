"""Tests for reports on a small star schema against hand-computed results."""

from datetime import date

import pytest

from platewatch import schemas
from platewatch.operators import history, management, overdue, reports, zips
from tests.support import date_row, make_star, sorted_tuples

DAYS = (date(2020, 1, 1), date(2020, 1, 11), date(2020, 3, 1))
# Fields: inspection id; date, establishment, geography and facility type keys; inspection type; result;
# failure flag; priority, serious, core and total violation counts.
FACTS = [
    (1, 20200101, 1, 1, 1, "Canvass", "Fail", 1, 2, 0, 1, 3),
    (2, 20200111, 1, 1, 1, "Complaint", "Fail", 1, 1, 0, 0, 1),
    (3, 20200301, 1, 1, 1, "Canvass", "Pass", 0, 0, 0, 0, 0),
    (4, 20200101, 2, 1, 2, "Canvass", "Pass w/ Conditions", 0, None, None, None, None),
    (5, 20200101, 3, 2, 1, "Canvass", "Fail", 1, 1, 0, 0, 1),
    (6, 20200301, 3, 2, 1, "Canvass", "Out Of Business", 0, 0, 0, 0, 0),
    (7, 20200111, 99, 2, None, "Complaint", "Fail", 1, 0, 0, 0, 0),
    (8, None, 2, 3, 2, "Complaint", "Pass", 0, 0, 0, 0, 0),
]
TABLES = {
    schemas.FACT_INSPECTIONS: FACTS,
    schemas.DIM_ESTABLISHMENT: [
        (1, 10, "A", "A", "High"),
        (2, 20, "B", "B", "High"),
        (3, 30, "C", "C", "High"),
    ],
    schemas.DIM_GEOGRAPHY: [
        (key, "ELM RD", None, None, zip_code)
        for key, zip_code in enumerate(("11111", "22222", "00000"), 1)
    ],
    schemas.DIM_FACILITY_TYPE: [(1, "DINER", "Restaurant"), (2, "BREAD", "Bakery")],
    schemas.FACT_VIOLATIONS: [
        (violation_id, inspection_id, code, f"RULE {code}", "Tier", 1)
        for violation_id, (inspection_id, code) in enumerate(
            [(1, 3), (1, 4), (1, 40), (2, 3), (5, 4)]
        )
    ],
}


@pytest.fixture(scope="module")
def star(spark):
    tables = {
        table: [dict(zip(table.columns, row, strict=False)) for row in rows]
        for table, rows in TABLES.items()
    }
    return make_star(spark, {**tables, schemas.DIM_DATE: map(date_row, DAYS)})


def test_zip_risk_summary_excludes_placeholder_zip_and_unknown_establishments(star):
    assert sorted_tuples(zips.zip_risk_summary(star)) == [
        ("11111", 2, 4, 50, 3, 0.75),
        ("22222", 1, 2, 50, 1, 0.5),
    ]


def test_zip_resource_allocation_applies_threshold_and_breaks_ties_by_priority_violations(
    star,
):
    rankings = [
        sorted_tuples(
            zips.zip_resource_allocation(star, threshold), "rank_no", "zip_code"
        )
        for threshold in (2, 3)
    ]
    assert rankings == [[(1, "11111"), (2, "22222")], [(1, "11111")]]


def test_riskiest_zips_includes_unknown_establishments(star):
    assert sorted_tuples(zips.riskiest_zips(star, 3)) == [
        (1, "22222", 3, 2, 66.67, 1),
        (2, "11111", 4, 2, 50, 3),
    ]


def test_top_violations_by_zip_computes_shares_from_priority_citations_only(star):
    expected = [
        ("11111", 1, 3, 2, 1, 66.67),
        ("11111", 2, 4, 1, 1, 33.33),
        ("22222", 1, 4, 1, 1, 100),
    ]
    assert sorted_tuples(zips.top_violations_by_zip(star)) == expected


def test_facility_baseline_skips_null_counts_and_unknown_types(star):
    assert sorted_tuples(reports.facility_baseline(star)) == [
        ("Bakery", 2, 50, 50, 0, 0),
        ("Restaurant", 5, 20, 0, 60, 1),
    ]


def test_inspection_type_comparison_excludes_null_counts_from_average(star):
    expected = [("Canvass", 5, 2, 40, 0.75), ("Complaint", 3, 2, 66.67, 0.33)]
    assert sorted_tuples(reports.inspection_type_comparison(star)) == expected


def test_failure_follow_up_averages_gaps_of_10_50_and_60_days(star):
    assert sorted_tuples(history.failure_follow_up(star)) == [
        (2020, "Restaurant", 3, 3, 1, 33.33, 40)
    ]


def test_compact_risk_mart_keeps_unknown_establishments_and_drops_unknown_dates(star):
    mart_df = history.build_compact_risk_mart(star)
    assert sorted_tuples(mart_df, "inspection_id", *mart_df.columns[4:]) == [
        (1, 0, 0, 0, None),
        (2, 10, 1, 1, 1),
        (3, 50, 0, 2, 1),
        (4, 0, 0, 0, None),
        (5, 0, 0, 0, None),
        (6, 60, 0, 1, 1),
        (7, 0, 0, 0, None),
    ]


def test_worklist_includes_establishments_from_day_after_due_date_and_ranks_chronic_offenders_first(
    star,
):
    def get_worklist(as_of):
        return sorted_tuples(
            overdue.inspection_worklist(star, as_of),
            "rank_in_zip",
            "dba_name",
            "days_overdue",
        )

    assert get_worklist(date(2021, 3, 1)) == [(1, "B", 60)]
    assert get_worklist(date(2021, 3, 2)) == [(1, "A", 1), (2, "B", 61)]


def test_management_report(star):
    report_df = management.flatten_report(management.build_management_report(star))
    assert sorted_tuples(report_df) == [
        ("months", 1, "2020-03", 2, 0, 0, None, 40),
        ("months", 2, "2020-01", 5, 4, 80, None, 80),
        ("offenders", 1, "10 A", 3, 2, 66.67, 3, None),
        ("summary", 1, "all", 8, None, 50, 4, None),
        ("violations", 1, "RULE 3", 2, None, 40, None, 80),
        ("violations", 2, "RULE 4", 2, None, 40, None, 80),
        ("violations", 3, "RULE 40", 1, None, 20, None, 100),
    ]
