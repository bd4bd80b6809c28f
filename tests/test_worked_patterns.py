"""Tests for citation patterns, clustering and data quality checks against hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from platewatch import schemas
from platewatch.operators import audits, clusters, patterns, reconciliation
from tests.support import date_row, make_feed, make_df, make_star, sorted_tuples

DAYS = [date(2020, 1, day) for day in range(1, 5)]
# Fields: inspection_id, date_key, establishment_key, geography_key, is_failure, violation codes.
VISITS = [
    (1, 20200101, 1, 1, 1, [3, 3, 40]),
    (2, 20200102, 1, 1, 1, [3, 40]),
    (3, 20200103, 1, 1, 0, [40]),
    (4, 20200104, 1, 1, 1, [3]),
    (5, 20200101, 2, 2, 1, [3, 0]),
    (6, 20200102, 3, 2, 1, []),
    (7, 20200101, 4, 3, 1, []),
    *((inspection_id, 20200101, 5, 4, 0, []) for inspection_id in range(8, 13)),
]
# Fields: key, license, name. 1 and 2 share a license, 2 and 3 share a name and address; 4 and 5 are both unlicensed.
ESTABLISHMENTS = [(1, 10, "A"), (2, 10, "B"), (3, 30, "B"), (4, 0, "B"), (5, 0, "C")]
# Fields: key, latitude, longitude. On a one-degree grid, 1 and 2 are diagonally adjacent, and 4 lies between 2 and 3.
LOCATIONS = [
    (1, "0.5", "0.5"),
    (2, "1.5", "-0.5"),
    (3, "3.5", "-0.5"),
    (4, "2.5", "-0.5"),
]


def rows_to_dicts(columns, rows):
    return [dict(zip(columns, row, strict=False)) for row in rows]


@pytest.fixture(scope="module")
def star(spark):
    fact_rows = rows_to_dicts(
        (
            "inspection_id",
            "date_key",
            "establishment_key",
            "geography_key",
            "is_failure",
        ),
        VISITS,
    )
    violation_rows = [
        (inspection[0], code) for inspection in VISITS for code in inspection[-1]
    ]
    geography_rows = [
        (key, Decimal(latitude), Decimal(longitude))
        for key, latitude, longitude in LOCATIONS
    ]
    tables = {
        schemas.FACT_INSPECTIONS: fact_rows,
        schemas.FACT_VIOLATIONS: rows_to_dicts(
            ("inspection_id", "violation_code"), violation_rows
        ),
        schemas.DIM_ESTABLISHMENT: rows_to_dicts(
            schemas.DIM_ESTABLISHMENT.columns, ESTABLISHMENTS
        ),
        schemas.DIM_GEOGRAPHY: rows_to_dicts(
            ("geography_key", "latitude", "longitude"), geography_rows
        ),
        schemas.DIM_DATE: [date_row(day) for day in DAYS],
    }
    return make_star(spark, tables)


def test_lift_deduplicates_codes_per_inspection_and_uses_overall_failure_rate(star):
    expected = [
        (0, 1, 1, 100, 2),
        (3, 4, 4, 100, 2),
        (40, 3, 2, 66.67, pytest.approx(4 / 3)),
    ]
    assert sorted_tuples(patterns.violation_failure_lift(star)) == expected


def test_inspection_without_priority_code_resets_streak(star):
    columns = (
        "establishment_key",
        "violation_code",
        "visits_cited",
        "first_cited",
        "last_cited",
        "longest_run",
    )
    assert sorted_tuples(patterns.recurrent_violations(star), *columns) == [
        (1, 3, 3, DAYS[0], DAYS[3], 2)
    ]


def test_itemset_support_is_relative_to_all_failures_and_threshold_is_inclusive(star):
    itemsets = [
        sorted_tuples(patterns.frequent_violation_sets(star, min_inspections=threshold))
        for threshold in (2, 3)
    ]
    assert itemsets[0] == [
        ("3", 1, 4, 400 / 6),
        ("3,40", 2, 2, 200 / 6),
        ("40", 1, 2, 200 / 6),
    ]
    assert itemsets[1] == [("3", 1, 4, 400 / 6)]


def test_lineage_links_transitively_by_license_and_premises_ignoring_missing_licenses(
    star,
):
    columns = (
        "establishment_key",
        "lineage_key",
        "lineage_size",
        "lineage_inspections",
        "lineage_failures",
    )
    expected = [
        (1, 1, 3, 6, 5),
        (2, 1, 3, 6, 5),
        (3, 1, 3, 6, 5),
        (4, 4, 1, 1, 1),
        (5, 5, 1, 5, 0),
    ]
    assert sorted_tuples(clusters.business_lineage(star), *columns) == expected


def test_hotspot_cells_merge_diagonally_but_not_across_non_hotspot_cells(star):
    areas_df = clusters.hotspot_areas(star, cells_per_degree=1, min_inspections=1)
    columns = (
        "cell_y",
        "cell_x",
        "area_y",
        "area_x",
        "area_cells",
        "area_inspections",
        "area_failures",
    )
    assert sorted_tuples(areas_df, *columns) == [
        (0, 0, 0, 0, 2, 6, 5),
        (1, -1, 0, 0, 2, 6, 5),
        (3, -1, 3, -1, 1, 1, 1),
    ]


def test_stored_count_audit_reports_only_stale_and_null_counts(spark):
    count_columns = [
        f"{measure}_violations_count"
        for measure in ("priority", "serious", "core", "total")
    ]
    tables = {
        schemas.FACT_INSPECTIONS: rows_to_dicts(
            ("inspection_id", *count_columns), [(1, 1, 0, 1, 2), (2, 0, 0, 0, None)]
        ),
        schemas.FACT_VIOLATIONS: rows_to_dicts(
            ("inspection_id", "violation_code"), [(1, 3), (1, 3), (1, 40), (99, 3)]
        ),
    }
    expected = [(1, "priority", 1, 2), (1, "total", 2, 3), (2, "total", None, 0)]
    assert (
        sorted_tuples(audits.stored_count_audit(make_star(spark, tables))) == expected
    )


def test_feed_quality_profile_distinguishes_invalid_and_missing_dates(spark):
    valid_record = {
        "inspection_id": "1",
        "inspection_date": "2024-03-01T00:00:00.000",
        "license_": "7",
        "zip": "60601",
    }
    # Nonexistent and whitespace-only dates count as invalid; only the empty string counts as missing.
    overrides = (
        {"inspection_id": "x", "zip": "606"},
        *({"inspection_date": day} for day in ("2024-02-30", " ", "")),
    )
    feed = make_feed(
        spark,
        valid_record,
        *({**valid_record, **override} for override in overrides),
        {**valid_record, "batch_no": 2, "license_": None},
    )
    columns = (
        "batch_no",
        "records",
        "bad_ids",
        "bad_dates",
        "missing_dates",
        "unlicensed",
        "no_zip",
    )
    assert sorted_tuples(audits.feed_quality_profile(feed), *columns) == [
        (1, 5, 1, 2, 1, 0, 1),
        (2, 1, 0, 0, 0, 1, 0),
    ]


def test_diff_routes_reports_nonstandard_result_and_short_zip(spark):
    valid_record = {
        "inspection_id": "1",
        "facility_type": "Bakery",
        "results": "Pass",
        "zip": "60601",
    }
    feed = make_feed(
        spark,
        valid_record,
        {**valid_record, "inspection_id": "2", "results": "Failed", "zip": "606"},
    )
    expected = [
        (2, "is_failure", "1", "0"),
        (2, "results", "Fail", "Failed"),
        (2, "zip_code", None, "606"),
    ]
    assert sorted_tuples(reconciliation.diff_routes(feed)) == expected


def test_compare_parsers_counts_dropped_uncoded_segment_once_for_duplicate_records(
    spark,
):
    record = {
        "inspection_id": "1",
        "violations": "3. HANDS - Comments: DIRTY. | STRAY NOTE",
    }
    expected = [(0, 0, 1, 1, 0, 1), (3, 1, 1, 0, 0, 0)]
    assert (
        sorted_tuples(reconciliation.compare_parsers(make_feed(spark, record, record)))
        == expected
    )


def test_find_ignored_corrections_compares_only_latest_version_of_stored_inspections(
    spark,
):
    original = {
        "inspection_id": "1",
        "inspection_date": "2024-03-01",
        "inspection_type": "Canvass",
        "results": "Pass",
    }
    feed = make_feed(
        spark,
        original,
        {**original, "results": "Fail"},
        {**original, "inspection_id": "2"},
    )
    stored_rows = rows_to_dicts(
        schemas.FACT_INSPECTIONS.columns,
        [(1, 20240301, 1, 1, 1, "Routine Canvass", "Pass", 0, 0, 0, 0, 0)],
    )
    corrections_df = reconciliation.find_ignored_corrections(
        feed, make_df(spark, schemas.FACT_INSPECTIONS, stored_rows)
    )
    assert sorted_tuples(corrections_df) == [
        (1, "is_failure", "0", "1"),
        (1, "results", "Pass", "Fail"),
    ]
