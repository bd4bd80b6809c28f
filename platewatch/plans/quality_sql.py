"""DuckDB reference queries that cross-check the data quality queries."""

from platewatch.plans import feed_sql, loads_sql
from platewatch.plans.sql_fragments import ranked_top_n, strip
from platewatch.schemas import WAREHOUSE_TABLES

FEED_QUALITY_PROFILE = f"""
SELECT batch_no, count(*) AS records,
    count(*) FILTER (s.inspection_id IS NULL) AS bad_ids, count(*) FILTER (s.inspection_date IS NULL) AS bad_dates,
    count(*) FILTER (coalesce(f.inspection_date, '') = '') AS missing_dates,
    count(*) FILTER (license_number = 0) AS unlicensed, count(*) FILTER (b.dba_name = 'UNKNOWN') AS unnamed,
    count(*) FILTER (zip_code IS NULL) AS no_zip, count(*) FILTER (l.latitude IS NULL) AS no_coordinates,
    count(*) FILTER ({strip("violations")} <> '' AND parsed IS NULL) AS unparsed_violations
FROM inspection_feed f JOIN ({feed_sql.SCREEN_FEED_RECORDS}) s USING (record_no)
JOIN ({feed_sql.CLEAN_BUSINESS_FIELDS}) b USING (record_no) JOIN ({feed_sql.CLEAN_LOCATION_FIELDS}) l USING (record_no)
LEFT JOIN (SELECT DISTINCT record_no, true AS parsed FROM ({feed_sql.PARSE_VIOLATIONS_DIRECT})) USING (record_no)
GROUP BY batch_no
"""


def _is_duplicate_sql(columns: str) -> str:
    return f"count(*) OVER (PARTITION BY {columns}) > 1"


def _row_constraints(
    primary_key: str, not_null_columns: str, **max_lengths: int
) -> dict[str, str]:
    return {
        "primary_key": f"{primary_key} IS NULL OR {_is_duplicate_sql(primary_key)}",
        "not_null": " OR ".join(
            f"{column} IS NULL" for column in (primary_key, *not_null_columns.split())
        ),
        "width": " OR ".join(
            f"length({column}) > {max_length}"
            for column, max_length in max_lengths.items()
        ),
    }


def _foreign_key_constraint(column: str, parent_table: str) -> dict[str, str]:
    is_orphan = f"{column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {parent_table} WHERE {column} IS NOT NULL)"
    return {f"foreign_key:{column}": is_orphan}


_CONSTRAINT_CHECKS = {
    "dim_date": _row_constraints(
        "date_key",
        "full_date year quarter month month_name day_of_week day_name is_weekend",
        month_name=20,
        day_name=20,
    ),
    "dim_facility_type": {
        **_row_constraints(
            "facility_type_key",
            "raw_name standardized_category",
            raw_name=150,
            standardized_category=100,
        ),
        "unique": _is_duplicate_sql("raw_name"),
    },
    "dim_geography": {
        **_row_constraints(
            "geography_key",
            "street_address",
            street_address=255,
            city=50,
            state=10,
            zip_code=10,
        ),
        "unique": _is_duplicate_sql("street_address, zip_code"),
    },
    "dim_establishment": {
        **_row_constraints(
            "establishment_key",
            "license_number dba_name",
            dba_name=255,
            aka_name=255,
            risk_level=50,
        ),
        "unique": _is_duplicate_sql("license_number, dba_name"),
    },
    "fact_inspections": {
        **_row_constraints(
            "inspection_id",
            "inspection_type results is_failure",
            inspection_type=100,
            results=50,
        ),
        **_foreign_key_constraint("date_key", "dim_date"),
        **_foreign_key_constraint("establishment_key", "dim_establishment"),
        **_foreign_key_constraint("geography_key", "dim_geography"),
        **_foreign_key_constraint("facility_type_key", "dim_facility_type"),
    },
    "fact_violations": {
        **_row_constraints(
            "violation_id",
            "violation_code violation_description severity_tier severity_weight",
            violation_description=255,
            severity_tier=50,
        ),
        **_foreign_key_constraint("inspection_id", "fact_inspections"),
    },
}
CONSTRAINT_AUDIT = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) FILTER (broken) AS bad_rows
FROM (SELECT {failure_condition} AS broken FROM {table})"""
    for table, rules in _CONSTRAINT_CHECKS.items()
    for rule, failure_condition in rules.items()
)

_CODE_RANGES_BY_MEASURE = {
    "priority": "BETWEEN 1 AND 14",
    "serious": "BETWEEN 15 AND 29",
    "core": "NOT BETWEEN 1 AND 29",
    "total": "IS NOT NULL",
}
STORED_COUNT_AUDIT = "\nUNION ALL\n".join(
    f"""SELECT inspection_id, '{measure}' AS measure, {measure}_violations_count AS stored_count,
    count(*) FILTER (violation_code {code_predicate}) AS actual_count
FROM fact_inspections LEFT JOIN fact_violations USING (inspection_id)
GROUP BY ALL HAVING stored_count IS DISTINCT FROM actual_count"""
    for measure, code_predicate in _CODE_RANGES_BY_MEASURE.items()
)

TABLE_ROW_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{table.name}' AS table_name, count(*) AS row_count FROM {table.name}"
    for table in WAREHOUSE_TABLES
)

STAR_PREVIEW = ranked_top_n(
    """SELECT inspection_id, full_date AS inspection_date, dba_name AS establishment_name,
        standardized_category AS facility_type, street_address, zip_code, inspection_type, results,
        priority_violations_count, total_violations_count
    FROM fact_inspections JOIN dim_date USING (date_key) JOIN dim_establishment USING (establishment_key)
    JOIN dim_facility_type USING (facility_type_key) JOIN dim_geography USING (geography_key)""",
    "inspection_date DESC, inspection_id",
    5,
)


def _diff_fields_sql(left: str, right: str, extra_fields: str) -> str:
    fields = f"results is_failure priority_violations_count total_violations_count {extra_fields}".split()
    normalizers = {"results": "lower"}
    return "\nUNION ALL\n".join(
        f"""SELECT inspection_id, '{field}' AS field,
    {left}.{field}::VARCHAR AS {left}_value, {right}.{field}::VARCHAR AS {right}_value
FROM {left} JOIN {right} USING (inspection_id)
WHERE {normalizers.get(field, "")}({left}_value) IS DISTINCT FROM {normalizers.get(field, "")}({right}_value)"""
        for field in fields
    )


ROUTE_RECONCILIATION = f"""
WITH direct AS MATERIALIZED ({loads_sql.DIRECT_STAR_BUILD}),
    staged AS MATERIALIZED ({loads_sql.STAGED_ROUTE_END_TO_END})
{_diff_fields_sql("direct", "staged", "raw_name standardized_category zip_code")}
"""

IGNORED_CORRECTIONS = f"""
WITH stored AS (FROM fact_inspections), feed AS MATERIALIZED ({feed_sql.CLEAN_INSPECTIONS})
{_diff_fields_sql("stored", "feed", "date_key inspection_type")}
"""

PARSER_LOSS_REPORT = f"""
SELECT violation_code, sum(d)::BIGINT AS direct_citations, sum(s)::BIGINT AS staged_citations,
    sum(greatest(s - d, 0))::BIGINT AS lost_citations, sum(greatest(d - s, 0))::BIGINT AS extra_citations,
    count(*) FILTER (d <> s) AS affected_inspections
FROM (
    SELECT record_no, violation_code, coalesce(d, 0) AS d, coalesce(s, 0) AS s
    FROM (SELECT record_no, violation_code, count(*) AS d FROM ({feed_sql.PARSE_VIOLATIONS_DIRECT}) GROUP BY ALL)
    FULL JOIN (SELECT record_no, violation_code, count(*) AS s FROM ({feed_sql.PARSE_VIOLATIONS_STAGED}) GROUP BY ALL)
    USING (record_no, violation_code))
SEMI JOIN ({feed_sql.accepted()}) USING (record_no)
GROUP BY violation_code
"""
