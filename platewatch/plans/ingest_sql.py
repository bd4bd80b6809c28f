"""DuckDB reference SQL for cross-checking the ingest queries."""

from platewatch.plans.sql_fragments import total
from platewatch.schemas import FEED_FIELDS, WAREHOUSE_TABLES

VALID_RESPONSES = """
SELECT page_id, run_id, row_offset, row_limit, json_extract(document, '$[*]') AS items
FROM (SELECT DISTINCT *, try_cast(body AS JSON) AS document FROM feed_pages WHERE http_status = 200)
WHERE json_type(document) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
"""

_EXTRACTED_PAGES = f"""
WITH pages AS (
    SELECT * FROM ({VALID_RESPONSES}) QUALIFY page_id = min(page_id) OVER (PARTITION BY run_id, row_offset)
), checked AS (
    SELECT *, row_offset = coalesce(sum(len(items)) OVER earlier, 0)
        AND coalesce(bool_and(len(items) >= row_limit AND len(items) > 0) OVER earlier, true) AS follows
    FROM pages
    WINDOW earlier AS (PARTITION BY run_id ORDER BY row_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT * FROM checked QUALIFY bool_and(follows) OVER (PARTITION BY run_id ORDER BY row_offset)
"""


def records(responses_sql: str, key_columns: str) -> str:
    """Return SQL that unnests the given responses into one row per record."""
    field_exprs = ", ".join(f"item ->> '{field}' AS {field}" for field in FEED_FIELDS)
    return f"""
SELECT {key_columns}, item_no, {field_exprs}
FROM (SELECT {key_columns}, generate_subscripts(items, 1)::INT AS item_no, unnest(items) AS item FROM ({responses_sql}))
"""


FEED_PAGE_EXTRACT = records(_EXTRACTED_PAGES, "run_id, row_offset")

FEED_RUN_REPORT = f"""
SELECT run_id, pages_taken, records_taken,
    CASE WHEN finished THEN 'complete'
         WHEN EXISTS (FROM feed_pages p WHERE p.run_id = r.run_id AND p.row_offset = r.records_taken)
             AND pages_taken = (SELECT count(DISTINCT row_offset) FROM ({VALID_RESPONSES}) g
                                WHERE g.run_id = r.run_id AND g.row_offset <= r.records_taken) THEN 'error'
         ELSE 'missing_page' END AS ending
FROM (
    SELECT run_id, count(page_id) AS pages_taken, {total("len(items)")} AS records_taken,
        bool_or(len(items) < row_limit OR len(items) = 0) AS finished
    FROM (SELECT DISTINCT run_id FROM feed_pages) LEFT JOIN ({_EXTRACTED_PAGES}) USING (run_id) GROUP BY ALL) r
"""

RAW_LANDING_REPLAY = "SELECT * EXCLUDE (fetched_at) FROM inspection_feed"

WAREHOUSE_BOOTSTRAP = "\nUNION ALL\n".join(
    f"""SELECT '{table.name}' AS table_name, '{column}' AS column_name, {position} AS column_no,
    lower(typeof(min(#{position}))).replace('integer', 'int').replace('varchar', 'string') AS data_type,
    count(*) AS row_count, count("{column}") AS filled_rows FROM {table.name}"""
    for table in WAREHOUSE_TABLES
    for position, column in enumerate(table.columns, start=1)
)

RELATIONAL_EXPORT = f"""
SELECT f.*, count(violation_id) AS exported_violations, {total("length(inspector_comment)")} AS comment_chars
FROM fact_inspections f LEFT JOIN fact_violations v ON v.inspection_id = f.inspection_id GROUP BY ALL
"""

RELATIONAL_STAGING_SCAN = """
SELECT i.*, count(violation_id) AS staged_violations
FROM raw_inspections i LEFT JOIN raw_violations v ON v.inspection_id = i.inspection_id GROUP BY ALL
"""
