"""DuckDB statements that cross-check the queries on partitioned and bucketed tables."""

from platewatch.plans import quality_sql

PARTITION_PROFILE = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, ((coalesce(inspection_id, 0) >> 24) & 4095)::INT AS id_block,
    count(*) AS row_count, min(inspection_id) AS lowest_id, max(inspection_id) AS highest_id
FROM {table} GROUP BY ALL"""
    for table in (
        "raw_inspections",
        "raw_violations",
        "fact_inspections",
        "fact_violations",
    )
)

BUCKETED_COUNT_AUDIT = quality_sql.STORED_COUNT_AUDIT
