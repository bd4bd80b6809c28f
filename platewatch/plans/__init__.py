"""Named, ready-to-run queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

The data directory is never modified. A query that runs a write job points it at a sandbox under
``spark.checkpoint.dir`` and returns the job's output, so the query acts as a dry run of that job.

Each module has a companion ``<module>_sql`` with the equivalent DuckDB SQL. The tests compare their results.
"""
