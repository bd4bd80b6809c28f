"""Cross-check every named query against its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col

from platewatch.plans import feed, feed_sql, loads, loads_sql, streams, streams_sql
from platewatch.plans.catalog import discover_queries
from platewatch.schemas import DIM_ESTABLISHMENT, FACT_VIOLATIONS, KEYED_DIMENSIONS
from tests.support import assert_same_rows, get_cross_check_sql, run_sql, sorted_tuples

CROSS_CHECKED_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if get_cross_check_sql(query)
}


def assert_keys_above(keys, above=0):
    assert len(set(keys)) == len(keys)
    assert all(key > above for (key,) in keys)


def get_max_key(table, data_dir):
    return run_sql(f"SELECT greatest(max({table.key}), 0) FROM {table.name}", data_dir)[
        0
    ][0].as_py()


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Return a future for each selected query. Queries run concurrently because a single one leaves most cores idle."""

    def run_query(name):
        return CROSS_CHECKED_QUERIES[name](spark.newSession(), data_dir).toArrow()

    selected = {
        test.callspec.params["name"]
        for test in request.session.items
        if "results" in test.fixturenames
    }
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(run_query, name)
            for name in CROSS_CHECKED_QUERIES
            if name in selected
        }


@pytest.mark.parametrize("name", CROSS_CHECKED_QUERIES)
def test_query_matches_reference_sql(results, data_dir, name):
    assert_same_rows(
        results[name].result(),
        run_sql(get_cross_check_sql(CROSS_CHECKED_QUERIES[name]), data_dir),
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (feed.facility_type_dimension, feed_sql.FACILITY_TYPES_WITHOUT_KEYS),
        (feed.geography_dimension, feed_sql.GEOGRAPHIES_WITHOUT_KEYS),
        (feed.establishment_dimension, feed_sql.ESTABLISHMENTS_WITHOUT_KEYS),
    ],
    ids=["facility_types", "geographies", "establishments"],
)
def test_derived_dimension(spark, data_dir, query, statement):
    df = query(spark, data_dir)
    assert_same_rows(df.drop(df.columns[0]), run_sql(statement, data_dir))
    assert_keys_above(sorted_tuples(df, df.columns[0]))


def test_appended_dimension_keys(spark, data_dir):
    df = loads.append_dimension_keys(spark, data_dir)
    assert_same_rows(
        df.drop("surrogate_key"),
        run_sql(loads_sql.APPENDED_DIMENSIONS_WITHOUT_KEYS, data_dir),
    )
    for table in KEYED_DIMENSIONS:
        inserted_df = df.where(
            (col("table_name") == table.name) & col("stored_key").isNull()
        )
        assert_keys_above(
            sorted_tuples(inserted_df, "surrogate_key"),
            above=get_max_key(table, data_dir),
        )


def test_appended_violations(spark, data_dir):
    df = loads.append_violations(spark, data_dir)
    assert_same_rows(
        df.drop("violation_id"),
        run_sql(loads_sql.APPENDED_VIOLATIONS_WITHOUT_KEYS, data_dir),
    )
    assert_keys_above(
        sorted_tuples(df, "violation_id"), above=get_max_key(FACT_VIOLATIONS, data_dir)
    )


def test_upserted_establishments(spark, data_dir):
    df = loads.upsert_establishments(spark, data_dir)
    assert_same_rows(
        df.drop("establishment_key"),
        run_sql(loads_sql.UPSERTED_ESTABLISHMENTS_WITHOUT_KEYS, data_dir),
    )
    is_inserted = col("action") == "inserted"
    assert_keys_above(
        sorted_tuples(df.where(is_inserted), "establishment_key"),
        above=get_max_key(DIM_ESTABLISHMENT, data_dir),
    )
    assert_same_rows(
        df.where(~is_inserted).select(
            "establishment_key", "license_number", "dba_name"
        ),
        run_sql(
            "SELECT establishment_key, license_number, dba_name FROM dim_establishment",
            data_dir,
        ),
    )


def test_chronic_alerts(spark, data_dir):
    alerts = streams.stream_chronic_alerts(spark, data_dir)
    assert_same_rows(
        alerts.drop("inspection_id"),
        run_sql(streams_sql.ALERTED_ESTABLISHMENTS, data_dir),
    )
    failures = run_sql(
        """SELECT establishment_key, inspection_id FROM fact_inspections JOIN dim_date USING (date_key)
        WHERE is_failure = 1""",
        data_dir,
    )
    assert set(sorted_tuples(alerts, *failures.column_names)) <= {
        tuple(row.values()) for row in failures.to_pylist()
    }
