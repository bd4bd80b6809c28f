"""Tests for warehouse storage, scratch directories, the landing zone and JDBC databases."""

import json
from datetime import date
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id, udf

from platewatch import files
from platewatch.operators.cleaning import clean_inspections
from platewatch.schemas import (
    DIM_DATE,
    DIM_GEOGRAPHY,
    FACT_INSPECTIONS,
    INSPECTION_FEED,
    RAW_VIOLATIONS,
    WAREHOUSE_TABLES,
)
from platewatch.session import settings
from platewatch.sources.jdbc import Database
from platewatch.sources.landing import LandingZone, read_exported_arrays
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    date_row,
    make_feed,
    make_df,
    sorted_tuples,
)


def make_stub_session(master, **conf):
    """Return a minimal SparkSession stub with the given master URL and configuration."""
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_create_writes_empty_tables_with_declared_schema(warehouse):
    warehouse.create(WAREHOUSE_TABLES)
    for table in WAREHOUSE_TABLES:
        stored_df = warehouse.read_as_stored(table.name)
        assert stored_df.schema == table.schema and stored_df.isEmpty()


def test_defaults_apply_only_to_omitted_columns(spark, warehouse):
    warehouse.append(
        DIM_GEOGRAPHY, spark.sql("SELECT 1 AS geography_key, NULL AS city")
    )
    warehouse.append(
        FACT_INSPECTIONS,
        spark.sql("SELECT 1 AS inspection_id, NULL AS core_violations_count"),
    )
    assert sorted_tuples(warehouse.read(DIM_GEOGRAPHY), "city", "state") == [
        (None, "IL")
    ]
    assert sorted_tuples(
        warehouse.read(FACT_INSPECTIONS), *FACT_INSPECTIONS.columns[-6:]
    ) == [(0, 0, None, 0, None, 0)]


def test_registered_tables_apply_defaults_on_sql_insert(spark, warehouse):
    for key in (1, 2):
        warehouse.create([DIM_GEOGRAPHY])
        warehouse.register("city_food", [DIM_GEOGRAPHY])
        spark.sql(
            f"INSERT INTO city_food.dim_geography (geography_key, state) VALUES ({key}, NULL)"
        )
    expected = [(1, "CHICAGO", None), (2, "CHICAGO", None)]
    assert (
        sorted_tuples(
            spark.table("city_food.dim_geography"), "geography_key", "city", "state"
        )
        == expected
    )
    assert (
        sorted_tuples(warehouse.read(DIM_GEOGRAPHY), "geography_key", "city", "state")
        == expected
    )


def test_append_does_not_commit_temp_files_from_killed_job(spark, warehouse):
    stale_task_dir = Path(
        warehouse.path(FACT_INSPECTIONS.name),
        "_temporary",
        "0",
        "task_202501010000_0001_m_000000",
    )
    stale_task_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table(FACT_INSPECTIONS, [{"inspection_id": 1}]),
        stale_task_dir / "part-0.parquet",
    )
    warehouse.append(
        FACT_INSPECTIONS, make_df(spark, FACT_INSPECTIONS, [{"inspection_id": 1}])
    )
    assert warehouse.read(FACT_INSPECTIONS).count() == 1


def test_streaming_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.stream(INSPECTION_FEED)


def test_cluster_requires_shared_checkpoint_dir_and_rejects_embedded_database():
    assert files.new_checkpoint_path(
        make_stub_session("yarn", **{"spark.checkpoint.dir": "/shared/"}), "x"
    ).startswith("/shared/plate")
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            files.new_checkpoint_path(make_stub_session(master), "x")
        with pytest.raises(RuntimeError, match="embedded"):
            Database.from_session(make_stub_session(master))


def test_scratch_removes_only_its_own_directory(spark):
    other_scratch_df = files.Scratch(spark, "test").keep(spark.range(3))
    with files.Scratch(spark, "test") as scratch:
        scratch_file = Path(urlparse(scratch.keep(spark.range(3)).inputFiles()[0]).path)
        assert scratch_file.exists()
    assert not scratch_file.exists()
    assert other_scratch_df.count() == 3


def test_landing_overwrites_raw_data_unless_batch_is_empty(spark, tmp_path):
    landing = LandingZone(spark, tmp_path)
    # Synthetic text with characters that require JSON escaping.
    special_chars = ' a\r\n"b"\\ \u2028\0🍜 '
    edge_case_feed = make_feed(
        spark,
        {
            "inspection_id": "007",
            "zip": "",
            "violations": special_chars,
            "risk": "null",
        },
        {},
    )
    assert landing.land(make_feed(spark, {"inspection_id": "1"}))
    assert landing.land(edge_case_feed)
    assert not landing.land(make_feed(spark))
    assert_same_rows(landing.replay(INSPECTION_FEED.schema), edge_case_feed)


def test_failed_overwrite_preserves_previous_data(spark, warehouse):
    landing = LandingZone(spark, warehouse.location)
    valid_df = spark.range(3)
    for overwrite in (partial(warehouse.replace, "mart"), landing.land):
        overwrite(spark.range(1))
        overwrite(valid_df)
        with pytest.raises(Exception, match="broken"):
            overwrite(valid_df.where("raise_error('broken') IS NULL"))
    assert (
        sorted_tuples(warehouse.read_as_stored("mart"))
        == sorted_tuples(landing.replay(valid_df.schema))
        == sorted_tuples(valid_df)
    )


def test_exported_json_arrays_load_as_feed(spark, tmp_path):
    records = [{"inspection_id": 12, "dba_name": "shop", "location": {"x": 1}}] * 2 + [
        {"inspection_id": "13"}
    ]
    (tmp_path / "export.json").write_text(json.dumps(records, indent=2))
    cleaned_df = clean_inspections(
        read_exported_arrays(spark, tmp_path / "export.json")
    )
    assert sorted_tuples(cleaned_df, "inspection_id", "dba_name") == [
        (12, "SHOP"),
        (13, "UNKNOWN"),
    ]


@pytest.fixture
def citations(spark):
    rows = [{"violation_id": 10**i, "inspection_id": i % 3 or None} for i in range(12)]
    return make_df(spark, RAW_VIOLATIONS, rows)


def test_database_append_inserts_only_missing_rows(spark, citations):
    database = Database.from_session(spark)
    for df in (citations.where("violation_id < 1000"), citations, citations):
        database.append(RAW_VIOLATIONS, df, batch_rows=5)
    for partition_column in ("violation_id", "inspection_id"):
        assert_same_rows(
            database.read_table(RAW_VIOLATIONS.name, partition_column), citations
        )


def test_database_read_balances_partitions_with_sparse_keys(spark, citations):
    database = Database(spark, Database.from_session(spark).url, connections=4)
    database.append(RAW_VIOLATIONS, citations)
    assert (
        sorted_tuples(
            database.read(RAW_VIOLATIONS).groupBy(spark_partition_id()).count(), "count"
        )
        == [(3,)] * 4
    )


def test_database_replace_is_atomic(spark, citations):
    database = Database.from_session(spark)
    subset_df = citations.where("violation_id < 1000").fillna("é ", "severity_tier")
    for df in (citations, subset_df):
        database.replace(RAW_VIOLATIONS, df, ["inspection_id", "severity_tier"])
    with pytest.raises(Exception, match="no_such_column"):
        database.replace(RAW_VIOLATIONS, citations, ["no_such_column"])
    assert_same_rows(database.read(RAW_VIOLATIONS), subset_df)
    index_query = "SELECT tablename FROM sys.systables NATURAL JOIN sys.sysconglomerates WHERE isindex AND tabletype = 'T'"
    assert sorted_tuples(database.read_query(index_query)) == [("RAW_VIOLATIONS",)] * 3


def test_copy_into_casts_column_types_and_is_idempotent(spark, warehouse):
    dim_date_row = date_row(date(2024, 3, 2))
    type_overrides = {
        "date_key": col("date_key").cast("int"),
        "is_weekend": col("is_weekend") == 1,
    }
    database = Database.from_session(spark)
    database.append(
        DIM_DATE, make_df(spark, DIM_DATE, [dim_date_row]).withColumns(type_overrides)
    )
    for _ in range(2):
        database.copy_into(warehouse, [DIM_DATE])
    assert sorted_tuples(warehouse.read(DIM_DATE)) == [tuple(dim_date_row.values())]


def test_database_append_recovers_from_task_failure(spark, citations, tmp_path):
    marker = tmp_path / "failed"

    @udf("bigint")
    def fail_once(key):
        if key == 10**11 and not marker.exists():
            marker.touch()
            raise ConnectionError("lost")
        return key

    database = Database.from_session(spark)
    database.append(
        RAW_VIOLATIONS, citations.withColumn("violation_id", fail_once("violation_id"))
    )
    assert marker.exists()
    assert_same_rows(
        database.read_query(f"SELECT * FROM {RAW_VIOLATIONS.name}"), citations
    )


@pytest.fixture
def fetched(monkeypatch):
    """Record each database read as (table or query, rows at the time of the read)."""
    reads, original_read = [], Database._read

    def spy_read(self, source, ranges=()):
        df = original_read(self, source, ranges)
        reads.append((source, df.collect()))
        return df

    monkeypatch.setattr(Database, "_read", spy_read)
    return reads


def test_repeated_export_fetches_only_keys_missing_from_database(
    spark, citations, fetched
):
    database = Database(spark, Database.from_session(spark).url, connections=1)
    for df in (citations.where("violation_id > 10"), citations, citations):
        database.append(RAW_VIOLATIONS, df)
    assert [sorted(map(tuple, rows)) for _, rows in fetched] == [[(1,), (10,)], []]
    assert_same_rows(database.read(RAW_VIOLATIONS), citations)
    tables_df = database.read_query(
        "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    )
    assert sorted_tuples(tables_df) == [("RAW_VIOLATIONS",)]


def test_partition_ranges_are_planned_from_pushed_down_counts(spark, fetched):
    keys = [-(2**63), -1, *range(7, 4_000), *range(2**62, 2**62 + 4_000), 2**63 - 1]
    database = Database(spark, Database.from_session(spark).url, connections=4)
    database.append(
        RAW_VIOLATIONS,
        make_df(spark, RAW_VIOLATIONS, ({"violation_id": key} for key in keys)),
    )
    ranges = database.ranges(RAW_VIOLATIONS.name, "violation_id")
    assert (
        all("COUNT(" in source for source, _ in fetched)
        and sum(len(rows) for _, rows in fetched) < len(keys) / 8
    )

    df = database.read_query(f"SELECT * FROM {RAW_VIOLATIONS.name}", ranges)
    partition_sizes = [
        size
        for (size,) in sorted_tuples(df.groupBy(spark_partition_id()).count(), "count")
    ]
    assert sum(partition_sizes) == len(keys) and partition_sizes == pytest.approx(
        [len(keys) / 4] * 4, rel=1 / 8
    )


def test_import_scans_all_keys_but_fetches_full_rows_only_for_ranges_with_missing_keys(
    spark, warehouse, monkeypatch
):
    database = Database.from_session(spark)
    keys = [*range(1, 3_000), 50_001, 50_002]
    df = make_df(
        spark,
        RAW_VIOLATIONS,
        ({"violation_id": key, "inspector_comment": "DRY"} for key in keys),
    )
    database.append(RAW_VIOLATIONS, df)
    warehouse.append(RAW_VIOLATIONS, df.where("violation_id < 50000"))

    def with_scan_metrics(write):
        def wrapper(*args):
            with settings(spark, {"spark.sql.adaptive.enabled": False}):
                (written_df := args[-1].select("*")).collect()
            leaves = written_df._jdf.queryExecution().executedPlan().collectLeaves()
            for scan in map(leaves.apply, range(leaves.size())):
                if "JDBC" in scan.nodeName():
                    scan_metrics.append(
                        (
                            scan.output().size(),
                            scan.metrics().apply("numOutputRows").value(),
                        )
                    )
            return write(*args)

        return wrapper

    scan_metrics = []
    monkeypatch.setattr(files.Scratch, "keep", with_scan_metrics(files.Scratch.keep))
    monkeypatch.setattr(warehouse, "append", with_scan_metrics(warehouse.append))
    assert [
        database.copy_into(warehouse, [RAW_VIOLATIONS])["raw_violations"]
        for _ in range(2)
    ] == [2, 0]
    assert scan_metrics == [
        (1, len(keys)),
        (len(RAW_VIOLATIONS.columns), 2),
        (1, len(keys)),
    ]
    assert_same_rows(warehouse.read(RAW_VIOLATIONS), df)
