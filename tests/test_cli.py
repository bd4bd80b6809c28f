"""End-to-end tests for the CLI commands, invoked through ``cli.main``."""

import json
from datetime import date
from pathlib import Path

import pytest

from platewatch import cli
from platewatch.jobs.loading import load_feed
from platewatch.plans import loads_sql, reports_sql, streams_sql
from platewatch.schemas import (
    FACT_INSPECTIONS,
    FACT_TABLES,
    FACT_VIOLATIONS,
    INSPECTION_FEED,
    RAW_INSPECTIONS,
    STAGING_TABLES,
)
from platewatch.sources.jdbc import Database
from platewatch.sources.layout import PARTITIONED, Layout
from platewatch.sources.warehouse import Warehouse
from platewatch.streaming.monthly import MonthlyFailuresJob
from tests.support import assert_same_rows, make_feed, run_sql, sorted_tuples


def test_direct_pipeline_then_sql_on_mart_and_views(warehouse, hostile_dir, capsys):
    cli.main(["direct", hostile_dir, warehouse.location, "--as-of", "2026-01-01"])
    stdout = capsys.readouterr().out
    assert all(
        title in stdout
        for title in ("Extracted", "Overdue breakdown", "Offenders", "Months")
    )

    statement = """SELECT concat('unmatched: ', count(*)) FROM (
        TABLE analytics_establishment_risk_mart EXCEPT TABLE vw_establishment_risk_mart)"""
    cli.main(["sql", warehouse.location, statement])
    assert "unmatched: 0" in capsys.readouterr().out


def test_staged_pipeline_with_download_limit(spark, warehouse, tmp_path, monkeypatch):
    def fetch_unbounded_feed(offset, limit):
        return 200, json.dumps([{"inspection_id": offset + i} for i in range(limit)])

    monkeypatch.setattr(cli, "http_transport", lambda url: fetch_unbounded_feed)
    staging = Warehouse(spark, tmp_path / "staging")
    cli.main(
        ["stage", "https://feed.example/query.json", staging.location, "--limit", "3"]
    )
    cli.main(["build-star", staging.location, warehouse.location])
    assert staging.read(RAW_INSPECTIONS).count() == 3
    assert sorted_tuples(
        warehouse.read(FACT_INSPECTIONS), "inspection_id", "results"
    ) == [(n, "Pass") for n in range(3)]


def test_database_export_import_round_trip(spark, warehouse, hostile_dir):
    url = Database.from_session(spark).url
    cli.main(["export-database", hostile_dir, url, "--tables", "staging"])
    cli.main(["import-database", url, warehouse.location, "--tables", "staging"])
    for table in STAGING_TABLES:
        assert_same_rows(
            warehouse.read(table), Warehouse(spark, hostile_dir).read(table)
        )


def test_stream_respects_max_files_per_trigger(spark, warehouse, tmp_path, hostile_dir):
    source = Warehouse(spark, tmp_path / "inbox")
    source.append(
        INSPECTION_FEED,
        Warehouse(spark, hostile_dir).read(INSPECTION_FEED).repartition(4),
    )
    cli.main(
        ["stream", "months", source.location, warehouse.location, "--max-files", "2"]
    )
    commits = Path(warehouse.location).glob(
        "checkpoints/monthly_failures/commits/[0-9]*"
    )
    assert sorted(commit.name for commit in commits) == ["0", "1"]
    assert_same_rows(
        MonthlyFailuresJob(warehouse).months(),
        run_sql(streams_sql.STREAM_MONTHLY_FAILURES, hostile_dir),
    )


def test_land_finish_and_load_download(spark, warehouse, tmp_path, capsys):
    source = Warehouse(spark, tmp_path / "source")
    landing_dir = str(tmp_path / "inbox")
    source.append(
        INSPECTION_FEED,
        make_feed(spark, {"inspection_id": "1"}, {"inspection_id": "2"}),
    )
    cli.main(["land", source.location, landing_dir])
    cli.main(["load-finished", landing_dir, warehouse.location])
    assert "landing" in capsys.readouterr().out
    cli.main(["finish", landing_dir, "1", "2"])
    cli.main(["stream", "downloads", landing_dir, warehouse.location])
    assert sorted_tuples(warehouse.read(FACT_INSPECTIONS), "inspection_id") == [
        (1,),
        (2,),
    ]


def test_compact_to_new_layout_then_delete_voided_in_place(
    spark, warehouse, hostile_dir
):
    cli.main(["init", warehouse.location])
    assert warehouse.layout(FACT_VIOLATIONS) == PARTITIONED
    warehouse.copy_from(Warehouse(spark, hostile_dir), FACT_TABLES)
    cli.main(
        [
            "compact",
            warehouse.location,
            "--tables",
            "star",
            "--layout",
            "flat",
            "--buckets",
            "3",
        ]
    )
    cli.main(["delete-voided", warehouse.location, "--requests", hostile_dir])

    assert warehouse.layout(FACT_VIOLATIONS) == Layout(buckets=3)
    remaining_sql = f"SELECT row_id AS violation_id FROM ({loads_sql.CASCADE_DELETE}) WHERE table_name = 'fact_violations'"
    assert_same_rows(
        warehouse.read(FACT_VIOLATIONS).select("violation_id"),
        run_sql(remaining_sql, hostile_dir),
    )


def test_named_query_writes_parquet_output(spark, hostile_dir, tmp_path):
    cli.main(
        ["query", "monthly_trend", hostile_dir, "--output", str(tmp_path / "trend")]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "trend")),
        run_sql(reports_sql.MONTHLY_TREND, hostile_dir),
    )


def test_named_query_as_of_date_defaults_to_today(spark, warehouse, tmp_path):
    inspection = {
        "inspection_id": "1",
        "inspection_date": "2024-01-02",
        "risk": "High",
        "results": "Pass",
    }
    load_feed(make_feed(spark, inspection), warehouse)

    def get_days_since_inspection(output, *options):
        cli.main(
            [
                "query",
                "overdue_inspections",
                warehouse.location,
                "--output",
                str(tmp_path / output),
                *options,
            ]
        )
        return (
            spark.read.parquet(str(tmp_path / output))
            .first()
            .days_since_last_inspection
        )

    assert get_days_since_inspection("then", "--as-of", "2024-01-12") == 10
    assert get_days_since_inspection("now") == pytest.approx(
        (date.today() - date(2024, 1, 2)).days, abs=1
    )


@pytest.mark.parametrize(
    ("command", "written"),
    [
        (["load"], "fact_violations"),
        (["backfill"], "fact_inspections"),
        (["stream", "alerts"], "chronic_alerts"),
    ],
    ids=lambda value: value[0] if isinstance(value, list) else "",
)
def test_commands_write_to_target_table(warehouse, hostile_dir, command, written):
    cli.main([*command, hostile_dir, warehouse.location])
    assert not warehouse.read_as_stored(written).isEmpty()
