"""CLI tests using synthetic API responses and URLs."""

from dataclasses import replace

import pytest

from ledgerspark import cli
from ledgerspark.cli import main
from ledgerspark.sources.landing import land_responses
from ledgerspark.sources.rest import live_source
from ledgerspark.sources.warehouse import Warehouse
from tests import made_up
from tests.compare import collect_sorted_rows
from tests.test_refresh import make_response_log


@pytest.fixture
def root(spark, tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return made_up.write_data_dir(
        tmp_path / "inbox", {"api_pages": make_response_log()}
    )


@pytest.fixture
def pages(inbox):
    return f"{inbox}/api_pages.parquet"


def test_each_stage_runs_as_separate_command(spark, root, pages, tmp_path, capsys):
    assert main(["process", root]) == 1
    assert main(["ingest", root, "--responses", pages, "--years", "2024"]) == 0
    assert main(["process", root, "--stated-grain"]) == 0
    assert main(["validate", root]) == 0
    assert main(["transform", root]) == 1
    assert main(["transform", root, "--stated-grain"]) == 0
    assert main(["test", root]) == 0
    assert main(["rollback", root, "gold", "0"]) == 0
    assert main(["history", root, "gold"]) == 0
    assert "rollback" in capsys.readouterr().out

    select_clause = "SELECT fiscal_quarter_label, sum(net_cost_current_month) AS total"
    output_args = ["--output", str(tmp_path / "answer")]
    subquery = "(FROM marts.fct_revenue INTERSECT FROM marts_v0.fct_revenue)"
    assert (
        main(
            [
                "sql",
                root,
                f"{select_clause} FROM {subquery} GROUP BY 1",
                "--pin",
                "0",
                *output_args,
            ]
        )
        == 0
    )
    assert dict(collect_sorted_rows(spark.read.parquet(output_args[1]))) == {
        "FY2022-Q4": -3.25,
        "FY2023-Q4": 1200.5,
        "FY2024-Q2": 100,
        "FY2024-Q4": 1439,
    }


def test_refresh_resumes_after_custom_rule_failure(
    spark, root, pages, tmp_path, capsys
):
    landing_dir = str(tmp_path / "landing")
    rules_dir = str(tmp_path / "rules")
    land_responses(spark.read.parquet(pages), landing_dir)
    spark.sql(
        """SELECT 1L rule_id, 'revenues' statement_name, 'net_cost' checked_column,
        'between' check_type, 0L min_value, bigint(NULL) max_value"""
    ).write.parquet(rules_dir)
    command = ["refresh", root, "--landed", landing_dir, "--years", "2024"]
    assert main([*command, "--rules", rules_dir]) == 1
    assert main([*command, "--resume", "--test"]) == 1
    assert Warehouse(spark, root).gold().latest() is None
    assert main([*command, "--resume"]) == 0
    assert Warehouse(spark, root).gold().latest().labels == {"run": 1, "attempt": 3}

    assert main(["unused", root, "quality/gate_results", "--keep", "1"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 1
    assert main(["status", root]) == 0
    assert "1415.2500" in capsys.readouterr().out


def test_ingest_reads_services_from_csv(spark, root, tmp_path, monkeypatch):
    def echo_transport(url, timeout):
        return 200, f'{{"data": [{{"asked": "{url}"}}], "meta": {{"total-pages": 1}}}}'

    def fake_live_source(addresses, service):
        return live_source(addresses, replace(service, transport=echo_transport))

    monkeypatch.setattr(cli, "live_source", fake_live_source)
    services_csv = tmp_path / "services.csv"
    services_csv.write_text(
        "source_name,endpoint,url\neast,outlays,https://api.invalid/o\n"
    )
    ingest_args = ["--endpoints", "outlays", "--years", "2024", "--page-size", "7"]
    assert main(["ingest", root, "--services", str(services_csv), *ingest_args]) == 0
    (bronze_row,) = Warehouse(spark, root).bronze("outlays").read().collect()
    assert bronze_row["_source"] == "east"
    assert bronze_row.asked.startswith("https://api.invalid/o?")
    assert "size%5D=7&" in bronze_row.asked


def test_stream_reads_each_file_once(spark, root, inbox):
    for _ in range(2):
        assert main(["stream", root, "extract_progress", inbox]) == 0
    status_table = Warehouse(spark, root).table("quality", "extract_status")
    assert len(status_table.history()) == 1
    assert collect_sorted_rows(status_table.read(), "received_pages") == [
        (3,),
        (3,),
        (4,),
    ]


def test_builtin_query_writes_full_result(spark, inbox, tmp_path):
    output_dir = str(tmp_path / "answer")
    assert main(["query", "extract_completeness", inbox, "--output", output_dir]) == 0
    assert collect_sorted_rows(spark.read.parquet(output_dir), "record_count") == [
        (9,),
        (9,),
        (11,),
    ]
