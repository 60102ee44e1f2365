"""Test the CLI in-process, using the shared test Spark session."""

import pytest

from platewatch.cli import main
from platewatch.plans.catalog import discover_queries
from tests.support import get_sample_dir


def test_every_query_is_listed_with_a_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.partition(": ")[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_query_writes_parquet_output(spark, tmp_path):
    main(
        [
            "query",
            "top_violations",
            "--data",
            get_sample_dir("sf0.001"),
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 20


def test_jobs_share_a_persistent_warehouse(spark, tmp_path, capsys):
    def run_cli(command: str, *args: str) -> str:
        main(
            [
                command,
                "--data",
                get_sample_dir("sf0.001"),
                "--warehouse",
                str(tmp_path),
                *args,
            ]
        )
        return capsys.readouterr().out

    total_violations_sql = "SELECT sum(violation_count) FROM violation_code_count"
    before = run_cli("sql", total_violations_sql)
    run_cli("clean")
    run_cli("load")
    assert run_cli("sql", total_violations_sql) != before
    assert (
        spark.read.csv(run_cli("slice", "--code", "38").strip(), header=True).count()
        > 0
    )
    run_cli("lookup-list")
    assert "search_text" in run_cli("lookup-list", "--batch", "0")
    with pytest.raises(SystemExit, match="1"):
        run_cli("ingest", "--dates", "yesterday")
    assert "not a date in the form yyyy-MM-dd" in capsys.readouterr().err
