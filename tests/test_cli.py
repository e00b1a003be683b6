"""The command line runs a job and writes its result."""

from __future__ import annotations

from tidewater import cli


def test_run_writes_the_result(spark, sf001, scratch, capsys):
    assert cli.main(["list"]) == 0
    assert "token_top_k" in capsys.readouterr().out
    assert cli.main(["run", "token_top_k", "--tables", sf001, "--out", f"{scratch}/top"]) == 0
    got = spark.read.parquet(f"{scratch}/top")
    assert got.columns == ["rank", "token", "n"] and got.count() == 20
