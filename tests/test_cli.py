"""The command line lists jobs and runs one."""

from __future__ import annotations

from tickmetrics.__main__ import jobs, main


def test_every_job_is_listed():
    names = set(jobs())
    assert {"trade_bars", "metric_series", "market_changes", "stream_trade_metrics", "scan_metric"} <= names
    assert "default_now" not in names


def test_list_prints_every_job(capsys):
    assert main(["--list"]) == 0
    printed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert printed == set(jobs())


def test_runs_a_job_to_an_output(spark, sf001, tmp_path):
    out = str(tmp_path / "changes")
    assert main(["market_changes", sf001, "--param", "interval=15m", "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["symbol", "price_change", "volume_change"]
