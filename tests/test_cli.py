"""The command line runs a job and writes its result."""

import pytest

from canvass import cli


def test_cli_lists_every_job():
    assert {"call_list", "build_leads", "daily_lead_run", "stream_new_places"} <= set(cli.JOB_NAMES)


def test_cli_writes_parquet(spark, sf_dir, tmp_path):
    out = str(tmp_path / "calls")
    assert cli.main(["call_list", sf_dir, "--out", out], spark=spark) == 0
    written = spark.read.parquet(out)
    assert written.columns[0] == "rank" and written.count() > 0


def test_cli_needs_an_output_folder():
    with pytest.raises(SystemExit):
        cli.parse_args(["call_list", "/data"])
