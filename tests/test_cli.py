"""The command line refreshes a store and runs a named job."""

from __future__ import annotations

from tests.edge_fixture import write_fixture
from tripmart.__main__ import main
from tripmart.plans.layers import Lakehouse


def test_refresh_command(spark, tmp_path, capsys):
    trips, zones = write_fixture(spark, str(tmp_path / "in"))
    root = str(tmp_path / "lake")
    assert main(["refresh", "--root", root, "--zones", zones, trips]) == 0
    assert "all succeeded" in capsys.readouterr().out
    assert Lakehouse(spark, root).silver_trips().count() == 13
    assert main(["reports", "--root", root]) == 0
    assert "published 12 reports" in capsys.readouterr().out


def test_job_command_writes_output(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    assert main(["job", "payment_mix", "--tables", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 6
