"""Tests for intermediate result storage, scan rebalancing and the CLI."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starsift import cli, session
from starsift.sources.folders import Folder
from tests.support import get_physical_plan


def test_intermediate_results_are_written_to_configured_dir(spark):
    shared_dir = spark.conf.get(session.SHARED_FOLDER_SETTING)
    assert Folder.scratch(spark, "test").path.startswith(shared_dir)
    materialized_df = session.materialize(spark.range(3, numPartitions=11))
    assert any(Path(shared_dir).rglob("part-00010")) and materialized_df.count() == 3


def test_shared_dir_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(session, "SHARED_FOLDER_SETTING", "a.setting.that.is.unset")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="all executors share"):
        session.get_shared_dir(spark)


@pytest.mark.parametrize(
    ("rows", "files", "is_spread"),
    [(10, 1, False), (200_000, 1, True), (200_000, None, False)],
)
def test_only_large_scans_with_low_parallelism_are_repartitioned(
    spark, tmp_path, monkeypatch, rows, files, is_spread
):
    monkeypatch.setattr(session, "SMALL_SCAN_BYTES_PER_CORE", 0)
    spark.range(rows, numPartitions=files).selectExpr(
        "xxhash64(id) AS value"
    ).write.parquet(f"{tmp_path}/table")
    assert (
        "Exchange"
        in get_physical_plan(
            session.rebalance_scan(spark.read.parquet(f"{tmp_path}/table"))
        )
    ) == is_spread


def test_every_job_has_a_command_with_help(capsys):
    parser = cli.build_parser()
    for name in cli.jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert f"usage: starsift {name}" in capsys.readouterr().out


def test_cli_prints_or_saves_result(spark, tables, tmp_path, capsys):
    tables.write(
        "review_store",
        [
            {"review_id": key, "asin": name}
            for key, name in enumerate(["amp", "amp", "mic"])
        ],
    )
    cli.main(["top_products", tables.path, "--count", "1"])
    assert "amp" in capsys.readouterr().out
    cli.main(["top_products", tables.path, "--save", str(tmp_path / "result")])
    assert pq.read_table(tmp_path / "result")["asin"].to_pylist() == ["amp", "mic"]
