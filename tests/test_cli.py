"""Test the CLI against the local filesystem. The truncated JSON file is synthetic."""

import json

import pytest

from quotelake import cli
from quotelake.lake import Lake
from quotelake.schemas import BULK_COLUMNS
from quotelake.streaming.quotes import price_alerts_table
from tests.support import list_data_files, history, make_snapshot, values


@pytest.fixture
def own_lake(spark, lake, tmp_path):
    return Lake.open(spark, str(tmp_path / "the lake's root"), f"{lake.database}_cli")


def run_cli(lake, *args):
    return cli.main([*map(str, args), "--lake", lake.root, "--database", lake.database])


def write_raw_file(base_dir, filename, price):
    path = base_dir / "raw/alpha/2026/04/01" / filename
    path.parent.mkdir(parents=True, exist_ok=True)
    document = {"data": [{"id": "alpha", "name": "Álpha", "priceUsd": price}]}
    path.write_text(
        json.dumps(document, indent=4, ensure_ascii=False), encoding="utf-8"
    )


def test_raw_files_are_ingested_once_and_can_be_backfilled(own_lake, tmp_path, capsys):
    def read_history_rows():
        return values(own_lake.history.read(), "asset_id_param", "name", "price_usd")

    write_raw_file(tmp_path, "one.json", "1")
    (tmp_path / "raw/cut.json").write_text('{"data": [')
    assert run_cli(own_lake, "ingest-raw", tmp_path / "raw") == 0
    write_raw_file(tmp_path, "two.json", "2")
    assert run_cli(own_lake, "ingest-raw", tmp_path / "raw") == 0
    assert read_history_rows() == [("alpha", "Álpha", 1.0), ("alpha", "Álpha", 2.0)]

    write_raw_file(tmp_path, "one.json", "3")
    assert run_cli(own_lake, "backfill", tmp_path / "raw") == 0
    assert read_history_rows() == [("alpha", "Álpha", 2.0), ("alpha", "Álpha", 3.0)]
    assert run_cli(own_lake, "check") == 0
    assert "latest_view_rows" in capsys.readouterr().out


def test_layers_load_into_single_history_table(own_lake, tmp_path):
    write_raw_file(tmp_path, "one.json", "1")
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv/one.csv").write_text(f"{','.join(BULK_COLUMNS)}\nbeta{',' * 14}\n")
    steps = [
        (("transform-raw", tmp_path / "raw"), 1),
        (("load-processed", own_lake.processed, "--mode", "merge"), 1),
        (("load-processed", own_lake.processed), 2),
        (("load-refined", tmp_path / "csv"), 2),
        (("export-refined", tmp_path / "export"), 2),
        (("unify",), 3),
        (("compact",), 2),
        (("thin",), 2),
    ]
    for args, expected_count in steps:
        assert run_cli(own_lake, *args) == 0
        assert own_lake.history.read().count() == expected_count
    assert list_data_files(tmp_path / "export")


def test_alerts_stream_reads_parquet_directory(spark, own_lake, tmp_path):
    own_lake.history.append(
        history(spark, [make_snapshot("a", "2026-01-01", price_usd=1.0)])
    )
    new_snapshots = [
        make_snapshot("a", "2026-01-02", price_usd=price) for price in (1.05, 2.0)
    ]
    history(spark, new_snapshots).write.parquet(str(tmp_path / "arriving"))
    assert run_cli(own_lake, "set-baselines") == 0
    assert run_cli(own_lake, "stream", "alerts", tmp_path / "arriving") == 0
    assert values(price_alerts_table(own_lake).read(), "price_ratio") == [(2.0,)]


def test_missing_api_key_returns_exit_code_one(own_lake, monkeypatch):
    monkeypatch.delenv(cli.API_KEY_ENV_VAR, raising=False)
    assert (
        run_cli(
            own_lake,
            "per-asset",
            "--assets",
            "alpha",
            "--base-url",
            "https://api.example",
        )
        == 1
    )


def test_queries_are_listed_and_run(spark, data_root, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "latest_view: Each asset's newest snapshot" in capsys.readouterr().out
    output_path = str(tmp_path / "result")
    assert (
        cli.main(
            [
                "query",
                "latest_counts",
                str(data_root / "sf0.001"),
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 1
