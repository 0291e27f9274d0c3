"""Tests that executors, not the driver, list, add and read files in layers with many files.

All API responses are synthetic.
"""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader
from quotelake.folders import Folder
from quotelake.plans.layers import compact_layers
from quotelake.plans.maintenance import replay_archive
from quotelake.sources.files import read_text_files
from tests.support import (
    RESPONSES_SCHEMA,
    at,
    make_response_body,
    make_df,
    values,
)

ASSET_IDS = ("007", "A/b ç", "c")
SPECIAL_CHARS_NAME = '#"é🚀",\r\n\\ \0 '


def make_responses(spark, first_id=0, schema=RESPONSES_SCHEMA):
    """Build a DataFrame with one API response per asset per day, for two days."""
    rows = [
        {
            "response_id": first_id + i,
            "run_id": 1,
            "attempt_no": 1,
            "asset_id_param": asset_id,
            "status": 200,
            "body": make_response_body({"id": asset_id, "name": SPECIAL_CHARS_NAME})
            + "\r\n",
            "fetched_at": at(f"2026-04-0{1 + i % 2}T00:00:00.000001"),
        }
        for i, asset_id in enumerate(ASSET_IDS * 2)
    ]
    return make_df(spark, rows, schema)


@pytest.fixture
def listed_by_driver(monkeypatch):
    """Record the files in asset partitions that DataFrameReader lists on the driver."""
    listed_paths = set()

    def make_spy(read):
        def read_spy(*args, **kwargs):
            df = read(*args, **kwargs)
            listed_paths.update(path for path in df.inputFiles() if "asset=" in path)
            return df

        return read_spy

    for method in ("load", "json", "parquet"):
        monkeypatch.setattr(
            DataFrameReader, method, make_spy(getattr(DataFrameReader, method))
        )
    return listed_paths


def disable_mounted_path(monkeypatch):
    monkeypatch.setattr(Folder, "mounted_path", None)


def test_distributed_listing_matches_spark_reader(
    spark, tmp_path, listed_by_driver, monkeypatch
):
    paths = (
        "a.json",
        "asset=b/c/d é%20.json",
        "e.csv",
        "_f.json",
        ".g/h.json",
        "_i=j/k.json",
    )
    for path in paths:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        # The last byte is invalid UTF-8 on purpose.
        (tmp_path / path).write_bytes(SPECIAL_CHARS_NAME.encode() + b"\xff")
    (tmp_path / "empty.json").touch()
    distributed_rows = values(read_text_files(spark, str(tmp_path), "*.json"))
    assert distributed_rows and not listed_by_driver
    disable_mounted_path(monkeypatch)
    assert distributed_rows == values(read_text_files(spark, str(tmp_path), "*.json"))


def raw_files(spark):
    path_expr = (
        "format_string('raw/%d/2026/04/01/quotes.json', response_id) AS file_path"
    )
    return make_responses(spark).selectExpr(
        path_expr, "body AS file_text", "fetched_at AS modified_at"
    )
