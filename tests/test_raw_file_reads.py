"""Tests that raw file streaming scans existing history only once, to get its source file names.

All paths and API responses are synthetic.
"""

import pyarrow.parquet as pq

from quotelake.lake import Lake
from quotelake.queries import streams
from quotelake.schemas import HISTORY_SCHEMA
from quotelake.sinks.tables import Table
from quotelake.streaming import ingest
from tests.support import (
    FILES_SCHEMA,
    make_arrow_table,
    at,
    list_data_files,
    make_response_body,
    make_df,
    history,
    make_snapshot,
    values,
)
from tests.test_lake_upkeep import corrupt_files


def make_file_row(path, text, time="2026-04-01"):
    return {"file_path": path, "file_text": text, "modified_at": time and at(time)}


def test_history_is_not_reread_after_source_files_are_recorded(
    spark, lake, tmp_path, monkeypatch
):
    def append_and_corrupt_history(
        table, df, keys, original_append=Table.append_missing
    ):
        original_append(table, df, keys)
        if keys == ["source_file"]:
            # Skip files with the latest mtime: they are reread in case they arrived after the scan.
            mtimes = {
                p: p.stat().st_mtime_ns // 10**6
                for p in list_data_files(lake.history.location)
            }
            corrupt_files(
                [path for path, mtime in mtimes.items() if mtime < max(mtimes.values())]
            )

    existing_rows = [make_snapshot("a", "2026-01-02", source_file="old.json")]
    files = [
        make_file_row(f"raw/{name}.json", make_response_body({"id": name}))
        for name in ("old", "new")
    ]
    pq.write_table(
        make_arrow_table(existing_rows, HISTORY_SCHEMA),
        tmp_path / "asset_history.parquet",
    )
    pq.write_table(
        make_arrow_table(files, FILES_SCHEMA), tmp_path / "raw_files.parquet"
    )
    lake.history.append(history(spark, [make_snapshot("a", "2026-01-01")]))
    monkeypatch.setattr(Lake, "scratch", lambda _: lake)
    monkeypatch.setattr(Table, "append_missing", append_and_corrupt_history)
    assert values(streams.incremental_ingest(spark, str(tmp_path)), "id") == [("new",)]


def test_ingest_handles_empty_history_nulls_and_duplicates_without_data_loss(
    spark, lake
):
    first_batch = [
        make_file_row(
            "raw/a.json", make_response_body({"id": "a"}, {"id": "a"}, {}), time=None
        )
    ]
    ingest.load_raw_file_batch(make_df(spark, first_batch, FILES_SCHEMA), lake, 0)
    source_files = ("old.json", "old.json", "", None)
    lake.history.append(
        history(
            spark,
            [make_snapshot(None, None, source_file=name) for name in source_files],
        )
    )
    extra_files = [
        make_file_row(path, make_response_body({"id": "b"}))
        for path in ("raw/old.json", "raw/b.json", None)
    ]
    second_batch = [
        *first_batch,
        *extra_files,
        make_file_row("raw/empty.json", ""),
        make_file_row("raw/null.json", None),
    ]
    ingest.load_raw_file_batch(make_df(spark, second_batch, FILES_SCHEMA), lake, 1)
    assert values(ingest.read_ingested_raw_rows(lake), "id") == [
        (None,),
        ("a",),
        ("a",),
        ("b",),
    ]
