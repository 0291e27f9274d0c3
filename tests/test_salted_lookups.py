"""Tests that a salted join's lookup side scales with the input rows, not the number of salts.

All API responses are synthetic.
"""

import pytest
from quotelake.streaming.ingest import load_raw_file_batch
from tests.support import FILES_SCHEMA, at, make_response_body, make_df

DAY = at("2026-04-01")
RESPONSE_ROW = {
    "response_id": 1,
    "run_id": 1,
    "attempt_no": 1,
    "asset_id_param": "a",
    "status": 200,
    "body": make_response_body({"id": "a"}),
    "fetched_at": DAY,
}


@pytest.fixture
def lookup_sizes(spark, monkeypatch):
    """Record the lookup-side row counts of all salted joins."""
    row_counts, df_class = set(), type(spark.range(0))
    original_join = df_class.join

    def join_spy(df, other, on=None, how=None):
        if "_salt" in other.columns:
            row_counts.add(other.count())
        return original_join(df, other, on, how)

    monkeypatch.setattr(df_class, "join", join_spy)
    return row_counts


def test_new_file_name_is_not_replicated_per_salt(spark, lake, lookup_sizes):
    file_row = {
        "file_path": "raw/a.json",
        "file_text": RESPONSE_ROW["body"],
        "modified_at": DAY,
    }
    load_raw_file_batch(make_df(spark, [file_row], FILES_SCHEMA), lake, 0)
    assert lake.history.read().count() == 1
    assert lookup_sizes == {1}
