"""Tests for catalog tables: file layout, schema evolution, registration and crash recovery."""

import shutil
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col, lit, udf

from quotelake.sinks import tables
from quotelake.sinks.partitioned import write_partitioned
from quotelake.sinks.tables import Table
from tests.support import list_data_files, history, local_path, make_snapshot, values

SNAPSHOT_ROWS = [
    make_snapshot("b", "2026-01-01T10:00", symbol="B", price_usd=1.0),
    make_snapshot("a", "2026-01-01T11:00", symbol="Z", price_usd=2.0),
    make_snapshot("a", "2026-01-01T12:00", symbol="A", price_usd=3.0),
    make_snapshot("c", "2026-01-02T10:00", price_usd=4.0),
    make_snapshot("d", None, price_usd=5.0),
]


@pytest.fixture
def table(spark, lake):
    lake.history.append(history(spark, SNAPSHOT_ROWS))
    return lake.history


def read_prices(table):
    return [price for (price,) in values(table.read(), "price_usd")]


def test_table_requires_name_and_location(spark):
    for name, location in (("", "somewhere"), ("some_table", "")):
        with pytest.raises(ValueError, match="name and a location"):
            Table(spark, name, location)


def test_append_writes_one_sorted_file_per_partition(table):
    assert len(list_data_files(table.location)) == 3
    (partition_file,) = list_data_files(f"{table.location}/ingestion_date=2026-01-01")
    stored = pq.ParquetFile(partition_file).read(["id", "symbol"]).to_pydict()
    assert stored == {"id": ["a", "a", "b"], "symbol": ["A", "Z", "B"]}


def test_append_adds_columns_without_rewriting_existing_files(spark, table):
    files_before = list_data_files(table.location)
    new_df = (
        history(spark, SNAPSHOT_ROWS[:1]).drop("symbol").withColumn("tier", lit("gold"))
    )
    table.append(new_df.select(*reversed(new_df.columns)))
    assert files_before < list_data_files(table.location)
    assert values(table.read().filter("id = 'b'"), "symbol", "tier") == [
        (None, "gold"),
        ("B", None),
    ]


def test_append_rejects_column_type_change(spark, table):
    with pytest.raises(ValueError, match="other types"):
        table.append(history(spark, SNAPSHOT_ROWS).withColumn("rank", lit("first")))
    assert len(read_prices(table)) == len(SNAPSHOT_ROWS)


def test_append_rejects_conflicting_table_location(spark, lake, table):
    with pytest.raises(ValueError, match="already exists"):
        replace(table, location=lake.path("elsewhere")).append(
            history(spark, SNAPSHOT_ROWS)
        )


def test_new_catalog_registers_existing_files_with_merged_schema(spark, lake, table):
    table.append(history(spark, SNAPSHOT_ROWS[:1]).withColumn("tier", lit("gold")))
    reader, writer = (
        replace(table, name=lake.name(name)) for name in ("reader", "writer")
    )
    assert values(reader.read(), *table.read().columns) == values(table.read())
    writer.append(history(spark, SNAPSHOT_ROWS[3:4]))
    assert read_prices(writer) == [1.0, 1.0, 2.0, 3.0, 4.0, 4.0, 5.0]


def test_writes_register_partitions_without_full_partition_discovery(
    spark, table, monkeypatch
):
    monkeypatch.setattr(spark.catalog, "recoverPartitions", pytest.fail)
    table.append(history(spark, []))
    table.append(history(spark, [make_snapshot("e", "2026-01-05", price_usd=6.0)]))
    table.append_missing(
        history(spark, [make_snapshot("f", "2026-01-06", price_usd=7.0)]), ["id"]
    )
    table.replace_rows(
        history(spark, [make_snapshot("c", "2026-01-07", price_usd=8.0)]), ["id"]
    )
    assert read_prices(table) == [1.0, 2.0, 3.0, 5.0, 6.0, 7.0, 8.0]


def test_discovers_partitions_written_through_another_catalog(spark, lake, table):
    df = history(spark, [make_snapshot("e", "2026-01-05", price_usd=6.0)])
    replace(table, name=lake.name("other")).append(df)
    assert read_prices(table) == [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]
    table.append_missing(df, ["id"])
    assert read_prices(table) == [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]


def test_retry_is_idempotent_after_crash_before_partition_registration(
    spark, table, monkeypatch
):
    def write_then_fail(*args, **kwargs):
        write_partitioned(*args, **kwargs)
        raise OSError("killed")

    df = history(spark, [make_snapshot("e", "2026-01-05", price_usd=6.0)])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="killed"):
        patch.setattr(tables, "write_partitioned", write_then_fail)
        table.append_missing(df, ["id"])
    table.append_missing(df, ["id"])
    assert read_prices(table) == [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]


def test_registers_existing_table_with_only_null_partition(spark, lake):
    lake.history.append(history(spark, SNAPSHOT_ROWS[4:]))
    new_table = replace(lake.history, name=lake.name("adopted"))
    new_table.append(history(spark, SNAPSHOT_ROWS[:1]))
    assert read_prices(new_table) == [1.0, 5.0]


def test_append_ignores_orphaned_temporary_files(spark, table):
    root = local_path(table.location)
    partition = "ingestion_date=2026-01-02"
    shutil.copytree(
        root / partition,
        root / "_temporary/0/task_202601010000_0001_m_000000" / partition,
    )
    table.append(history(spark, SNAPSHOT_ROWS[:1]))
    assert read_prices(table) == [1.0, 1.0, 2.0, 3.0, 4.0, 5.0]


def test_append_missing_skips_existing_keys(spark, table):
    df = history(spark, [*SNAPSHOT_ROWS[3:], make_snapshot("e", None, price_usd=6.0)])
    for _ in range(2):
        table.append_missing(df, ["id", "ingestion_timestamp"])
    assert read_prices(table) == [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]


def test_replace_rows_can_empty_partition_without_rewriting_others(spark, table):
    unaffected_files = list_data_files(f"{table.location}/ingestion_date=2026-01-01")
    updated_rows = [make_snapshot(asset, "2026-01-03", price_usd=9.0) for asset in "cd"]
    table.replace_rows(history(spark, updated_rows), ["id"])
    assert read_prices(table) == [1.0, 2.0, 3.0, 9.0, 9.0]
    assert unaffected_files < list_data_files(table.location)
    assert not list((local_path(table.location) / ".staging").iterdir())


def test_replace_all_leaves_table_unchanged_when_input_evaluation_fails(table):
    failing_df = table.read().filter(assert_true(col("id") != "c").isNull())
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.replace_all(failing_df)
    assert table.prepare(failing_df.schema).count() == len(SNAPSHOT_ROWS)


def test_next_write_recovers_partition_lost_in_interrupted_replace(
    spark, table, monkeypatch
):
    def fail_during_commit(*args, **kwargs):
        # Simulate a lost partition: Spark ignores directories with a leading underscore.
        root = local_path(table.location)
        (root / "ingestion_date=2026-01-01").rename(root / "_lost")
        raise OSError("killed")

    correction_df = history(spark, [{**SNAPSHOT_ROWS[0], "price_usd": 7.0}])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="killed"):
        patch.setattr(tables, "write_partitioned", fail_during_commit)
        table.replace_rows(correction_df, ["id"])

    table.append(history(spark, [make_snapshot("e", "2026-01-01", price_usd=8.0)]))
    assert read_prices(table) == [2.0, 3.0, 4.0, 5.0, 7.0, 8.0]
    table.replace_rows(correction_df, ["id"])
    assert read_prices(table) == [2.0, 3.0, 4.0, 5.0, 7.0, 8.0]


def test_replace_rows_on_empty_table_evaluates_input_once(spark, lake):
    call_count = spark.sparkContext.accumulator(0)

    def count_calls(asset):
        call_count.add(1)
        return asset

    df = history(spark, SNAPSHOT_ROWS).withColumn(
        "id", udf(count_calls).asNondeterministic()("id")
    )
    lake.history.replace_rows(df.filter("id != ''"), ["id"])
    assert read_prices(lake.history) == [1.0, 2.0, 3.0, 4.0, 5.0]
    assert call_count.value == len(SNAPSHOT_ROWS)
