"""Streaming ingestion of raw files, service responses and processed snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, isnull
from pyspark.sql.streaming import StreamingQuery

from quotelake.folders import Folder
from quotelake.functions.envelope import successful_response_body, reject_reason
from quotelake.functions.text import base_name
from quotelake.functions.times import utc_date
from quotelake.lake import Lake
from quotelake.operators.joins import not_yet_stored, salted_join
from quotelake.operators.records import (
    parse_raw_files,
    responses_to_documents,
    extract_typed_records,
    with_records,
)
from quotelake.operators.snapshots import (
    FINGERPRINT_COLUMNS,
    with_fingerprint,
    with_ingestion_metadata,
    replace_nan_with_null,
)
from quotelake.plans.quarantine import quarantine_raw_files, quarantine_responses
from quotelake.schemas import LINEAGE_COLUMNS, RAW_PATH, RECORD_NO, RESPONSE_ID
from quotelake.session import cached, materialized
from quotelake.sinks.tables import Table, file_modification_time, id_bucket
from quotelake.sources.service import deduplicate_responses
from quotelake.streaming.runner import start

_NAME_BUCKETS = 32


def ingest_raw_files(
    raw_files: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Append each incoming raw file to history exactly once.

    Replayed rows are deduplicated on RAW_PATH and RECORD_NO. A file is skipped if another job has
    loaded a file with the same base name, since those jobs do not record the full path.
    """
    return start(raw_files, load_raw_file_batch, lake, "raw_files", every)


def load_raw_file_batch(raw_files: DataFrame, lake: Lake, batch_id: int) -> None:
    """Process one micro-batch of `ingest_raw_files`."""

    def build_history_rows(parsed_df: DataFrame) -> DataFrame:
        records_df = extract_typed_records(
            parsed_df.select(*LINEAGE_COLUMNS, "file_path", "records")
        )
        key_renames = {"file_path": RAW_PATH, "record_no": RECORD_NO}
        return with_ingestion_metadata(records_df).withColumnsRenamed(key_renames)

    history_df = lake.history.prepare(
        build_history_rows(parse_raw_files(raw_files)).schema
    )
    ledger = _update_name_ledger(history_df, lake)
    files_df = raw_files.withColumn("source_file", base_name("file_path"))
    names_df = files_df.select("source_file", _name_bucket()).distinct()
    loaded_names_df = ledger.read().filter(
        ledger.within(ledger.partitions_of(names_df))
    )
    with materialized(
        not_yet_stored(names_df, loaded_names_df, ["source_file"])
    ) as new_names_df:
        new_files_df = salted_join(
            files_df, new_names_df, ["source_file"], "left_semi", "file_path"
        )
        with cached(parse_raw_files(new_files_df)) as parsed_df:
            quarantine_raw_files(parsed_df, lake)
            lake.history.append_missing(
                build_history_rows(parsed_df), [RAW_PATH, RECORD_NO]
            )


def read_ingested_raw_rows(lake: Lake) -> DataFrame:
    """Read the history rows with a RAW_PATH written since `ingest_raw_files` first ran.

    The ledger's earliest watermark precedes the stream's first write, so older files are skipped.
    """
    first_watermark = min(map(int, _ledger_watermarks_folder(lake).names()), default=0)
    return lake.history.read().filter(
        (file_modification_time() >= first_watermark) & isnotnull(RAW_PATH)
    )


def _ledger_watermarks_folder(lake: Lake) -> Folder:
    """Return the directory holding the ledger's watermarks.

    Each is named after the latest `file_modification_time` in history before a batch, or 0 if
    history was empty.
    """
    return Folder(lake.spark, lake.path("checkpoints/loaded_file_names"))


def _name_bucket() -> Column:
    return id_bucket("source_file", _NAME_BUCKETS).alias("bucket")


def _update_name_ledger(history_df: DataFrame, lake: Lake) -> Table:
    """Update the ledger of base names loaded by other jobs, scanning only new history files."""
    ledger = lake.table("loaded_file_names", "bucket", "source_file")
    watermarks_dir = _ledger_watermarks_folder(lake)
    watermark = max(map(int, watermarks_dir.names()), default=0)
    changed_partitions = lake.history.partitions_written_since(watermark)
    new_rows_df = history_df.filter(
        lake.history.within(changed_partitions)
        & (file_modification_time() >= watermark)
    )
    names_df = (
        new_rows_df.filter(isnull(RAW_PATH))
        .select("source_file", _name_bucket())
        .dropna()
    )
    ledger.append_missing(names_df.distinct(), ["source_file"])
    watermarks_dir.mark(str(max(changed_partitions.values(), default=watermark)))
    return ledger


def response_log_table(lake: Lake) -> Table:
    """Return the table that archives every streamed response unmodified."""
    return lake.table("response_log", "received_on", "asset_id_param")


def ingest_responses(
    responses: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Archive each per-asset response once, then route it to history or quarantine.

    History rows include RESPONSE_ID and RECORD_NO, which identify late-arriving duplicates.
    """
    return start(responses, load_response_batch, lake, "responses", every)


def load_response_batch(batch: DataFrame, lake: Lake, batch_id: int) -> None:
    """Process one micro-batch of `ingest_responses`."""
    deduplicated_df = deduplicate_responses(batch)
    with cached(
        with_records(deduplicated_df, successful_response_body(), reject_reason())
    ) as parsed_df:
        responses_df = parsed_df.drop("records")
        log_df = responses_df.drop("reason").withColumn(
            "received_on", utc_date("fetched_at")
        )
        response_log_table(lake).append_missing(log_df, ["response_id"])
        quarantine_responses(responses_df, lake)
        records_df = extract_typed_records(
            responses_to_documents(parsed_df, "response_id", "records")
        )
        keyed_df = records_df.withColumnsRenamed(
            {"response_id": RESPONSE_ID, "record_no": RECORD_NO}
        )
        lake.history.append_missing(
            with_ingestion_metadata(keyed_df), [RESPONSE_ID, RECORD_NO]
        )


def distinct_snapshots_table(lake: Lake) -> Table:
    """Return the table of deduplicated snapshots."""
    return lake.table("distinct_snapshots", "reference_date", "id")


def drop_redeliveries(
    snapshots: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Deduplicate snapshots into `distinct_snapshots_table`, however late duplicates arrive."""
    return start(
        replace_nan_with_null(snapshots),
        keep_first_deliveries,
        lake,
        "distinct_snapshots",
        every,
    )


def keep_first_deliveries(snapshots: DataFrame, lake: Lake, batch_id: int) -> None:
    """Process one micro-batch of `drop_redeliveries`, reading only existing rows' fingerprints."""
    distinct_df = with_fingerprint(snapshots.distinct()).withColumn(
        "reference_date", utc_date()
    )
    distinct_snapshots_table(lake).append_missing(distinct_df, FINGERPRINT_COLUMNS)
