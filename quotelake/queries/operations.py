"""Operational queries: run outcomes, API health, and profiling and auditing of the file layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotelake.operators.records import extract_nested_fields
from quotelake.quality import layers, requests
from quotelake.queries import sql_parts as sql
from quotelake.sources.datasets import read_dataset
from quotelake.sources.service import deduplicate_responses, with_rejection_reason


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each per-asset run's outcome and its listed, requested and delivered asset counts."""
    runs = read_dataset(spark, data_dir, "ingest_runs")
    responses = read_dataset(spark, data_dir, "asset_responses")
    return requests.per_asset_run_outcomes(runs, with_rejection_reason(responses))


RUN_OUTCOMES_SQL = f"""
    WITH answers AS (
        SELECT run_id, list(asset_id_param) AS asked,
               list(asset_id_param) FILTER ({sql.IS_VALID_RESPONSE}) AS answered
        FROM asset_responses GROUP BY ALL)
    SELECT run_id, len(list_distinct({sql.WATCH_LIST})) AS listed,
           len(list_intersect({sql.WATCH_LIST}, coalesce(asked, []))) AS requested,
           len(list_intersect({sql.WATCH_LIST}, coalesce(answered, []))) AS delivered,
           CASE WHEN listed = 0 THEN 'empty_watch_list'
                WHEN has_api_key IS NOT TRUE THEN 'missing_key'
                WHEN coalesce(base_url, '') = '' THEN 'missing_base_url'
                WHEN delivered = listed THEN 'complete'
                WHEN delivered = 0 THEN 'failed' ELSE 'partial' END AS outcome
    FROM ingest_runs LEFT JOIN answers USING (run_id) WHERE run_mode = 'per_asset'"""


def resume_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watch list assets still pending in interrupted or partially failed runs."""
    runs = read_dataset(spark, data_dir, "ingest_runs")
    responses = read_dataset(spark, data_dir, "asset_responses")
    return requests.undelivered_assets(runs, with_rejection_reason(responses))


RESUME_BACKLOG_SQL = f"""
    SELECT run_id, asset_id_param, count(DISTINCT response_id) AS tries,
           max(fetched_at) AS last_tried_at,
           last(status ORDER BY fetched_at, response_id) AS last_status
    FROM {sql.WATCHED_ASSETS} LEFT JOIN asset_responses USING (run_id, asset_id_param)
    GROUP BY ALL HAVING NOT bool_or({sql.IS_VALID_RESPONSE})"""


def bulk_attempt_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bulk attempt's outcome, flagging reruns that caused a duplicate load."""
    attempts = requests.attempt_outcomes(
        read_dataset(spark, data_dir, "bulk_responses")
    )
    return requests.with_repeat_loads(attempts).select(
        *requests.ATTEMPT,
        "pages",
        "failed_pages",
        "succeeded",
        "loaded_records",
        "repeat_load",
        "finished_at",
    )


BULK_ATTEMPT_OUTCOMES_SQL = f"""
    WITH attempts AS (
        SELECT run_id, attempt_no, count(*) AS pages,
               count(*) FILTER (NOT {sql.IS_VALID_RESPONSE}) AS failed_pages,
               sum(len({sql.record_list("body")}))::BIGINT AS records,
               max(fetched_at) AS finished_at
        FROM (SELECT DISTINCT * FROM bulk_responses) GROUP BY ALL)
    SELECT run_id, attempt_no, pages, failed_pages, failed_pages = 0 AS succeeded,
           if(succeeded, records, 0) AS loaded_records,
           succeeded AND count(*) FILTER (failed_pages = 0)
               OVER (PARTITION BY run_id ORDER BY attempt_no) > 1 AS repeat_load,
           finished_at
    FROM attempts"""


def api_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate API request volume, throttling and failures by hour and run mode."""
    asset_responses = read_dataset(spark, data_dir, "asset_responses")
    return requests.hourly_health(
        asset_responses, read_dataset(spark, data_dir, "bulk_responses")
    )


API_HEALTH_HOURLY_SQL = f"""
    SELECT run_mode, {sql.utc_start("'hour'", "fetched_at")} AS hour_start, count(*) AS requests,
           count(*) FILTER (status = 429) AS throttled,
           count(*) FILTER (status >= 500) AS server_errors,
           count(*) FILTER (status IS NULL) AS unanswered,
           count(*) FILTER (status IS DISTINCT FROM 200) / count(*) AS failure_rate
    FROM (SELECT 'per_asset' AS run_mode, response_id, status, fetched_at FROM asset_responses
          UNION SELECT 'bulk', response_id, status, fetched_at FROM bulk_responses)
    GROUP BY ALL"""


def raw_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw records, ordered by file path and record number."""
    return layers.preview_raw_records(read_dataset(spark, data_dir, "raw_files"))


RAW_PREVIEW_SQL = f"""
    SELECT file_path, record_no, {sql.TYPED_RECORD} FROM {sql.RAW_RECORDS}
    ORDER BY file_path, record_no LIMIT 5"""


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw field: JSON types, counts, and first-seen and last-seen timestamps."""
    return layers.profile_record_keys(read_dataset(spark, data_dir, "raw_files"))


RAW_COLUMN_PROFILE_SQL = f"""
    WITH fields AS (
        SELECT field.key AS field_name, modified_at,
               CASE WHEN field.type = 'VARCHAR' THEN 'string'
                    WHEN field.type IN ('ARRAY', 'BOOLEAN', 'OBJECT') THEN lower(field.type)
                    WHEN field.type <> 'NULL' THEN 'number' END AS kind
        FROM {sql.RAW_RECORDS}, json_each(record) AS field)
    SELECT field_name, count(*) AS present,
           (SELECT count(*) FROM {sql.RAW_RECORDS}) - count(*) AS absent, count(kind) AS non_null,
           coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS json_types,
           min(modified_at) AS first_seen, max(modified_at) AS last_seen
    FROM fields GROUP BY field_name"""


def column_name_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each observed API field to its per-asset and bulk column names, and flag collisions."""
    asset_responses = read_dataset(spark, data_dir, "asset_responses").select(
        "status", "body"
    )
    bulk_responses = read_dataset(spark, data_dir, "bulk_responses").select(
        "status", "body"
    )
    return layers.column_names(asset_responses.unionByName(bulk_responses))


COLUMN_NAME_MAP_SQL = f"""
    WITH bodies AS (
        SELECT body FROM asset_responses WHERE status = 200
        UNION ALL SELECT body FROM bulk_responses WHERE status = 200),
    keys AS (
        SELECT DISTINCT unnest(json_keys(record)) AS field_name
        FROM {sql.explode_records("bodies", "body")}),
    spaced AS (
        SELECT field_name, coalesce(array_to_string([
            if(place > 1 AND regexp_matches(field_name[place - 1:place + 1],
                                            '^([a-z0-9][A-Z]|[A-Z][A-Z][a-z])'), ' ', '')
            || field_name[place] FOR place IN range(1, len(field_name) + 1)], ''), '') AS words
        FROM keys)
    SELECT field_name,
           lower(array_to_string(regexp_extract_all(words, '[A-Za-z0-9]+'), '_')) AS snake_name,
           lower({sql.strip_whitespace("field_name")}) AS lower_name,
           count(*) OVER (PARTITION BY snake_name) > 1 AS snake_clash,
           count(*) OVER (PARTITION BY lower_name) > 1 AS lower_clash
    FROM spaced"""


def flatten_nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested objects in bulk records, such as `tokens`, into dot-separated field paths."""
    successful_responses = read_dataset(spark, data_dir, "bulk_responses").filter(
        "status = 200"
    )
    documents = successful_responses.select(
        "response_id", col("body").alias("document")
    )
    return extract_nested_fields(deduplicate_responses(documents))


FLATTEN_NESTED_FIELDS_SQL = f"""
    WITH RECURSIVE answers AS (SELECT DISTINCT * FROM bulk_responses WHERE status = 200),
    nodes AS (
        SELECT response_id, record_no, record ->> 'id' AS asset, [field.key] AS keys, field.value
        FROM {sql.explode_records("answers", "body")}, json_each(record) AS field
        UNION ALL
        SELECT response_id, record_no, asset, list_append(keys, field.key), field.value
        FROM nodes, json_each(nodes.value) AS field WHERE json_type(nodes.value) = 'OBJECT')
    SELECT response_id, record_no, asset AS id, array_to_string(keys, '.') AS field_path,
           value ->> '$' AS field_value
    FROM nodes WHERE len(keys) > 1 AND json_type(value) IS DISTINCT FROM 'OBJECT'"""


def coercion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw strings that numeric casts silently convert to null, by field."""
    return layers.find_coercion_failures(
        read_dataset(spark, data_dir, "asset_responses")
    )


COERCION_LOSSES_SQL = f"""
    WITH answers AS (SELECT DISTINCT * FROM asset_responses WHERE status = 200),
    strings AS (
        SELECT field.key AS field_name, field.value ->> '$' AS raw_text, fetched_at
        FROM {sql.explode_records("answers", "body")}, json_each(record) AS field
        WHERE field.type = 'VARCHAR' AND field.key IN ('rank', 'supply', 'maxSupply',
            'marketCapUsd', 'volumeUsd24Hr', 'priceUsd', 'changePercent24Hr', 'vwap24Hr'))
    SELECT field_name, raw_text, count(*) AS occurrences,
           min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
    FROM strings
    WHERE if(field_name = 'rank', {sql.as_bigint("raw_text")}, {sql.as_double("raw_text")}) IS NULL
    GROUP BY ALL"""


def refined_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each refined CSV file against the declared schema."""
    files = read_dataset(spark, data_dir, "refined_files")
    return layers.validate_refined_files(files).drop("modified_at", "rows")


REFINED_FILE_AUDIT_SQL = f"""
    SELECT file_path, count(found.misshapen) AS records,
           count(*) FILTER (found.misshapen) AS misshapen,
           count(*) FILTER (found.mistyped) AS mistyped,
           count(*) FILTER (found.misshapen OR found.mistyped) = 0 AS loadable
    FROM refined_files LEFT JOIN {sql.CSV_RECORDS} found USING (file_path) GROUP BY file_path"""


def reconcile_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw files with history row counts to detect missing, partial or duplicate loads."""
    raw_files = read_dataset(spark, data_dir, "raw_files")
    return layers.get_file_load_status(
        raw_files, read_dataset(spark, data_dir, "asset_history")
    )


RECONCILE_RAW_FILES_SQL = f"""
    WITH names AS (
        SELECT string_split(file_path, '/')[-1] AS source_file, count(*) AS files,
               coalesce(sum(len({sql.record_list("file_text")})), 0)::BIGINT AS raw_records
        FROM raw_files GROUP BY ALL),
    counted AS (
        SELECT *, (SELECT count(*) FROM asset_history WHERE source_file = names.source_file)
               AS history_rows
        FROM names)
    SELECT *, CASE WHEN history_rows > raw_records THEN 'surplus'
                   WHEN raw_records = 0 THEN 'unreadable'
                   WHEN history_rows = 0 THEN 'not_loaded'
                   WHEN history_rows < raw_records THEN 'incomplete'
                   ELSE 'loaded' END AS load_state
    FROM counted"""
