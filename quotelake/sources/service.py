"""Live and replay clients for the quote service.

Every response has `response_id`, `run_id`, `url` (without the query string), `status` (null if no
response was received), `body`, `error` and `fetched_at`. Per-asset responses add `asset_id_param`;
bulk responses add `attempt_no` and `page_no`.
"""

from dataclasses import dataclass, field
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, substring_index, xxhash64

from quotelake.functions.common import with_pushdown_barrier
from quotelake.functions.envelope import reject_reason
from quotelake.operators.joins import salted_join
from quotelake.session import materialize
from quotelake.sources.http import ANSWER_COLUMNS, Transport, answer_batches, http_get
from quotelake.sources.runs import (
    BULK,
    bulk_requests,
    per_asset_requests,
    runs_in_mode,
    startable_runs,
    watched_assets,
)

PER_ASSET_TIMEOUT_SECONDS = 30
BULK_TIMEOUT_SECONDS = 60


class QuoteService(Protocol):
    """Fetches responses for a set of runs. Results are unique and stable across re-evaluation."""

    def fetch_assets(self, runs_df: DataFrame) -> DataFrame:
        """Return the responses for the per-asset runs that are eligible to start."""

    def fetch_pages(self, runs_df: DataFrame) -> DataFrame:
        """Return the responses for the bulk runs."""


def deduplicate_responses(responses_df: DataFrame) -> DataFrame:
    """Deduplicate by `response_id`. This shuffles, so select only the required columns first."""
    return responses_df.dropDuplicates(["response_id"])


def with_rejection_reason(responses_df: DataFrame) -> DataFrame:
    """Add a `reason` column with each response's rejection reason, or null if it is loadable."""
    return responses_df.withColumn("reason", with_pushdown_barrier(reject_reason()))


@dataclass(frozen=True)
class RestService:
    """Calls the live service from executors, with at most `tasks * connections` requests in flight.

    Responses are materialized to shared storage immediately, so neither downstream steps nor
    executor loss can repeat a request whose result was already used. The API key never appears in
    a column or query plan.
    """

    api_key: str | None = field(repr=False)
    attempt_no: int = 1
    tasks: int = 8
    connections: int = 4
    transport: Transport = http_get

    def fetch_assets(self, runs_df: DataFrame) -> DataFrame:
        """Send one request per watched asset."""
        asset_id_col = col("ids").alias("asset_id_param")
        return self._fetch(
            per_asset_requests(runs_df), PER_ASSET_TIMEOUT_SECONDS, asset_id_col
        )

    def fetch_pages(self, runs_df: DataFrame) -> DataFrame:
        """Request every page of the bulk runs, tagging the responses with `attempt_no`."""
        request_cols = lit(self.attempt_no).alias("attempt_no"), col(
            "request_no"
        ).alias("page_no")
        return self._fetch(bulk_requests(runs_df), BULK_TIMEOUT_SECONDS, *request_cols)

    def _fetch(
        self, requests_df: DataFrame, timeout: float, *request_cols: Column
    ) -> DataFrame:
        fetch_batches = partial(
            answer_batches,
            transport=self.transport,
            api_key=self.api_key,
            timeout=timeout,
            connections=self.connections,
        )
        schema = f"{requests_df.schema.toNullable().toDDL()}, {ANSWER_COLUMNS}"
        fetched_df = requests_df.repartition(
            self.tasks, "run_id", "request_no"
        ).mapInArrow(fetch_batches, schema)
        responses_df = fetched_df.select(
            xxhash64("run_id", "request_no", "fetched_at").alias("response_id"),
            "run_id",
            *request_cols,
            substring_index("url", "?", 1).alias("url"),
            "status",
            "body",
            "error",
            "fetched_at",
        )
        return materialize(responses_df)


@dataclass(frozen=True)
class RecordedService:
    """Replays recorded responses so they can be reloaded without using request quota."""

    responses: DataFrame

    def fetch_assets(self, runs_df: DataFrame) -> DataFrame:
        """Return the recorded responses to the per-asset requests these runs would make."""
        return self._matching(watched_assets(startable_runs(runs_df)))

    def fetch_pages(self, runs_df: DataFrame) -> DataFrame:
        """Return the recorded pages from all attempts of the bulk runs."""
        return self._matching(runs_in_mode(runs_df, BULK).select("run_id"))

    def _matching(self, keys_df: DataFrame) -> DataFrame:
        matched_df = salted_join(
            self.responses, keys_df, keys_df.columns, "left_semi", "response_id"
        )
        return deduplicate_responses(matched_df)
