"""Run a batch job on each micro-batch of a stream using `foreachBatch`."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotelake.lake import Lake
from quotelake.session import cached, materialized, session_settings

# Called with a micro-batch, the lake bound to that batch's session, and the batch ID.
BatchJob = Callable[[DataFrame, Lake, int], None]


def start(
    stream: DataFrame,
    job: BatchJob,
    lake: Lake,
    checkpoint_name: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that runs `job` on each micro-batch, resuming from `checkpoint_name`.

    With a trigger `interval` such as "10 minutes", the query keeps running. Without one, it
    processes the available data and stops, which suits scheduled runs.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Jobs read each batch several times. Materialize the output of stateful streams so that
        # the state store is updated only once.
        persisted = cached(batch) if output_mode == "append" else materialized(batch)
        # Stateful streams disable adaptive query execution, but the job is an ordinary batch job.
        with session_settings(
            spark, {"spark.sql.adaptive.enabled": "true"}
        ), persisted as df:
            job(df, replace(lake, spark=spark), batch_id)

    writer = stream.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", lake.path(f"checkpoints/{checkpoint_name}")
    ).start()
