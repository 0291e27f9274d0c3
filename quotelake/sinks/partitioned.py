"""Write Hive-style (`key=value`) partitions and read large numbers of them."""

import logging
import secrets
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    from_json,
    lit,
    nullif,
    struct,
    to_csv,
    to_json,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from quotelake import mounted
from quotelake.folders import Folder
from quotelake.session import session_settings

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_WRITE_SETTINGS = {
    # Unlike the default INT96, these timestamps have statistics that let readers skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Rebalancing needs adaptive execution, which Spark turns off inside stateful streams.
    "spark.sql.adaptive.enabled": "true",
    # Opening files costs more than writing their data, so use all cores even for small writes.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
}

# On a local disk, Hadoop would write a hidden checksum file beside each data file, doubling a
# layer's file count. Other filesystems are not affected.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

logger = logging.getLogger(__name__)


def format_partition_value(value: Column) -> Column:
    """Format a date or number as it appears in a partition path."""
    return coalesce(value.cast("string"), lit(NULL_PARTITION))


def write_partitioned(
    df: DataFrame,
    location: str,
    partition_by: Sequence[str],
    *,
    sort_by: Sequence[str] = (),
    by_range: bool = False,
    file_number: str | None = None,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
    replace: bool = False,
    filled: Observation | None = None,
) -> None:
    """Append `df` to Hive-style partitions, or dynamically overwrite them if `replace` is set.

    By default, rebalancing writes one file per partition and splits oversized partitions across
    tasks. With `by_range`, those files hold disjoint ranges of `sort_by`, which enables file
    skipping at the cost of a sampling pass. `file_number` names a column that is not written;
    each partition gets at most one file per value. One task writes all files for a value within
    a top-level partition, so their parent folders are created and committed once.

    `filled` observes the written partitions in its `folders` metric, each as a list of partition
    values. Use it only for layouts with few partitions, such as one per day.
    """
    if not location:
        raise ValueError("an output location is required")
    # Overwrite commits one partition at a time, so append is much faster for an empty target.
    mode = (
        "overwrite"
        if replace and Folder(df.sparkSession, location).has_data()
        else "append"
    )
    if by_range:
        # Including the row hash lets a skewed key be split across ranges.
        shuffled_df = df.repartitionByRange(
            *partition_by, *sort_by, xxhash64(*df.columns)
        )
    elif file_number:
        shuffled_df = df.repartition(partition_by[0], file_number).drop(file_number)
    else:
        shuffled_df = df.hint("rebalance", *partition_by)
    if filled is not None:
        partitions = transform(
            collect_set(struct(*partition_by)),
            lambda partition: array(
                *(format_partition_value(partition[name]) for name in partition_by)
            ),
        )
        shuffled_df = shuffled_df.observe(filled, partitions.alias("folders"))
    sorted_df = shuffled_df.sortWithinPartitions(*partition_by, *sort_by)
    with session_settings(df.sparkSession, _WRITE_SETTINGS):
        (
            sorted_df.write.format(file_format)
            .options(**_NO_CHECKSUM_OPTIONS, **(options or {}))
            .option("partitionOverwriteMode", "dynamic")
            # Hadoop commits everything in the job's staging folder, including files left by a
            # killed writer. A unique attempt ID keeps this job from committing those files.
            .option("mapreduce.job.application.attempt.id", secrets.randbits(30))
            .mode(mode)
            .partitionBy(*partition_by)
            .save(location)
        )
    logger.info("wrote %s to %s (%s)", file_format, location, mode)


def write_small_partitions(
    df: DataFrame,
    location: str,
    partition_by: Sequence[str],
    *,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
    replace: bool = False,
) -> DataFrame | None:
    """Write `df` to high-cardinality partitions whose values need no path escaping.

    On a mounted filesystem, tasks write the files and the result lists them. Other filesystems,
    and writes that may replace existing files, fall back to `write_partitioned` and return None.
    """
    if not location:
        raise ValueError("an output location is required")
    root = Folder(df.sparkSession, location)
    options = dict(options or {})
    if not root.mounted_path or (replace and root.has_data()):
        write_partitioned(
            df,
            location,
            partition_by,
            file_format=file_format,
            options=options,
            replace=replace,
        )
        return None
    data_cols, writer = get_columns_and_writer(
        df.drop(*partition_by).columns, file_format, options
    )
    sorted_df = (
        df.hint("rebalance", *partition_by)
        .select(partition_path(partition_by).alias(mounted.FOLDER), *data_cols)
        .sortWithinPartitions(mounted.FOLDER)
    )
    with session_settings(df.sparkSession, _WRITE_SETTINGS):
        files = mounted.add_files(sorted_df, root, file_format, writer)
    logger.info("wrote %s to %s (append)", file_format, location)
    return files


def get_columns_and_writer(
    columns: Sequence[str], file_format: str, options: Mapping[str, str]
) -> tuple[Sequence[Column | str], mounted.Writer]:
    """Return the projection and writer that tasks use to write `columns` in `file_format`."""
    if file_format == "parquet":
        return columns, mounted.write_parquet
    header = ",".join(columns) + "\n" if options.get("header") == "true" else ""
    line = {"json": to_json, "csv": to_csv}[file_format](
        struct(*columns), dict(options)
    )
    return [line.cast("binary").alias("line")], partial(
        mounted.write_lines, header=header
    )


def partition_path(partition_by: Sequence[str]) -> Column:
    """Build each row's relative `key=value` partition path."""
    segments = (
        concat(lit(f"{name}="), format_partition_value(col(name)))
        for name in partition_by
    )
    return concat_ws("/", *segments)


def with_partition_columns(files: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Add string partition columns, parsed from the paths, to a `mounted` file listing."""
    return files.withColumns(
        {
            name: nullif(
                mounted.folder_value(len(partition_by) - level), lit(NULL_PARTITION)
            )
            for level, name in enumerate(partition_by)
        }
    )


def read_small_partitions(
    files: DataFrame,
    schema: StructType,
    partition_by: Sequence[str],
    *file_cols: Column,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read `mounted` Parquet or JSON `files` with a `schema` that includes the partition columns.

    `file_cols` are expressions over the columns of `files`, appended to the output columns.
    """
    files = with_partition_columns(files, partition_by)
    data_schema = StructType(
        [field for field in schema if field.name not in partition_by]
    )
    if file_format == "parquet":
        df = mounted.read_files(files, mounted.read_parquet, data_schema)
    else:
        lines = mounted.read_files(files, mounted.read_lines, mounted.CONTENT)
        text = col("row.content").cast("string")
        df = lines.withColumn("row", from_json(text, data_schema, dict(options or {})))
    columns = (
        (
            col(name).cast(schema[name].dataType)
            if name in partition_by
            else col("row")[name]
        )
        for name in schema.names
    )
    return df.select(
        *(value.alias(name) for value, name in zip(columns, schema.names)), *file_cols
    )
