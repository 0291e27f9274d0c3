"""Readers for input tables, each stored as a `<name>.parquet` file or directory in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.sources.files import MAX_FILE_AGE_OPTIONS


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of the dataset `name`."""
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the dataset `name` as a batch DataFrame."""
    return spark.read.parquet(dataset_path(data_dir, name))


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the existing and newly arriving files of the dataset `name`."""
    # A file stream treats a plain path as a directory; a glob can also match a single file.
    return stream_parquet(spark, dataset_path(data_dir, f"{{{name}}}"))


def stream_parquet(
    spark: SparkSession, location: str, batch_bytes: int = 256 * 2**30
) -> DataFrame:
    """Stream Parquet files in batches of up to about `batch_bytes`. Requires at least one file."""
    reader = spark.readStream.schema(spark.read.parquet(location).schema)
    return reader.options(
        maxBytesPerTrigger=batch_bytes, **MAX_FILE_AGE_OPTIONS
    ).parquet(location)
