"""Whole-file readers that return one row per document, such as multiline JSON or CSV exports."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from quotelake import mounted
from quotelake.folders import Folder

_BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"

# By default a stream ignores files that are a week older than the newest one it has seen.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_text_files(
    spark: SparkSession, location: str, pattern: str = "*"
) -> DataFrame:
    """Recursively read UTF-8 files in `location` as `file_path`, `file_text` and `modified_at`.

    On a mounted filesystem with a suffix `pattern` such as `*.json`, files are listed on the
    executors, so the driver never holds the listing. Zero-byte files are skipped.
    """
    root = Folder(spark, location)
    suffix_match = re.fullmatch(r"\*([\w.]*)", pattern)
    if not (suffix_match and root.mounted_path and root.exists()):
        return _decode_files(
            spark.read.format("binaryFile")
            .options(**_file_lookup_options(pattern))
            .load(location)
        )
    listing_df = mounted.list_files(spark, root.mounted_path)
    matched_df = listing_df.filter(
        col("file_path").endswith(suffix_match[1]) & (col("file_bytes") > 0)
    )
    files_df = mounted.read_files(
        matched_df, mounted.read_whole, mounted.CONTENT
    ).selectExpr(
        "concat('file:', file_path) AS path",
        "modified_at AS modificationTime",
        "row.content",
    )
    return _decode_files(files_df)


def stream_text_files(
    spark: SparkSession,
    location: str,
    pattern: str = "*",
    files_per_batch: int = 100_000,
) -> DataFrame:
    """Stream existing and newly arriving files with the same schema as `read_text_files`."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE)
    options = {
        **_file_lookup_options(pattern),
        **MAX_FILE_AGE_OPTIONS,
        "maxFilesPerTrigger": files_per_batch,
    }
    return _decode_files(reader.options(**options).load(location))


def _file_lookup_options(pattern: str) -> dict[str, str]:
    return {"recursiveFileLookup": "true", "pathGlobFilter": pattern}


def _decode_files(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        col("path").alias("file_path"),
        make_valid_utf8(col("content").cast("string")).alias("file_text"),
        col("modificationTime").alias("modified_at"),
    )
