"""File layers partitioned by asset and UTC day. Concurrent writers are not supported."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, pmod, when, xxhash64
from pyspark.sql.types import StringType, StructField, StructType

from quotelake import mounted
from quotelake.folders import Folder
from quotelake.functions.text import base_name
from quotelake.operators.joins import salted_join
from quotelake.schemas import DATA_FILE
from quotelake.session import (
    small_file_settings,
    materialized,
    session_settings,
    shuffle_partitions,
)
from quotelake.sinks.partitioned import (
    get_columns_and_writer,
    partition_path,
    read_small_partitions,
    with_partition_columns,
    write_partitioned,
    write_small_partitions,
)
from quotelake.sinks.staging import recover_staged_writes, staged_change

# Partition values such as the asset ID `007` must not be inferred as numbers.
_NO_PARTITION_TYPE_INFERENCE = {
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false"
}

# One task compacts all of an asset's partitions up to this size; larger ones are distributed.
_SMALL_DAY_BYTES = 256 << 10

# On a mounted filesystem, Spark's overwrite spawns several processes per partition and commits each
# partition on the driver. Compactions of more partitions than this are committed by tasks instead.
MAX_OVERWRITTEN_FOLDERS_SETTING = "spark.quotelake.maxOverwrittenFolders"
DEFAULT_MAX_OVERWRITTEN_FOLDERS = 200


@dataclass(frozen=True)
class AssetDayLayer:
    """A dataset at `location`, partitioned by `folders`: the asset column, then the date columns.

    Without an explicit `schema`, the schemas of all files are merged. On a mounted filesystem,
    tasks list, write and read the files, so the driver never holds the file listing.
    """

    spark: SparkSession
    location: str
    folders: tuple[str, ...]
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    schema: StructType | None = None

    def __post_init__(self) -> None:
        if not self.location:
            raise ValueError("a layer needs a location")

    def append(self, df: DataFrame) -> None:
        """Append `df`, which must include the partition columns."""
        self._add(df)

    def append_and_read(self, df: DataFrame, is_new: Column) -> DataFrame:
        """Append `df` and read its rows back. `is_new` must match exactly the appended rows."""
        files = self._add(df)
        if files is None:
            return self.read_days_of(df).filter(is_new)
        return self._read(files, df.schema)

    def scan(self) -> DataFrame:
        """Read all rows, with partition columns as strings and the file name in DATA_FILE."""
        if self._is_listed_by_tasks():
            files = mounted.list_files(self.spark, self._root().mounted_path)
            return self._read(
                files, self._schema(files), base_name("file_path").alias(DATA_FILE)
            )
        with session_settings(
            self.spark, _NO_PARTITION_TYPE_INFERENCE
        ), small_file_settings(self.spark):
            df = self._reader(self.schema).load(self.location)
        return df.withColumn(DATA_FILE, col("_metadata.file_name"))

    def scan_columns(self, columns: StructType) -> DataFrame:
        """Read only `columns` and DATA_FILE for all rows.

        A `select` after `scan` is not pushed down to the tasks that read the files. This method
        prunes columns at read time and avoids opening files for schema inference.
        """
        if self.file_format == "parquet" and self._is_listed_by_tasks():
            files = mounted.list_files(self.spark, self._root().mounted_path)
            reader = partial(mounted.read_parquet, columns=columns.names)
            df = mounted.read_files(files, reader, columns)
            return df.select("row.*", base_name("file_path").alias(DATA_FILE))
        return replace(self, schema=columns).scan().select(*columns.names, DATA_FILE)

    def read_days_of(self, df: DataFrame) -> DataFrame:
        """Read the partitions for the days in `df`, using its schema. Other days are not listed."""
        self.recover()
        asset_col, *day_cols = self.folders
        days = [
            day
            for (day,) in df.select(*day_cols)
            .distinct()
            .select(partition_path(day_cols))
            .collect()
        ]
        root = self._root()
        if self._is_listed_by_tasks():
            depth = root.mounted_path.count("/") + 2
            prefixes = {
                tuple(day.split("/")[:end])
                for day in days
                for end in range(len(day_cols) + 1)
            }
            files = mounted.list_files(
                self.spark,
                root.mounted_path,
                lambda path: tuple(path.split("/")[depth:]) in prefixes,
            )
            return self._read(files, df.schema)
        patterns = filter(root.has_match, (f"{asset_col}=*/{day}" for day in days))
        paths = [f"{root.location}/{pattern}" for pattern in patterns]
        if not paths:
            return df.limit(0)
        with small_file_settings(self.spark):
            return self._reader(df.schema).option("basePath", self.location).load(paths)

    def merge_files(self, partition_filter: Column, target_bytes: int) -> None:
        """Compact the partitions that match `partition_filter` and have too many files.

        Spark's overwrite deletes the old files. When tasks swap the files instead, the old ones
        are retained in the layer's hidden `mounted.SUPERSEDED` folder.
        """
        partition_cols = list(self.folders)
        listed_by_tasks = self._is_listed_by_tasks()
        if listed_by_tasks:
            all_files = mounted.list_files(self.spark, self._root().mounted_path)
            files = with_partition_columns(all_files, partition_cols).filter(
                partition_filter
            )
        else:
            existing_df = self.scan().filter(partition_filter)
            file_size = col("_metadata.file_size").alias("file_bytes")
            files = existing_df.select(*partition_cols, DATA_FILE, file_size).distinct()
        total_bytes = F.sum("file_bytes")
        partition_stats = files.groupBy(*partition_cols).agg(
            count("*").alias("_now"),
            ceil(total_bytes / target_bytes).alias("_due"),
            when(total_bytes > _SMALL_DAY_BYTES, F.hash(*partition_cols))
            .otherwise(0)
            .alias("_first"),
        )
        with materialized(
            partition_stats.filter("_now > _due").drop("_now")
        ) as to_compact:
            num_partitions = to_compact.count()
            if not num_partitions:
                return
            if listed_by_tasks:
                files = files.join(to_compact.hint("merge"), partition_cols)
                df = self._read(files, self._schema(files), col("_due"), col("_first"))
            else:
                df = salted_join(
                    existing_df, to_compact, partition_cols, "inner", DATA_FILE
                ).drop(DATA_FILE)
            columns = df.drop("_due", "_first").columns
            file_number = (col("_first") + pmod(xxhash64(*columns), col("_due"))).alias(
                "_file"
            )
            numbered_df = df.select(*columns, file_number)
            with staged_change(self._root(), self._apply) as staging_dir:
                if listed_by_tasks and num_partitions > self._max_overwritten_folders():
                    self._stage_swap(numbered_df, files, staging_dir)
                else:
                    numbered_df.write.parquet(f"{staging_dir.location}/rows")

    def recover(self) -> None:
        """Complete a compaction that was interrupted by a crash."""
        recover_staged_writes(self._root(), self._apply)

    def has_data(self) -> bool:
        """Return whether any data has been written to the layer."""
        return self._root().has_data()

    def _root(self) -> Folder:
        return Folder(self.spark, self.location)

    def _is_listed_by_tasks(self) -> bool:
        """Check for a mounted path with this layer's layout. Spark handles all other listings."""
        root, prefix = self._root(), f"{self.folders[0]}="
        return bool(root.mounted_path) and (root.any_data_name() or "").startswith(
            prefix
        )

    def _kind(self) -> dict:
        return {"file_format": self.file_format, "options": self.options}

    def _schema(self, files: DataFrame) -> StructType:
        partition_fields = (StructField(name, StringType()) for name in self.folders)
        return self.schema or StructType(
            [*mounted.parquet_schema(files), *partition_fields]
        )

    def _read(
        self, files: DataFrame, schema: StructType, *file_cols: Column
    ) -> DataFrame:
        return read_small_partitions(
            files, schema, self.folders, *file_cols, **self._kind()
        )

    def _reader(self, schema: StructType | None) -> DataFrameReader:
        reader = self.spark.read.format(self.file_format).options(**self.options)
        return reader.schema(schema) if schema else reader.option("mergeSchema", True)

    def _add(self, df: DataFrame) -> DataFrame | None:
        self.recover()
        return write_small_partitions(df, self.location, self.folders, **self._kind())

    def _max_overwritten_folders(self) -> int:
        default = str(DEFAULT_MAX_OVERWRITTEN_FOLDERS)
        return int(self.spark.conf.get(MAX_OVERWRITTEN_FOLDERS_SETTING, default))

    def _stage_swap(
        self, df: DataFrame, old_files: DataFrame, staging_dir: Folder
    ) -> None:
        """Stage the compacted files and a manifest of the moves needed to replace `old_files`."""
        folder = partition_path(self.folders).alias(mounted.FOLDER)
        data_cols, writer = get_columns_and_writer(
            df.drop(*self.folders, "_file").columns, **self._kind()
        )
        sorted_df = (
            df.repartition(shuffle_partitions(self.spark), *self.folders, "_file")
            .select(folder, *data_cols)
            .sortWithinPartitions(mounted.FOLDER)
        )
        commit_moves = mounted.stage_files(
            sorted_df, self._root(), staging_dir, self.file_format, writer
        )
        archive_moves = mounted.retirements(old_files.select(folder, "file_path"))
        commit_moves.union(archive_moves).write.parquet(f"{staging_dir.location}/moves")

    def _apply(self, staging_dir: Folder) -> None:
        if staging_dir.child("moves").exists():
            moves = self.spark.read.parquet(f"{staging_dir.location}/moves")
            mounted.move_files(moves, self._root()).write.format("noop").mode(
                "append"
            ).save()
            return
        df = self.spark.read.parquet(f"{staging_dir.location}/rows")
        write_partitioned(
            df,
            self.location,
            self.folders,
            file_number="_file",
            replace=True,
            **self._kind(),
        )
