"""Partitioned Parquet tables in the Spark catalog. Concurrent writers are not supported."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    regexp_extract,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import DateType, NullType, StructField, StructType

from quotelake.folders import Folder
from quotelake.functions.times import utc_date
from quotelake.operators.joins import null_safe_join, not_yet_stored
from quotelake.schemas import UTC_DAY
from quotelake.session import (
    cached,
    small_file_settings,
    materialized,
    session_settings,
    shuffle_partitions,
)
from quotelake.sinks.partitioned import (
    NULL_PARTITION,
    format_partition_value,
    write_partitioned,
)
from quotelake.sinks.staging import recover_staged_writes, staged_change

# Each write creates a numbered marker in this directory when it starts, and records that number in
# this table property once its partitions are registered in the catalog.
_WRITE_MARKS = ".writes"
_LAST_REGISTERED = "quotelake.lastRegisteredWrite"

logger = logging.getLogger(__name__)


def id_bucket(key: str = "id", buckets: int = 8) -> Column:
    """Return the hash bucket of `key`, used to partition tables that have no date column."""
    return pmod(xxhash64(key), lit(buckets)).cast("int")


def file_modification_time() -> Column:
    """Return each row's file modification time in microseconds. Filters on it prune whole files."""
    return unix_micros("_metadata.file_modification_time")


def _partition_clause(partition_cols: Sequence[str], folder: Sequence[str]) -> str:
    values = ("NULL" if name == NULL_PARTITION else f"'{name}'" for name in folder)
    return f"PARTITION ({', '.join(map('{} = {}'.format, partition_cols, values))})"


def _collect_partition_values(df: DataFrame, value: Column) -> set[str]:
    values_df = df.select(value.alias("value")).distinct()
    return {
        name
        for (name,) in values_df.select(format_partition_value(col("value"))).collect()
    }


def _in_partitions(column: Column, partitions: Collection[str]) -> Column:
    predicate = column.isin(sorted(set(partitions) - {NULL_PARTITION}))
    return (predicate | column.isNull()) if NULL_PARTITION in partitions else predicate


@dataclass(frozen=True)
class Table:
    """An external table `name` backed by the files at `location`.

    The table is created on first use, and its schema evolves to include any new columns written to
    it. It is partitioned by `partition_by`, a date or a small integer, with files sorted by
    `cluster_by`; see `write_partitioned` for `by_range`. Partitions are identified by their value
    as a string.

    If `timed_by` is set, a new table gets a second partition column, UTC_DAY, derived from that
    timestamp. `read` drops it, but views and `on_days_of` use it for partition pruning.

    A write registers only the partitions it wrote to. Full partition discovery runs only if the
    catalog has missed a write, because the write crashed or went through another catalog.
    """

    spark: SparkSession
    name: str
    location: str
    partition_by: str = "ingestion_date"
    cluster_by: tuple[str, ...] = ("id", "symbol", "name")
    by_range: bool = False
    timed_by: str | None = None

    def __post_init__(self) -> None:
        if not self.name or not self.location:
            raise ValueError("a table needs both a name and a location")

    def read(self) -> DataFrame:
        """Read the table's current contents, including writes from other sessions."""
        if not self.spark.catalog.tableExists(self.name) and self._folder().has_data():
            self._create(StructType())
        elif self._has_missed_writes():
            self._discover_partitions()
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name).drop(UTC_DAY)

    def prepare(self, schema: StructType) -> DataFrame:
        """Prepare the table for writes with `schema` and return its current contents.

        Creates the table, adds missing columns and recovers interrupted writes. Jobs that derive
        new rows from existing ones must use this instead of `read`.
        """
        self._make_room_for(schema)
        return self.read()

    def partitions(self) -> set[str]:
        """Return the table's partition values."""
        prefix = f"{self.partition_by}="
        names = self._folder().names()
        return {name.removeprefix(prefix) for name in names if name.startswith(prefix)}

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the partition values in `df`, bounded by the number of days or buckets."""
        return _collect_partition_values(df, col(self.partition_by))

    def partitions_written_since(self, time: int) -> dict[str, int]:
        """Map each partition modified at or after `time` to its latest `file_modification_time`.

        Uses only the file listing; no files are opened.
        """
        partition_value = regexp_extract("path", f".*/{self.partition_by}=([^/]*)/", 1)
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        with small_file_settings(self.spark):
            files_df = reader.load(self.location).filter(
                file_modification_time() >= time
            )
            mtimes = dict(
                files_df.groupBy(partition_value)
                .agg(F.max(file_modification_time()))
                .collect()
            )
        return {name: mtimes[name] for name in self.partitions() if name in mtimes}

    def within(self, partitions: Collection[str]) -> Column:
        """Return a filter that prunes the table to `partitions`."""
        return _in_partitions(col(self.partition_by), partitions)

    def on_days_of(self, df: DataFrame) -> Column:
        """Return a filter that prunes the table to the UTC dates of the timestamps in `df`."""
        day = utc_date(self.timed_by or "ingestion_timestamp")
        days = _collect_partition_values(df, day)
        self._make_room_for(df.schema)
        return _in_partitions(col(UTC_DAY) if UTC_DAY in self._levels() else day, days)

    def append(self, df: DataFrame) -> None:
        """Append `df`, matching columns by name. New columns are null for existing rows."""
        self._make_room_for(df.schema)
        self._write(df, replace=False)

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Idempotently append the rows of `df` (one per key) whose key is not yet in the table.

        A key must always map to the same partition, since other partitions are not checked.
        """
        existing_df = self.prepare(df.schema)
        if not self.partitions():
            self._write(df, replace=False)
            return
        with cached(df):
            pruned_df = existing_df.filter(self.within(self.partitions_of(df)))
            self._write(not_yet_stored(df, pruned_df, keys), replace=False)

    def replace_rows(
        self, df: DataFrame, keys: Sequence[str], near: Column | None = None
    ) -> None:
        """Upsert `df`, replacing all existing rows that match on `keys`.

        Only affected partitions are rewritten. The optional filter `near` narrows the scan for
        matches and must be true for every row that could be replaced. `df` is evaluated several
        times, so materialize it if it is expensive to compute.
        """
        existing_df = self.prepare(df.schema)
        if not self.partitions():
            self._write(
                existing_df.limit(0).unionByName(df, allowMissingColumns=True),
                replace=False,
            )
            return
        # Salt the join to handle skew: many existing rows may share a key, especially the null key.
        row_hash = F.hash(*self.cluster_by, self.timed_by or self.partition_by)
        salt = pmod(row_hash, lit(shuffle_partitions(self.spark))).alias("_salt")
        candidates_df = existing_df if near is None else existing_df.filter(near)
        salted_keys_df = candidates_df.select(*keys, self.partition_by, salt).distinct()
        matched_df = null_safe_join(
            salted_keys_df, df.select(*keys).distinct(), keys, "left_semi"
        )
        with materialized(matched_df) as delete_keys_df:
            affected_partitions = self.partitions_of(
                delete_keys_df.unionByName(df, allowMissingColumns=True)
            )
            pruned_df = existing_df.filter(self.within(affected_partitions)).select(
                "*", salt
            )
            unchanged_df = null_safe_join(
                pruned_df, delete_keys_df, [*keys, "_salt"], "left_anti"
            ).drop("_salt")
            self.replace_partitions(
                unchanged_df.unionByName(df, allowMissingColumns=True),
                affected_partitions,
            )

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the whole table with `df`, which may be derived from the table itself."""
        self._make_room_for(df.schema)
        self.replace_partitions(df, self.partitions())

    def replace_partitions(self, df: DataFrame, partitions: Collection[str]) -> None:
        """Overwrite `partitions` with `df`, truncating any that receive no rows."""
        self._make_room_for(df.schema)
        existing_partitions = self.partitions() & set(partitions)
        if not existing_partitions:
            self._write(df, replace=True)
            return
        with staged_change(self._folder(), self._apply) as staging_dir:
            df.write.parquet(f"{staging_dir.location}/rows")
            partitions_df = self.spark.range(1, numPartitions=1).select(
                explode(lit(sorted(existing_partitions)))
            )
            partitions_df.write.text(f"{staging_dir.location}/partitions")

    def _folder(self) -> Folder:
        return Folder(self.spark, self.location)

    def _levels(self) -> list[str]:
        """Return the partition columns of the existing table."""
        has_day_partition = (
            self.timed_by and UTC_DAY in self.spark.table(self.name).columns
        )
        return (
            [self.partition_by, UTC_DAY] if has_day_partition else [self.partition_by]
        )

    def _make_room_for(self, schema: StructType) -> None:
        """Create the table if needed, add missing columns and recover interrupted writes."""
        if self.spark.catalog.tableExists(self.name):
            self._check_location()
        else:
            self._create(schema)
        # Only a writer may mark missed writes as registered; a reader could see one still running.
        if self._has_missed_writes():
            self._discover_partitions()
            self._set_last_registered(max(map(int, self._write_marks().names())))
        existing_cols = {name.lower() for name in self.spark.table(self.name).columns}
        new_cols = StructType(
            [field for field in schema if field.name.lower() not in existing_cols]
        )
        if new_cols.fields:
            logger.info("adding columns %s to %s", new_cols.names, self.name)
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({new_cols.toNullable().toDDL()})"
            )
        recover_staged_writes(self._folder(), self._apply)

    def _check_location(self) -> None:
        """Raise if the catalog table has a different location, as writes would never be visible."""
        description = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        locations = [row.data_type for row in description if row.col_name == "Location"]
        if not locations or Folder(self.spark, locations[-1]).uri != self._folder().uri:
            raise ValueError(f"{self.name} already exists, but not at {self.location}")

    def _create(self, schema: StructType) -> None:
        """Register the table, inferring the schema from any files left by a previous catalog."""
        self._folder().create()
        has_existing_data = self._folder().has_data()
        if has_existing_data:
            existing_df = self.spark.read.option("mergeSchema", True).parquet(
                self.location
            )
            # The partition column's type cannot be inferred when every date is null.
            null_type_cols = [
                field.name
                for field in existing_df.schema
                if field.dataType == NullType()
            ]
            schema = existing_df.withColumns(
                dict.fromkeys(null_type_cols, lit(None).cast("date"))
            ).schema
        elif self.timed_by:
            schema = StructType([*schema, StructField(UTC_DAY, DateType())])
        partition_cols = ", ".join(
            name for name in (self.partition_by, UTC_DAY) if name in schema.names
        )
        location = self._folder().uri.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {self.name} ({schema.toNullable().toDDL()}) USING parquet"
            f" PARTITIONED BY ({partition_cols}) LOCATION '{location}'"
        )
        if has_existing_data:
            self._discover_partitions()

    def _write_marks(self) -> Folder:
        return self._folder().child(_WRITE_MARKS)

    def _last_registered(self) -> int:
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        return int(properties.get(_LAST_REGISTERED, 0))

    def _set_last_registered(self, write_id: int) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} SET TBLPROPERTIES ({_LAST_REGISTERED} = {write_id})"
        )

    def _has_missed_writes(self) -> bool:
        return self._write_marks().child(str(self._last_registered() + 1)).exists()

    def _discover_partitions(self) -> None:
        with session_settings(self.spark, {"spark.sql.hive.gatherFastStats": "false"}):
            self.spark.catalog.recoverPartitions(self.name)

    def _write(self, df: DataFrame, replace: bool) -> set[tuple[str, ...]]:
        """Write `df`, then register and return the partitions written."""
        table_types = dict(self.spark.table(self.name).dtypes)
        mismatched_cols = [
            name for name, dtype in df.dtypes if table_types.get(name, dtype) != dtype
        ]
        if mismatched_cols:
            raise ValueError(
                f"{self.name} stores other types in these columns: {mismatched_cols}"
            )
        partition_cols = self._levels()
        write_id = self._last_registered() + 1
        observation = Observation()
        self._write_marks().mark(str(write_id))
        write_partitioned(
            (
                df.withColumn(UTC_DAY, utc_date(self.timed_by))
                if UTC_DAY in partition_cols
                else df
            ),
            self.location,
            partition_cols,
            sort_by=self.cluster_by,
            by_range=self.by_range,
            replace=replace,
            filled=observation,
        )
        written_partitions = set(map(tuple, observation.get["folders"]))
        if written_partitions:
            clauses = " ".join(
                _partition_clause(partition_cols, partition)
                for partition in sorted(written_partitions)
            )
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {clauses}")
        self._set_last_registered(write_id)
        return written_partitions

    def _apply(self, staging_dir: Folder) -> None:
        """Commit staged rows. Truncate targets with no new rows, which dynamic overwrite skips."""
        staged_df = self.spark.read.parquet(f"{staging_dir.location}/rows")
        partition_rows = self.spark.read.text(
            f"{staging_dir.location}/partitions"
        ).collect()
        written_partitions = self._write(staged_df, replace=True)
        partition_cols = self._levels()
        target_partitions = {(row.value,) for row in partition_rows}
        if UTC_DAY in partition_cols:
            target_partitions = {
                (name, day_dir.partition("=")[2])
                for (name,) in target_partitions
                for day_dir in self._folder()
                .child(f"{self.partition_by}={name}")
                .names()
                if day_dir.startswith(UTC_DAY)
            }
        nulls = ", ".join(
            "NULL" for _ in self.spark.table(self.name).columns[len(partition_cols) :]
        )
        for stale_partition in target_partitions - written_partitions:
            clause = _partition_clause(partition_cols, stale_partition)
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} {clause} SELECT {nulls} WHERE false"
            )
