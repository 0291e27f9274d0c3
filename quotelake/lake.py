"""Storage locations and table and view names shared by a data lake's jobs."""

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from quotelake.folders import Folder
from quotelake.session import create_scratch_folder
from quotelake.sinks import views
from quotelake.sinks.tables import Table


@dataclass(frozen=True)
class LakeLayout:
    """A lake's layer locations, under its root by default, and its table and view names.

    If `bulk_table` equals `history_table`, both pipelines load it with the canonical column names.
    """

    asset_archive_location: str | None = None
    run_archive_location: str | None = None
    processed_location: str | None = None
    refined_location: str | None = None
    history_location: str | None = None
    bulk_location: str | None = None
    history_table: str = "asset_history"
    bulk_table: str = "bulk_history"
    latest_view: str = "assets_latest"
    history_view: str = "assets_history"
    bulk_latest_view: str = "assets_latest_bulk"
    bulk_history_view: str = "assets_history_bulk"


@dataclass(frozen=True)
class Lake:
    """A data lake with files under `root` (any Hadoop URI) and tables and views in `database`."""

    spark: SparkSession
    root: str
    database: str
    layout: LakeLayout = LakeLayout()

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        root: str,
        database: str,
        layout: LakeLayout = LakeLayout(),
    ) -> "Lake":
        """Open the lake at `root`, creating its database if it does not exist."""
        if not root or not database:
            raise ValueError("a lake needs both a root location and a database name")
        lake = cls(spark, Folder(spark, root).uri, database, layout)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION ?",
            [lake.path("tables")],
        )
        return lake

    @classmethod
    def scratch(cls, spark: SparkSession, layout: LakeLayout = LakeLayout()) -> "Lake":
        """Create an empty lake on shared cluster storage for the lifetime of the application."""
        return cls.open(
            spark, create_scratch_folder(spark), f"quotelake_{uuid.uuid4().hex}", layout
        )

    def path(self, folder: str) -> str:
        """Return the location of a folder under the lake root."""
        return f"{self.root}/{folder}"

    def name(self, relation: str) -> str:
        """Qualify a table or view name with the lake's database, unless already qualified."""
        return relation if "." in relation else f"{self.database}.{relation}"

    def table(self, name: str, partition_by: str, *cluster_by: str) -> Table:
        """Return a handle to a table in this lake. The table is created on first write."""
        location = self.path(f"tables/{name}")
        return Table(self.spark, self.name(name), location, partition_by, cluster_by)

    @property
    def asset_archive(self) -> str:
        """Location of raw per-asset responses, organised by asset and date."""
        return self.layout.asset_archive_location or self.path("raw/assets")

    @property
    def run_archive(self) -> str:
        """Location of raw bulk responses, organised by logical date and time."""
        return self.layout.run_archive_location or self.path("raw/runs")

    @property
    def processed(self) -> str:
        """Location of the per-asset pipeline's typed Parquet files."""
        return self.layout.processed_location or self.path("processed")

    @property
    def refined(self) -> str:
        """Location of the bulk pipeline's conformed CSV files."""
        return self.layout.refined_location or self.path("refined")

    @property
    def history(self) -> Table:
        """Snapshot history table, in the canonical schema."""
        return self._snapshots(self.layout.history_table, self.layout.history_location)

    @property
    def bulk_history(self) -> Table:
        """Bulk pipeline's history table, with its own column names unless `shares_history`."""
        if self.shares_history:
            return self.history
        return self._snapshots(self.layout.bulk_table, self.layout.bulk_location)

    @property
    def shares_history(self) -> bool:
        """Whether both pipelines load the same history table."""
        return self.layout.bulk_table == self.layout.history_table

    @property
    def record_columns(self) -> Table:
        """Table mapping keys added by the API to their assigned column names."""
        return self.table("record_columns", "month")

    @property
    def run_log(self) -> Table:
        """Log of every started per-asset run and its settings."""
        return self.table("run_log", "logical_date", "run_id")

    @property
    def request_log(self) -> Table:
        """Log of per-asset request outcomes: `with_rejection_reason` output without the body."""
        return self.table("request_log", "received_on", "run_id")

    @property
    def latest_view(self) -> str:
        """The view with each asset's newest snapshot."""
        return self.name(self.layout.latest_view)

    @property
    def history_view(self) -> str:
        """Name of the view with all snapshots."""
        return self.name(self.layout.history_view)

    @property
    def bulk_history_view(self) -> str:
        """Name of the view with all snapshots from the bulk pipeline."""
        return self.name(self.layout.bulk_history_view)

    @property
    def bulk_latest_view(self) -> str:
        """The view with each asset's newest snapshot of the bulk path."""
        return self.name(self.layout.bulk_latest_view)

    def quarantine(self, kind: str) -> Table:
        """Return the table of rejected records and their `reason`, partitioned by `received_on`."""
        return self.table(f"rejected_{kind}", "received_on")

    def publish_views(self, table: str | None = None) -> None:
        """Create or replace the latest and history views over `table` (default: `history`)."""
        views.publish_latest_view(
            self.spark, table or self.history.name, self.latest_view
        )
        views.publish_history_view(
            self.spark, table or self.history.name, self.history_view
        )

    def publish_bulk_views(self) -> None:
        """Create or replace the latest and history views over the bulk table."""
        if self.shares_history:
            self.publish_views()
            return
        table = self.bulk_history.name
        views.publish_latest_view(
            self.spark, table, self.bulk_latest_view, views.BULK_COLUMN_MAPPING
        )
        views.publish_history_view(
            self.spark, table, self.bulk_history_view, views.BULK_COLUMN_MAPPING
        )

    def _snapshots(self, name: str, location: str | None) -> Table:
        location = location or self.path(f"tables/{name}")
        return Table(
            self.spark, self.name(name), location, timed_by="ingestion_timestamp"
        )
