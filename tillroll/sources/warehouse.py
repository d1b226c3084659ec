"""Where tables are written, and how a set of tables is published atomically.

Layout under a warehouse root (any Hadoop-compatible path)::

    <root>/runs/<run_id>/<layer>/<table>/      Parquet, written by one run
    <root>/runs/<run_id>/done/layer=<layer>/table_name=<table>/
                                               marker row: the table's write committed
    <root>/published/run_id=<run_id>/          one manifest row per published table

A run writes every table into its own folder.  Readers only follow manifests
under ``published``, and a manifest is written after every table of the run has
been written and checked, so a stopped run is never visible and the previous
published run stays readable.  Rerunning with the same run id resumes: tables
whose write has committed are skipped.  Spark's commit protocol makes each
table and manifest write all-or-nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

WAREHOUSE_CONF = "tillroll.warehouse.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return str(path).rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Root of the published warehouse: ``tillroll.warehouse.dir``, else under the shared folder."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    return (configured or f"{shared_dir(spark)}/tillroll-warehouse").rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new folder under the shared folder for one run's intermediate tables."""
    return f"{shared_dir(spark)}/tillroll-scratch/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back, so that later steps don't compute it again."""
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a readable Parquet table (resolving it lists files, runs no job)."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException:
        return False


class Run:
    """One run of a job writing tables under ``<root>/runs/<run_id>``."""

    def __init__(self, spark: SparkSession, root: str, run_id: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = run_id

    @property
    def folder(self) -> str:
        return f"{self.root}/runs/{self.run_id}"

    def table_path(self, layer: str, table: str) -> str:
        return f"{self.folder}/{layer}/{table}"

    def _marker_path(self, layer: str, table: str) -> str:
        return f"{self.folder}/done/layer={layer}/table_name={table}"

    def is_done(self, layer: str, table: str) -> bool:
        return exists(self.spark, self._marker_path(layer, table))

    def write(self, layer: str, table: str, df: DataFrame) -> DataFrame:
        """Write a table (replacing any partial attempt) unless an earlier attempt committed.

        Returns the table as read back from storage, which also cuts the lineage
        of everything built on it.
        """
        path = self.table_path(layer, table)
        if not self.is_done(layer, table):
            df.write.mode("overwrite").parquet(path)
            marker = self.spark.createDataFrame(
                [(self.spark.read.parquet(path).count(), dt.datetime.now())], "rows bigint, written_at timestamp"
            )
            marker.write.mode("overwrite").parquet(self._marker_path(layer, table))
        return self.spark.read.parquet(path)

    def markers(self) -> DataFrame:
        return (
            self.spark.read.option("basePath", f"{self.folder}/done")
            .parquet(f"{self.folder}/done")
            .select(F.col("layer").cast("string"), F.col("table_name").cast("string"), "rows")
        )

    def counts(self, layer: str) -> DataFrame:
        """Row counts of the run's committed tables of one layer."""
        return self.markers().filter(F.col("layer") == layer)

    def publish(self, layers: list[str]) -> None:
        """Make the run's tables of ``layers`` the current ones, all at once.

        Earlier manifests are never touched, those of this run included.
        """
        manifest = (
            self.markers()
            .filter(F.col("layer").isin(*layers))
            .withColumn("published_at", F.lit(dt.datetime.now()))
        )
        manifest.coalesce(1).write.mode("append").parquet(f"{self.root}/published/run_id={self.run_id}")


def published_manifest(spark: SparkSession, root: str) -> DataFrame | None:
    """Latest published run per layer and table, or None before the first publication."""
    path = f"{root.rstrip('/')}/published"
    if not exists(spark, path):
        return None
    m = spark.read.option("basePath", path).parquet(path).withColumn("run_id", F.col("run_id").cast("string"))
    latest = m.groupBy("layer").agg(F.max(F.struct("published_at", "run_id")).alias("last")).select("layer", "last.*")
    return m.join(latest, ["layer", "run_id", "published_at"], "inner")


def read_published(spark: SparkSession, root: str, layer: str, table: str) -> DataFrame:
    """The current published version of a table."""
    manifest = published_manifest(spark, root)
    if manifest is None:
        raise FileNotFoundError(f"nothing published under {root}")
    rows = manifest.filter((F.col("layer") == layer) & (F.col("table_name") == table)).select("run_id").collect()
    if not rows:
        raise FileNotFoundError(f"{layer}.{table} is not published under {root}")
    return spark.read.parquet(Run(spark, root, rows[0].run_id).table_path(layer, table))
