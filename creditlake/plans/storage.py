"""Where jobs write, and how a stored table is replaced without risking its data.

A stored table is a catalog table whose files live in a snapshot folder. A
replacement writes a complete new snapshot first and only then points the table
at it with ``ALTER TABLE ... SET LOCATION``; if the write fails, the table still
points at the old, untouched snapshot. Readers always see one whole snapshot.
Old snapshots are left in place for the operator to expire; this library never
deletes data it did not create in the same run.

Jobs write under the cluster's shared checkpoint folder (``spark.checkpoint.dir``)
unless given a location. Only a local session that names none gets a fresh local
folder; on a cluster the setting is required, as machines don't share their disks.
"""

from __future__ import annotations

import re
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output: the session's checkpoint folder.

    A session that runs on one machine gets a fresh local one if it has none.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="creditlake-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job under the shared root."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_root(spark)}/creditlake/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create a catalog namespace if it is absent."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote(namespace)} LOCATION '{location}'")


def replace_table(df: DataFrame, table: str, root: str, partition_by: list[str] | None = None,
                  options: dict[str, str] | None = None) -> str:
    """Store ``df`` as the new contents of catalog table ``table``; return the snapshot path.

    The snapshot is written in full before the table is switched to it. If its columns
    differ from the table's, the table is defined anew. ``options`` are Parquet write options.
    """
    spark = df.sparkSession
    snapshot = f"{root.rstrip('/')}/{table.replace('.', '/')}/snapshot-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists").options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(snapshot)
    exists = spark.catalog.tableExists(table)
    if exists and _columns(spark.read.table(table)) != _columns(spark.read.parquet(snapshot)):
        spark.sql(f"DROP TABLE {_quote(table)}")  # only the definition: the files stay
        exists = False
    if exists:
        spark.sql(f"ALTER TABLE {_quote(table)} SET LOCATION '{snapshot}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE {_quote(table)} USING parquet LOCATION '{snapshot}'")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {_quote(table)}")
    return snapshot


def point_table(spark: SparkSession, table: str, location: str, schema: StructType) -> None:
    """Make ``table`` the Parquet files under ``location``, which may not exist if there are no rows.

    The name changes hands; the files of an earlier table stay.
    """
    if spark.catalog.tableExists(table):
        spark.sql(f"DROP TABLE {_quote(table)}")  # only the definition, as the location was given
    spark.catalog.createTable(table, location, "parquet", schema)


def _columns(df: DataFrame) -> list[tuple[str, str]]:
    return sorted((name.lower(), kind) for name, kind in df.dtypes)


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet files under ``path``, or None if there is no such folder; any other fault is raised."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(place):
        return None
    return spark.read.schema(schema).parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to a new folder below the session's checkpoint folder, and read from there.

    It cuts the lineage as a checkpoint does, takes less room, and tells the planner the
    size, so that a small result is broadcast. The folder stays until the checkpoint
    folder is cleaned.
    """
    folder = run_folder(df.sparkSession, "stored")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The current snapshot of a stored table."""
    return spark.read.table(table)
