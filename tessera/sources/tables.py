"""Parquet tables: declared-schema loads, partitioned saves, a shared work folder.

This is the library's stand-in for a single-file binary store: a table is a
folder of Parquet files, optionally split into ``key=value`` sub-folders so a
filter on the partition columns skips whole folders at planning time.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.sources.schemas import schema_of


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet`` with the declared schema of ``name``."""
    return spark.read.schema(schema_of(name)).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a Parquet table folder, with a declared schema when one is given.

    Partition columns listed in ``schema`` keep their declared types instead
    of the types Spark would guess from folder names.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def save_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    mode: str = "error",
) -> None:
    """Write ``df`` as a Parquet table, refusing to replace one unless told to.

    ``mode`` is ``error`` (the default: fail if the table exists),
    ``overwrite`` or ``append``. With ``partition_by``, rows are first
    range-partitioned on the partition columns followed by a hash of the
    whole row: each task covers a contiguous run of partition values, so
    it writes into one or two folders, and a hot value (one venue's month,
    say) is split over as many tasks as its size needs instead of landing
    in one. The partition count is ``spark.sql.shuffle.partitions``; the
    hash is deterministic, so a retried task writes the same rows.
    """
    if mode not in ("error", "errorifexists", "overwrite", "append"):
        raise ValueError(f"unknown save mode {mode!r}")
    out = df
    if partition_by:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        spread = F.xxhash64(*[F.col(c) for c in df.columns])
        out = df.repartitionByRange(n, *[F.col(c) for c in partition_by], spread)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables: ``spark.checkpoint.dir``.

    Falls back to the folder set with ``SparkContext.setCheckpointDir``. On a
    cluster there is no machine-local default, as every executor must see
    the folder; only a local-mode session without either setting gets a
    fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            folder = None
    if not folder:
        opt = sc._jsc.sc().getCheckpointDir()
        folder = opt.get() if opt.isDefined() else None
    if not folder and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-local-"))
        folder = sc._jsc.sc().getCheckpointDir().get()
    if not folder:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir)"
        )
    return str(folder).rstrip("/")


def work_folder(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/tessera/{label}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty if it does not exist)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def export_files(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Folder and file pattern that reach the export ``name``, be it one Parquet file or a folder of them."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{data_dir}/{name}.parquet")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return (f"{data_dir}/{name}.parquet", "*.parquet") if fs.getFileStatus(path).isDirectory() else (data_dir, f"{name}.parquet")
