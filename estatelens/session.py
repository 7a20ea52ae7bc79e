"""Where jobs keep what they write between stages.

Jobs that cut lineage (``DataFrame.checkpoint``) or hand a written table from
one stage to the next use the shared folder the cluster names in
``spark.checkpoint.dir``.  The setting is read from the session.  Only a session
that runs on one machine may leave it out; it then gets a temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of this session.

    Registers it with the SparkContext when only the configuration names it,
    so that ``DataFrame.checkpoint`` works.  Raises when it is not configured on
    a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if current is None:
        if not configured and sc.master.split("[")[0] == "local":
            configured = tempfile.mkdtemp(prefix="estatelens-")
            spark.conf.set("spark.checkpoint.dir", configured)
        if not configured:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        sc.setCheckpointDir(configured)
    return (configured or sc.getCheckpointDir()).rstrip("/")


def fresh_location(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder below the shared folder, for one job run's output."""
    base = "/".join([shared_dir(spark), "estatelens", *parts])
    return f"{base}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; storage errors are raised, not read as no."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def disk_folder(spark: SparkSession, path: str) -> str | None:
    """The folder at ``path`` as tasks open it by themselves, if it lies on a local or
    mounted disk; None for any other storage."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    uri = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def stored(frame: DataFrame) -> DataFrame:
    """The frame's rows, written once to the shared folder and read back, so
    that several uses neither compute them again nor hold them in memory."""
    path = fresh_location(frame.sparkSession, "tables")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
