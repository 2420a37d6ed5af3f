"""Where jobs keep what they write: a folder under the session's shared checkpoint dir.

On a cluster ``spark.checkpoint.dir`` names a shared folder every executor and
the driver can reach; jobs never fall back to a machine-local temporary folder
there (only a local-mode session gets a scratch folder of its own).
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

LAYOUT_VERSION = "v3"


def plain_unions(spark: SparkSession) -> None:
    """Unions in this session are shuffled by key again where a later step needs that.

    Spark 4.1 plans a union of parts that are hashed alike as hashed itself, but may then
    run it with the parts one after the other. A join on it fails ("Can't zip RDDs with
    unequal numbers of partitions"), and a window would see only a part of a company.
    """
    spark.conf.set("spark.sql.unionOutputPartitioning", "false")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster it must be configured (``spark.checkpoint.dir``). A local-mode
    session without one, such as a notebook or a test, gets a fresh scratch
    folder, since there the driver's disk is the only disk.
    """
    plain_unions(spark)
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if base:
        return base
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    else:
        raise RuntimeError("spark.checkpoint.dir is not set: set it to a folder shared by the cluster")
    return sc.getCheckpointDir()


def shared_root(spark: SparkSession) -> str:
    return checkpoint_dir(spark).rstrip("/") + "/tickwise-" + LAYOUT_VERSION


def tables_dir(spark: SparkSession) -> str | None:
    """The folder for tables that outlive the session (``spark.tickwise.tables.dir``), if set."""
    folder = spark.conf.get("spark.tickwise.tables.dir", None)
    return folder.rstrip("/") if folder else None


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for ``job`` over the tables at ``source``: reruns resume it, in later sessions too if ``tables_dir`` is set."""
    return f"{tables_dir(spark) or shared_root(spark)}/{job}/{hashlib.sha256(source.encode()).hexdigest()[:32]}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return f"{shared_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def stored(df, name: str):
    """``df`` written once as Parquet to a folder of this run, for steps that each read some of its columns."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and read it back with a short lineage.

    Used for intermediate results that several parts of one job read, so the
    large inputs behind them are scanned and shuffled once; a lost executor
    re-reads the written files instead of recomputing the whole lineage.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
