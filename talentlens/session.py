"""Spark session settings and the shared folders jobs write to.

Jobs never pick a machine-local folder: outputs go under ``talentlens.output.dir`` when it is
set, else under the session's warehouse folder; streaming progress and lineage cuts go under
the cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "talentlens.output.dir"
WAREHOUSE_CONF = "spark.sql.warehouse.dir"
#: Rows of a small input are spread over the cores; more than this a core needs no spreading.
SPREAD_BYTES = 32 * 1024 * 1024


def build_session(
    master: str | None = None,
    app_name: str = "talentlens",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with adaptive execution, UTC time and the UI off.

    On a cluster leave ``master`` unset and let spark-submit choose it; size
    ``shuffle_partitions`` to the data (AQE coalesces small partitions at run time).
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts])


def output_root(spark: SparkSession) -> str:
    """Folder that holds the tables and model artifacts jobs publish."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    conf = spark.sparkContext.getConf()
    if not conf.get("spark.master", "local").startswith("local") and not conf.contains(WAREHOUSE_CONF):
        raise ValueError(f"set {OUTPUT_DIR_CONF} or {WAREHOUSE_CONF} to a folder that all executors share")
    return _join(spark.conf.get(WAREHOUSE_CONF), "talentlens")


def dataset_tag(data_dir: str) -> str:
    """A folder name for what is made from ``data_dir``."""
    base = re.sub(r"[^A-Za-z0-9_.-]+", "_", data_dir.rstrip("/").split("/")[-1]) or "data"
    return f"{base}-{hashlib.sha1(data_dir.encode()).hexdigest()[:10]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in its store; any other answer of the store is raised."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def output_path(spark: SparkSession, *parts: str) -> str:
    return _join(output_root(spark), *parts)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, as in a local test, one is set under the output root.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    chosen = configured or _join(output_root(spark), "_checkpoints")
    sc.setCheckpointDir(chosen)
    return (sc.getCheckpointDir() or chosen).rstrip("/")


def progress_path(spark: SparkSession, *parts: str) -> str:
    """Where a stream keeps its progress: the same folder in every session.

    ``spark.checkpoint.dir`` itself, not the folder that each session makes below it for its own
    checkpoints; without that setting, a folder under the output root.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return _join(configured or _join(output_root(spark), "_progress"), *parts)


def materialize(df, durable: bool = True):
    """Compute ``df`` once for several consumers.

    Durable: a compressed table under ``spark.checkpoint.dir``, which also survives a lost
    executor and cuts the lineage. Columns take a small part of the room that rows would, and Spark
    knows the table's size when it plans joins. Otherwise a cache, as inside a replayable micro-batch.
    """
    if durable:
        path = f"{checkpoint_root(df.sparkSession)}/table-{uuid.uuid4().hex}"
        df.write.parquet(path, compression="zstd")
        return df.sparkSession.read.schema(df.schema).parquet(path)
    return df.cache()


def spread(df, min_partitions: int | None = None):
    """Round-robin a small ``df`` over the cluster's default parallelism.

    A table of a few row groups is spread before CPU-heavy work on each row, which would otherwise
    run in one or two tasks. Its size is what the optimizer expects, so nothing runs to find out.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return df if size > target * SPREAD_BYTES else df.repartition(target)
