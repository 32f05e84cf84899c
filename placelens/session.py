"""Session helpers: a tuned SparkSession for local runs, and where jobs put what they write."""

from __future__ import annotations

import hashlib
import time

from pyspark.sql import SparkSession

OUTPUT_ROOT_CONF = "spark.placelens.output.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "placelens") -> SparkSession:
    """A session with AQE, UTC wall time and the UI off; cluster deployments pass their own settings."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for lineage cuts and job outputs.

    Order: an explicit ``spark.placelens.output.dir``, then ``spark.checkpoint.dir``, then the
    SparkContext's checkpoint folder, then the warehouse folder (for local runs: on a cluster, set one
    of the first two). The checkpoint folder of the
    SparkContext is set to the chosen folder when it is still unset, so ``checkpoint()`` works.
    """
    base = spark.conf.get(OUTPUT_ROOT_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not base and sc.getCheckpointDir():
        # Spark adds a folder with a new name for each application; what is next to it stays.
        base = sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_placelens"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base.rstrip("/") + "/checkpoints")
    return base.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder: ``<shared>/placelens/<parts...>``."""
    return "/".join([shared_dir(spark), "placelens", *parts])


def source_tag(path: str) -> str:
    """Short stable tag of an input location, so each input gets its own outputs and checkpoints."""
    return hashlib.sha1(path.encode()).hexdigest()[:12]


def job_path(spark: SparkSession, folder: str, kind: str, name: str) -> str:
    """Where a job reading ``folder`` writes its ``kind`` output (tables, rejects, exports, ...)."""
    return output_path(spark, kind, name, source_tag(folder))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its (possibly distributed) file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def list_data_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Data files (not markers or hidden files) directly or recursively under ``path``."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    it = fs.listFiles(jpath, True)
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if name.startswith(("_", ".")) or not name.endswith(suffix):
            continue
        out.append(st.getPath().toString())
    return sorted(out)



def set_times(spark: SparkSession, paths: list[str]) -> None:
    """Give files modification times in this order, the last one now."""
    jvm = spark.sparkContext._jvm
    now = int(time.time() * 1000)
    for k, path in enumerate(reversed(paths)):
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).setTimes(jpath, now - k, -1)
