"""Session helpers and the storage locations jobs write to.

Jobs never invent machine-local folders: tables go under the workspace
(``rowsmith.workspace`` if set, else ``spark.sql.warehouse.dir``) and
lineage cuts / stream checkpoints under the cluster's checkpoint folder
(``spark.checkpoint.dir``).  Both are read from the running session.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "rowsmith.workspace"


def build_session(master: str | None = None, app_name: str = "rowsmith",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    UTC session time zone (all epoch conversions and day boundaries are UTC),
    AQE on so shuffle partitions coalesce and skewed joins split at run time,
    and cleaning of checkpoint files.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Checkpoints cut lineage only; let Spark delete them once unreferenced.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf or {})
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _strip(path: str) -> str:
    return path[:-1] if path.endswith("/") else path


def workspace(spark: SparkSession, *parts: str) -> str:
    """Folder for tables written by the jobs, joined with ``parts``."""
    base = spark.conf.get(WORKSPACE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return "/".join([_strip(base), "rowsmith", *parts])


def source_tag(tables_dir: str) -> str:
    """Short, stable name for a folder of input tables (its last part and a digest)."""
    import hashlib

    name = _strip(tables_dir).rsplit("/", 1)[-1] or "tables"
    return f"{name}-{hashlib.sha1(_strip(tables_dir).encode()).hexdigest()[:8]}"


def target_dir(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Where a job writes the tables it derives from ``tables_dir``.

    Each input folder gets its own space, so rerunning a job on the same
    input replaces its previous output while runs on other inputs stay apart.
    """
    return workspace(spark, source_tag(tables_dir), *parts)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    ``spark.checkpoint.dir`` is honoured when set; only when it is unset
    (local runs) a folder under the workspace is registered instead.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return _strip(current)
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None)
    if not configured:
        configured = workspace(spark, "_checkpoints")
    sc.setCheckpointDir(configured)
    return _strip(sc.getCheckpointDir() or configured)


def stream_checkpoint(spark: SparkSession, name: str) -> str:
    """Checkpoint location for a streaming query, under the checkpoint root."""
    return checkpoint_root(spark) + "/streams/" + name


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint (shared storage) to truncate long iterative plans."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the workspace for one run of a job."""
    return workspace(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named input table inside a folder of parquet tables."""
    return _strip(tables_dir) + "/" + name + ".parquet"


def use_utc(spark: SparkSession) -> None:
    """Day boundaries and epoch conversions in the jobs are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table of a folder; also pins the session zone to UTC."""
    use_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))
