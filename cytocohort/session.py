"""Session helpers: the shared working folder and a configured local session.

Jobs that write tables, exports or streaming checkpoints need a folder that
every executor and a restarted application can reach. On a cluster that is
the folder named by ``spark.checkpoint.dir``; this module only reads it.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    The configured value is stable across applications, which streaming
    checkpoints and table versions rely on. When only a programmatic
    checkpoint folder was set (``sc.setCheckpointDir``), that one is used.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder and sc.master.startswith("local"):
        # a single-machine session without the setting: everything runs on
        # this machine, so a private scratch folder is shared by definition
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cytocohort-"))
        folder = sc.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return folder.rstrip("/")


def staged(df: DataFrame) -> DataFrame:
    """The same rows, computed now and kept in the shared folder for later passes."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over one set of inputs.

    The folder name carries a digest of the input locations, so two runs over
    the same inputs share state (a restart resumes) while runs over different
    inputs never mix.
    """
    digest = hashlib.sha1("\x00".join(inputs).encode("utf-8")).hexdigest()[:16]
    return f"{shared_folder(spark)}/cytocohort/{job}/{digest}"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "cytocohort") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE on, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
