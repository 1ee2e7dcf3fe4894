"""Store intermediate results on shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP_OPTION = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _get_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="pricelever-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a single-machine session may go without the setting; it gets a folder that lasts as long as the program.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or _get_temp_folder())
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, for a job that was given no output folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def session_option(spark: SparkSession, option: str, value: str) -> Iterator[None]:
    """Temporarily set a session option, restoring its previous value on exit."""
    previous_value = spark.conf.get(option, None)
    spark.conf.set(option, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(option)
        else:
            spark.conf.set(option, previous_value)


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` and return the checkpointed DataFrame.

    The upstream shuffle files are never read again, so shuffle cleanup is enabled to free their disk space immediately.
    """
    get_shared_folder(frame.sparkSession)
    with session_option(frame.sparkSession, SHUFFLE_CLEANUP_OPTION, "true"):
        # The option is read when a DataFrame is created, so create a new one with select("*").
        return frame.select("*").checkpoint()


def materialize_partitioned(frame: DataFrame) -> DataFrame:
    """Like `materialize`, but preserve partitioning and sort order so downstream steps can skip a shuffle and sort.

    Checkpoints lose both under adaptive query execution (AQE), so AQE is disabled and `frame` must not contain a
    skewed join.
    """
    with session_option(frame.sparkSession, "spark.sql.adaptive.enabled", "false"):
        return materialize(frame)
