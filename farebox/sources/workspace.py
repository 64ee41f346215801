"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from farebox.sources import files, parquet

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="farebox-"))
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique output path for one run."""
    folder = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    log.info("Writing to %s", folder)
    return folder


def scratch_folder(spark: SparkSession) -> files.ScratchFolder:
    """Return a context manager for a temporary folder on shared storage."""
    return files.ScratchFolder(spark, get_shared_folder(spark))


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write `rows` once to shared storage, which survives executor loss, and read them back."""
    return parquet.overwrite(rows, new_run_folder(rows.sparkSession, prefix))
