"""Where jobs write their tables.

Tables go under a shared folder that every executor can reach. It is taken from the
session: ``spark.tripmart.output.dir`` if set, else the checkpoint folder
(``spark.checkpoint.dir``). Only a session running in local mode with neither setting gets
a fresh folder of its own, which then also becomes its checkpoint folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "spark.tripmart.output.dir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder jobs write under (see the module docstring)."""
    for key in (OUTPUT_DIR_KEY, CHECKPOINT_DIR_KEY):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get().rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} or {OUTPUT_DIR_KEY} to a folder all executors can reach"
        )
    root = tempfile.mkdtemp(prefix="tripmart-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(OUTPUT_DIR_KEY, root)
    return root


def job_folder(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The lasting folder of ``job`` over the input tables in ``tables_dir``.

    Another run of the job finds, replaces or continues what the last one left there.
    """
    inputs = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/tripmart/{job}-{inputs}"


def stored_step(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as a table under the shared folder.

    Later steps read the stored rows, so a plan that repeats a step many times stays short and a
    lost executor costs only the tasks that ran on it.
    """
    path = f"{shared_root(df.sparkSession)}/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
