"""Raw trip files as a stream."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripmart.sources.sinks import folder_exists
from tripmart.sources.trips import CURRENT_LAYOUT, conform_trips


def trip_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    layout: T.StructType = CURRENT_LAYOUT,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """New trip files landing in ``folder`` (matching ``file_glob``), conformed to the current layout."""
    reader = spark.readStream.schema(layout).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform_trips(reader.parquet(folder))


def trip_files(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", layout: T.StructType = CURRENT_LAYOUT
) -> DataFrame:
    """The same files read as one batch, for checks against the streamed result."""
    return conform_trips(spark.read.schema(layout).option("pathGlobFilter", file_glob).parquet(folder))


def _input_files(spark: SparkSession, pattern: str) -> dict[str, str]:
    """Length and time of change of every file that a pattern matches, folders included."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = {}
    for match in system.globStatus(path) or []:
        files = system.listFiles(match.getPath(), True)
        while files.hasNext():
            file = files.next()
            found[file.getPath().toString()] = f"{file.getLen()} {file.getModificationTime()}"
    return found


def resumable_folder(spark: SparkSession, root: str, pattern: str) -> str:
    """The folder under ``root`` in which a stream over the files of ``pattern`` goes on.

    A file stream knows its files by path and would never read one again that was replaced. So
    the files are noted under ``root`` with their length and time of change. As long as those noted
    before are the same or gone, the folder stays and the stream only reads what is new. Once one
    has changed, a new folder is returned, in which everything is read afresh.
    """
    files, noted = _input_files(spark, pattern), f"{root}/inputs"
    before = spark.read.parquet(noted).collect() if folder_exists(spark, f"{noted}/_SUCCESS") else []
    same = before and all(files.get(r.file, r.state) == r.state for r in before)
    folder = before[0].folder if same else uuid.uuid4().hex[:12]
    known = {r.file: r.state for r in before if same} | files
    rows = [(folder, file, state) for file, state in known.items()] or [(folder, "", "")]
    spark.createDataFrame(rows, "folder string, file string, state string").coalesce(1).write.mode("overwrite").parquet(noted)
    return f"{root}/{folder}"
