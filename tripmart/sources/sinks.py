"""Writers. Every table is Snappy Parquet and replaced whole unless stated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_partitioned(df: DataFrame, path: str, by: tuple[str, ...] = ("pickup_year", "pickup_month")) -> DataFrame:
    """Replace the table at ``path`` with ``df``, partitioned by ``by``; return it read back.

    No shuffle is added: each task writes the partitions its rows fall in. The table is read with
    the schema of ``df``, so one without rows, which has no files, comes back empty.
    """
    df.write.mode("overwrite").option("compression", "snappy").partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partition(df: DataFrame, table: str, values: dict[str, object]) -> None:
    """Replace one partition of a partitioned Parquet table with ``df``, even with no rows.

    ``values`` names the partition (for example ``{"pickup_year": 2025, "pickup_month": 1}``);
    those columns are dropped from ``df`` since the folder names carry them. Other partitions
    are untouched, and an empty ``df`` leaves the partition empty rather than stale.
    """
    folder = "/".join(f"{k}={v}" for k, v in values.items())
    (
        df.drop(*values.keys())
        .write.mode("overwrite")
        .option("compression", "snappy")
        .parquet(f"{table}/{folder}")
    )


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself has made, on any file system Spark writes to."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path``, on any file system Spark writes to."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to a place where nothing is yet; raises OSError if that fails."""
    old, new = (spark._jvm.org.apache.hadoop.fs.Path(path) for path in (source, target))
    system = old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    system.mkdirs(new.getParent())
    if system.exists(new) or not system.rename(old, new):
        raise OSError(f"cannot move {source} to {target}")


def replace_table(
    spark: SparkSession, df: DataFrame, path: str, name: str | None = None
) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return it read back.

    When ``name`` is given the table is also registered under that name for SQL.
    """
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)
    back = spark.read.schema(df.schema).parquet(path)
    if name:
        back.createOrReplaceTempView(name)
    return back


def export_csv(df: DataFrame, path: str) -> None:
    """Export a small report as one CSV file: header line, every field quoted, quotes doubled.

    Reports are bounded (at most one row per hour, zone or payment code), so they are
    written by a single task, which keeps their row order in the file. Leading and trailing
    spaces are kept, since zone names can end in one.
    """
    (
        df.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_csv_export(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read an export written by :func:`export_csv`."""
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if schema:
        reader = reader.schema(schema)
    return reader.csv(path)
