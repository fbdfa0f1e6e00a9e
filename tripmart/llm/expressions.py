"""Column expressions shared by the text operators; all of them run inside the JVM."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.sources.workspace import shared_root

WHITE_SPACE = " \t\n\x0b\f\r"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The runs of characters between ASCII white space, in order; none for a NULL text."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(
        F.array().cast("array<string>")
    )


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as a table in the session's shared folder.

    Later steps read the stored rows, so a lost executor costs only the tasks that ran on it.
    Unlike a checkpoint of the session, this runs the last stage once and not twice.
    """
    path = f"{shared_root(df.sparkSession)}/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
