"""Landing raw trip files and the zone list.

Monthly trip files come in two layouts: the current one, and an older one without the
congestion fee and with passenger count and rate code stored as doubles. Both are read
with a declared schema (no footer inference), then conformed to the current layout so
months can be processed and stored together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NTZ = T.TimestampNTZType()


def _layout(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Current monthly trip file, in file order.
CURRENT_LAYOUT = _layout(
    [
        ("vendorid", T.IntegerType()),
        ("tpep_pickup_datetime", _NTZ),
        ("tpep_dropoff_datetime", _NTZ),
        ("passenger_count", T.LongType()),
        ("trip_distance", T.DoubleType()),
        ("ratecodeid", T.LongType()),
        ("store_and_fwd_flag", T.StringType()),
        ("pulocationid", T.IntegerType()),
        ("dolocationid", T.IntegerType()),
        ("payment_type", T.LongType()),
        ("fare_amount", T.DoubleType()),
        ("extra", T.DoubleType()),
        ("mta_tax", T.DoubleType()),
        ("tip_amount", T.DoubleType()),
        ("tolls_amount", T.DoubleType()),
        ("improvement_surcharge", T.DoubleType()),
        ("total_amount", T.DoubleType()),
        ("congestion_surcharge", T.DoubleType()),
        ("airport_fee", T.DoubleType()),
        ("cbd_congestion_fee", T.DoubleType()),
    ]
)

# Older layout: no congestion fee; passenger count and rate code are doubles.
PRIOR_LAYOUT = _layout(
    [
        (f.name, T.DoubleType() if f.name in ("passenger_count", "ratecodeid") else f.dataType)
        for f in CURRENT_LAYOUT.fields
        if f.name != "cbd_congestion_fee"
    ]
)

# Billing export of the meter vendors: the vendor's own trip number, then the current layout.
BILLING_LAYOUT = _layout(
    [("vendor_trip_id", T.LongType()), *((f.name, f.dataType) for f in CURRENT_LAYOUT.fields)]
)

ZONE_LAYOUT = _layout(
    [
        ("locationid", T.IntegerType()),
        ("borough", T.StringType()),
        ("zone", T.StringType()),
        ("service_zone", T.StringType()),
    ]
)

# The raw columns the validated and rejected tables are built from.
TRIP_COLUMNS = (
    "vendorid",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "pulocationid",
    "dolocationid",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
)


def lower_names(df: DataFrame) -> DataFrame:
    """Column names in lower case, as the rest of the job refers to them."""
    return df.toDF(*[c.lower() for c in df.columns])


def read_raw_trips(spark: SparkSession, path: str) -> DataFrame:
    """A trip file exactly as stored, every column kept, names lower-cased."""
    return lower_names(spark.read.parquet(path))


def read_trips(spark: SparkSession, path: str, layout: T.StructType = CURRENT_LAYOUT) -> DataFrame:
    """A trip file read with a declared layout and conformed to the current one."""
    return conform_trips(spark.read.schema(layout).parquet(path))


def _whole_number_sql(c: str) -> str:
    """A double holding a whole count as ``bigint``; NaN and infinities become NULL."""
    return f"(CASE WHEN NOT isnan({c}) AND abs({c}) < double('inf') THEN try_cast(round({c}) AS BIGINT) END)"


def conform_trips(df: DataFrame, layout: T.StructType = CURRENT_LAYOUT) -> DataFrame:
    """Select the columns of ``layout`` in its order, casting and filling absent ones with NULL."""
    have = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for f in layout.fields:
        src = have.get(f.name)
        target = f.dataType.simpleString()
        if src is None:
            cols.append(f"CAST(NULL AS {target}) AS {f.name}")
        elif src.dataType == f.dataType:
            cols.append(f"`{src.name}` AS {f.name}")
        elif isinstance(f.dataType, (T.LongType, T.IntegerType)) and isinstance(
            src.dataType, (T.DoubleType, T.FloatType)
        ):
            cols.append(f"CAST({_whole_number_sql(f'`{src.name}`')} AS {target}) AS {f.name}")
        else:
            cols.append(f"CAST(`{src.name}` AS {target}) AS {f.name}")
    return df.selectExpr(*cols)


def read_zone_lookup(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The zone list from Parquet or a landed CSV, with the declared columns.

    The CSV reader treats a doubled double quote inside a quoted field as one quote, so
    names that carry quotes arrive intact.
    """
    fmt = fmt or ("csv" if path.lower().endswith(".csv") else "parquet")
    if fmt == "csv":
        raw = (
            spark.read.option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
        raw = lower_names(raw)
        return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ZONE_LAYOUT.fields])
    return spark.read.schema(ZONE_LAYOUT).parquet(path)


def register_bronze(
    spark: SparkSession,
    trips: DataFrame,
    zones: DataFrame,
    trips_name: str = "bronze_trips",
    zones_name: str = "bronze_lookup",
) -> tuple[str, str]:
    """Make the landed inputs queryable by name (session-scoped views)."""
    lower_names(trips).createOrReplaceTempView(trips_name)
    lower_names(zones).createOrReplaceTempView(zones_name)
    return trips_name, zones_name


def landing_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """One row: rows of both landed inputs, every repeat counted."""
    return trips.select(
        F.count(F.lit(1)).alias("bronze_trip_count"),
        zones.select(F.count(F.lit(1))).scalar().alias("bronze_lookup_count"),
    ).select(
        F.col("bronze_trip_count").cast("bigint"),
        F.col("bronze_lookup_count").cast("bigint"),
    )


def list_columns(df: DataFrame) -> DataFrame:
    """One row per column in file order: ``ordinal``, lower-cased ``column_name``, ``data_type``."""
    rows = [(i + 1, f.name.lower(), f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "ordinal int, column_name string, data_type string")
