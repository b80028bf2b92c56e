"""Column names and canonical types of the trip layers.

Raw monthly files carry twenty stored columns. Silver keeps eleven of them with
fixed types, adds the duration and calendar columns, and is partitioned by the
month of the file a trip arrived in. Gold holds one row per pickup date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The twenty columns of a delivered monthly trip file, in stored order.
RAW_FIELDS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.LongType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.DoubleType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.LongType()),
    ("DOLocationID", T.LongType()),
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
    ("file_id", T.LongType()),
]
RAW_COLUMNS = [name for name, _ in RAW_FIELDS]

# A file as published has all of these but the number of its copy, which the landing area adds.
DELIVERED_FIELDS = [(name, dtype) for name, dtype in RAW_FIELDS if name != "file_id"]

# The eleven trip columns silver keeps, in silver order, with canonical types.
TRIP_FIELDS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.LongType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("fare_amount", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("payment_type", T.LongType()),
    ("PULocationID", T.LongType()),
    ("DOLocationID", T.LongType()),
]
TRIP_COLUMNS = [name for name, _ in TRIP_FIELDS]

DERIVED_FIELDS: list[tuple[str, T.DataType]] = [
    ("trip_duration_min", T.DoubleType()),
    ("pickup_date", T.DateType()),
    ("pickup_year", T.IntegerType()),
    ("pickup_month", T.IntegerType()),
    ("pickup_day", T.IntegerType()),
    ("pickup_hour", T.IntegerType()),
]

SILVER_FIELDS = TRIP_FIELDS + DERIVED_FIELDS + [("source_month", T.StringType())]
SILVER_COLUMNS = [name for name, _ in SILVER_FIELDS]

GOLD_FIELDS: list[tuple[str, T.DataType]] = [
    ("pickup_date", T.DateType()),
    ("total_trips", T.LongType()),
    ("total_revenue", T.DoubleType()),
    ("avg_fare_amount", T.DoubleType()),
    ("avg_trip_distance", T.DoubleType()),
    ("avg_trip_duration_min", T.DoubleType()),
]
GOLD_COLUMNS = [name for name, _ in GOLD_FIELDS]

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"


def struct_of(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMA = struct_of(RAW_FIELDS)
SILVER_SCHEMA = struct_of(SILVER_FIELDS)
GOLD_SCHEMA = struct_of(GOLD_FIELDS)


def _typed(name: str, dtype: T.DataType) -> Column:
    # A cast to the type already stored is removed by the optimizer, so files
    # that match the canonical types scan with no extra work.
    return F.col(name).cast(dtype).alias(name)


def require_columns(df: DataFrame, names: list[str]) -> None:
    """Fail before any work when a required column is absent."""
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise ValueError(f"missing required trip columns: {', '.join(missing)}")


def project_trips(df: DataFrame, extra: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Keep the eleven trip columns in silver order with canonical types.

    Extra columns are dropped (``extra`` names any to carry along, such as the
    source month); a missing required column raises instead of becoming null.
    """
    require_columns(df, TRIP_COLUMNS)
    return df.select(*[_typed(n, t) for n, t in TRIP_FIELDS], *extra)


def project_delivered(df: DataFrame) -> DataFrame:
    """The columns of a published monthly file in stored order with canonical names and types.

    Published files differ in the letter case of names and in numeric types.
    """
    stored = {c.lower(): c for c in df.columns}
    renamed = df.select(*[F.col(f"`{stored[n.lower()]}`").alias(n) for n, _ in DELIVERED_FIELDS if n.lower() in stored])
    require_columns(renamed, [n for n, _ in DELIVERED_FIELDS])
    return renamed.select(*[_typed(n, t) for n, t in DELIVERED_FIELDS])


def project_raw(df: DataFrame, extra: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Keep the twenty stored columns in stored order with canonical types."""
    require_columns(df, RAW_COLUMNS)
    return df.select(*[_typed(n, t) for n, t in RAW_FIELDS], *extra)
