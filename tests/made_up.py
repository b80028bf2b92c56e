"""Small made-up trips and file copies for tests."""

import datetime as dt

from triplake.operators import cleaning
from triplake.schema import RAW_FIELDS, RAW_SCHEMA

LANDINGS = "file_id long, source_month string, file_name string, source_url string, landed_at timestamp_ntz, size_bytes long, trailer binary"


def time(text):
    return None if text is None else dt.datetime.fromisoformat(text)


def trips(spark, rows):
    """Raw trips from dicts of what differs from a plain card trip of ten minutes."""
    usual = {
        "VendorID": 1, "passenger_count": 1.0, "trip_distance": 2.0, "PULocationID": 1, "DOLocationID": 2,
        "payment_type": 1, "fare_amount": 10.0, "tip_amount": 2.0, "total_amount": 12.0, "file_id": 1,
    }
    full = []
    for row in rows:
        row = {**usual, **row}
        pickup = time(row.pop("pickup", "2023-01-02T08:00:00"))
        dropoff = time(row.pop("dropoff")) if "dropoff" in row else pickup and pickup + dt.timedelta(minutes=10)
        row |= {"tpep_pickup_datetime": pickup, "tpep_dropoff_datetime": dropoff}
        full.append(tuple(row.pop(name, None) for name, _ in RAW_FIELDS))
        assert not row, f"no such column: {row}"
    return spark.createDataFrame(full, RAW_SCHEMA)


def silver(spark, rows, month="2023-01"):
    return cleaning.refine(trips(spark, rows).selectExpr("*", f"'{month}' AS source_month"))


def landings(spark, rows):
    """File copies from (file_id, month, day landed, whether it passes)."""
    return spark.createDataFrame(
        [(i, m, f"yellow_tripdata_{m}.parquet", "made up", time(f"2024-01-{day:02}"), 100, bytearray(b"PAR1" if good else b"junk")) for i, m, day, good in rows], LANDINGS
    )
