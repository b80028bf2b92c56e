"""Landing of real monthly files: audits by footer, several deliveries of a month, changed columns."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from made_up import time, trips
from triplake.plans.deliveries import land_deliveries
from triplake.session import fresh_folder
from triplake.sources import lake as lake_io
from triplake.sources.footers import audit_footers, column_changes

FILES = "source_month string, file_id long, landed_at timestamp_ntz, path string"


@pytest.fixture
def files(spark, tmp_path):
    """Made-up deliveries of two months, in landing order by their ids."""
    rows = trips(spark, [{"fare_amount": float(i)} for i in range(5)]).drop("file_id").toArrow()
    good = rows.slice(0, 3)
    swapped = rows.select(rows.column_names[::-1]).rename_columns([c.upper() for c in rows.column_names[::-1]])
    swapped = swapped.set_column(swapped.column_names.index("FARE_AMOUNT"), "FARE_AMOUNT", rows["fare_amount"].cast(pa.float32()))
    contents = {1: good, 2: b"", 3: swapped, 4: b"ab", 5: b"junkPAR1", 6: b"<html>", 7: good.slice(0, 0)}
    listed = []
    for number, content in contents.items():
        path = tmp_path / f"{number}.parquet"
        path.write_bytes(content) if isinstance(content, bytes) else pq.write_table(content, path)
        listed.append(("2023-02" if number == 7 else "2023-01", number, time(f"2024-01-0{number}"), f"file://{path}"))
    listed.append(("2023-03", 8, time("2024-01-08"), str(tmp_path / "absent.parquet")))
    return spark.createDataFrame(listed[::-1], FILES)


def test_the_last_good_file_of_a_month_lands(spark, files):
    lake = fresh_folder(spark, "lake")
    found = {r.file_id: tuple(r)[2:] for r in land_deliveries(spark, files, lake).collect()}
    assert found == {
        1: ("ok", 3, False), 2: ("empty", None, False), 3: ("ok", 5, True), 4: ("truncated", None, False),
        5: ("bad_footer", None, False), 6: ("bad_magic", None, False), 7: ("ok", 0, True), 8: ("missing", None, False),
    }
    landed = lake_io.read_bronze(spark, lake)
    assert sorted(r.fare_amount for r in landed.where("source_month = '2023-01'").collect()) == [0, 1, 2, 3, 4]
    assert dict(lake_io.read_bronze_month(spark, lake, "2023-01").dtypes)["fare_amount"] == "double"
    # An earlier delivery of February alone replaces nothing of January.
    land_deliveries(spark, files.where("file_id = 7"), lake)
    assert lake_io.read_bronze(spark, lake).count() == 5


def test_a_file_without_a_required_column_stops_the_job(spark, files, tmp_path):
    pq.write_table(pa.table({"VendorID": [1]}), tmp_path / "thin.parquet")
    thin = spark.createDataFrame([("2023-04", 9, time("2024-01-09"), str(tmp_path / "thin.parquet"))], FILES)
    lake = fresh_folder(spark, "lake")
    with pytest.raises(ValueError, match="tpep_pickup_datetime"):
        land_deliveries(spark, files.union(thin), lake)
    assert lake_io.read_bronze(spark, lake).count() == 0


def test_changed_columns_follow_the_previous_good_file(spark, tmp_path):
    for name, table in {
        "a": pa.table({"x": [1], "y": ["b"]}), "c": pa.table({"y": ["b"], "x": [1.5], "z": [True]}), "d": pa.table({"z": [True], "x": [2.5]}),
    }.items():
        pq.write_table(table, tmp_path / f"{name}.parquet")
    (tmp_path / "b.parquet").write_bytes(b"junkPAR1")
    listed = [("2023-01", i, time("2024-01-01"), str(tmp_path / f"{name}.parquet")) for i, name in enumerate("abcd")]
    found = column_changes(audit_footers(spark.createDataFrame(listed, FILES)))
    assert {r.file_id: (r.status, r.changed_columns) for r in found.collect()} == {
        0: ("ok", []), 1: ("bad_footer", None), 2: ("ok", ["x", "z"]), 3: ("ok", ["y"]),
    }
