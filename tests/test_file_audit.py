import pyarrow as pa
import pyarrow.parquet as pq

import pytest

from trip_tables import data_dir
from triplake.plans import jobs
from triplake.session import fresh_folder
from triplake.sources import lake as lake_io
from triplake.sources.file_audit import inspect_files


def test_each_kind_of_landed_file_gets_its_status(spark, tmp_path):
    ok = tmp_path / "ok.parquet"
    pq.write_table(pa.table({"a": [1, 2]}), ok)
    (tmp_path / "empty.parquet").write_bytes(b"")
    (tmp_path / "short.parquet").write_bytes(b"ab")
    # Made-up error page saved in place of a monthly file.
    (tmp_path / "html.parquet").write_bytes(b"<html>error</html>")
    (tmp_path / "junk.parquet").write_bytes(b"junkPAR1")
    names = ["ok", "empty", "short", "html", "junk", "absent"]
    manifest = spark.createDataFrame([(str(tmp_path / f"{n}.parquet"),) for n in names], "path string")
    got = {r.path.rsplit("/", 1)[1]: r.status for r in inspect_files(manifest).collect()}
    assert got == {
        "ok.parquet": "ok",
        "empty.parquet": "empty",
        "short.parquet": "truncated",
        "html.parquet": "bad_magic",
        "junk.parquet": "ok",
        "absent.parquet": "missing",
    }


def test_good_monthly_files_land_and_bad_ones_do_not(spark, tmp_path):
    # A made-up published file: no file_id, another letter case, whole numbers as int.
    rows = pq.read_table(f"{data_dir('sf0.001')}/trip_records.parquet").slice(0, 50).drop_columns(["file_id"])
    rows = rows.rename_columns(["Airport_fee" if c == "airport_fee" else c for c in rows.column_names])
    rows = rows.set_column(0, "VendorID", rows["VendorID"].cast(pa.int32()))
    pq.write_table(rows, tmp_path / "good.parquet")
    (tmp_path / "empty.parquet").write_bytes(b"")
    (tmp_path / "cut.parquet").write_bytes((tmp_path / "good.parquet").read_bytes()[:-100])
    files = [("2023-01", "good"), ("2023-02", "empty"), ("2023-03", "cut"), ("2023-04", "absent")]
    manifest = spark.createDataFrame([(m, f"file://{tmp_path}/{n}.parquet") for m, n in files], "source_month string, path string")
    lake = fresh_folder(spark, "lake")
    status = {r.source_month: r.status for r in jobs.land_files(spark, manifest, lake).collect()}
    assert status == {"2023-01": "ok", "2023-02": "empty", "2023-03": "bad_magic", "2023-04": "missing"}
    landed = lake_io.read_bronze(spark, lake)
    assert {r.source_month: r["count"] for r in landed.groupBy("source_month").count().collect()} == {"2023-01": 50}
    assert landed.where("airport_fee is not null").count() == 50 - rows["Airport_fee"].null_count
    jobs.refine_month(spark, lake, "2023-01")
    assert lake_io.read_silver(spark, lake).count() > 0


def test_a_file_without_a_column_stops_before_any_write(spark, tmp_path):
    lake = fresh_folder(spark, "lake")
    pq.write_table(pa.table({"VendorID": [1]}), tmp_path / "thin.parquet")
    manifest = spark.createDataFrame([("2023-01", str(tmp_path / "thin.parquet"))], "source_month string, path string")
    with pytest.raises(ValueError, match="tpep_pickup_datetime"):
        jobs.land_files(spark, manifest, lake)
    assert lake_io.read_bronze(spark, lake).count() == 0
