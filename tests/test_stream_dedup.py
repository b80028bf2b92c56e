"""Deduplication of streamed trips, on made-up rows."""

from made_up import trips
from triplake.session import fresh_folder
from triplake.streaming import dedup


def test_repeated_trips_pass_once_and_the_session_keeps_its_settings(spark):
    landing, out, state = (fresh_folder(spark, name) for name in ("landing", "distinct", "state"))
    before = spark.conf.get(dedup.PROVIDER, None)
    for rows in ([{"VendorID": 1}, {"VendorID": 1}, {"VendorID": 2}], [{"VendorID": 2}, {"VendorID": 6}, {"VendorID": 7, "fare_amount": -1.0}]):
        trips(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        query = dedup.start(spark, landing, out, state)
        query.awaitTermination()
        assert "rocksdb" in str(query.lastProgress["stateOperators"][0]["customMetrics"])
    assert sorted(r.VendorID for r in spark.read.parquet(out).collect()) == [1, 2, 6]
    assert spark.conf.get(dedup.PROVIDER, None) == before
