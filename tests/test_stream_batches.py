"""How streamed files are taken together, and how copies are stored, on made-up rows."""

from made_up import landings, trips
from triplake.session import fresh_folder
from triplake.sources.current import write_copies
from triplake.streaming import daily


def test_small_files_share_a_batch(spark):
    landing, state, progress = (fresh_folder(spark, name) for name in ("landing", "state", "progress"))
    trips(spark, [{"VendorID": n} for n in range(3)]).repartition(3).write.parquet(landing)
    query = daily.start(spark, landing, state, progress)
    query.awaitTermination()
    assert len({p["batchId"] for p in query.recentProgress if p["numInputRows"]}) == 1 == spark.read.parquet(f"{state}/days").select("batch_id").distinct().count()


def test_a_batch_is_read_once_and_a_later_copy_without_clean_trips_counts(spark):
    landing, state, progress = (fresh_folder(spark, name) for name in ("landing", "state", "progress"))
    rows = [{"file_id": 1}, {"file_id": 1, "fare_amount": -1.0}, {"file_id": 2, "fare_amount": -1.0}, {"file_id": 3, "pickup": "2023-02-01T08:00:00"}, {"file_id": 3, "pickup": None}]
    trips(spark, rows).coalesce(1).write.parquet(landing)
    query = daily.start(spark, landing, state, progress)
    query.awaitTermination()
    assert sum(p["numInputRows"] for p in query.recentProgress) == len(rows)
    listed = landings(spark, [(1, "2023-01", 1, True), (2, "2023-01", 2, True), (3, "2023-02", 3, True), (4, "2023-02", 4, True)])
    found = {str(r.pickup_date): (r.total_trips, r.total_revenue) for r in daily.current_metrics(spark, state, listed).collect()}
    assert found == {"2023-02-01": (1, 12.0)}
    assert daily.current_metrics(spark, state, listed.where("file_id = 1")).first().total_trips == 1


def test_copies_get_folders_of_their_own_and_the_session_keeps_its_settings(spark):
    folder, name = fresh_folder(spark, "copies"), "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name, None)
    rows = trips(spark, [{"VendorID": n, "file_id": n % 3} for n in range(9)]).coalesce(1)
    write_copies(rows, folder)
    for copy in range(3):
        own = spark.read.parquet(f"{folder}/file_id={copy}")
        assert sorted(r.VendorID for r in own.collect()) == [copy, copy + 3, copy + 6] and len(own.inputFiles()) == 1
    assert spark.conf.get(name, None) == before
