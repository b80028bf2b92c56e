"""Jobs over a fresh lake: reruns change nothing, incremental gold equals a rebuild."""

import math

from trip_tables import data_dir
from triplake import catalog
from pyspark.sql import functions as F

from triplake.plans import jobs
from triplake.schema import project_raw
from triplake.session import fresh_folder
from triplake.sources import lake as lake_io
from triplake.sources import tables


def _norm(rows):
    return sorted(tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows)


def test_full_run_twice_gives_the_same_table(spark):
    root = data_dir("sf0.001")
    lake = fresh_folder(spark, "lake")
    args = (tables.trip_records(spark, root), tables.file_landings(spark, root), tables.run_requests(spark, root))
    first = _norm(jobs.full_run(spark, *args, lake, "t_first").collect())
    second = _norm(jobs.full_run(spark, *args, lake, "t_first").collect())
    assert first == second == _norm(catalog.daily_metrics(spark, root).collect())


def test_incremental_gold_equals_rebuild(spark):
    root = data_dir("odd")
    assert _norm(catalog.job_incremental_gold(spark, root).collect()) == _norm(catalog.daily_metrics(spark, root).collect())


def test_reloading_a_month_with_no_clean_rows_clears_it(spark):
    root = data_dir("sf0.001")
    lake = fresh_folder(spark, "lake")
    trips, landings = tables.trip_records(spark, root), tables.file_landings(spark, root)
    plans = jobs.ingest(spark, trips, landings, lake, ["2023-02"]).collect()
    assert jobs.refine_month(spark, lake, "2023-02") > 0
    # A made-up re-delivery of the month in which every fare is negative.
    file_id = plans[0].file_id
    invalid = project_raw(trips.where(f"file_id = {file_id}")).withColumn("fare_amount", F.lit(-1.0))
    lake_io.write_bronze_month(invalid, lake, "2023-02")
    assert jobs.refine_month(spark, lake, "2023-02") == 0
    assert lake_io.read_silver(spark, lake).where("source_month = '2023-02'").count() == 0
