"""The lake jobs: ingest, refine, aggregate, publish, and the full run.

Each job is a short sequence of Spark actions over DataFrames. The driver only
orchestrates: it resolves which months to work on (a calendar-sized list) and
submits one write per month. Months are independent, so their writes are
submitted from a small thread pool and run as concurrent Spark jobs; a month's
write replaces that month's folder whole, which makes every job safe to rerun
after a failure or a lost executor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from triplake.functions.periods import check_month, requested_months
from triplake.operators import cleaning, metrics
from triplake.schema import project_delivered, project_raw
from triplake.sources import lake as lake_io
from triplake.sources.current import staged_copies
from triplake.sources.file_audit import inspect_files
from triplake.sources.landings import STATUS_OK, copy_status, passing_copies

MONTH_WRITERS = 4


def for_each_month(months: Iterable[str], work: Callable[[str], object], writers: int = MONTH_WRITERS) -> list:
    """Run ``work`` for each month, several months at a time, in submission order."""
    months = list(months)
    if len(months) <= 1 or writers <= 1:
        return [work(m) for m in months]
    with ThreadPoolExecutor(max_workers=min(writers, len(months))) as pool:
        return list(pool.map(work, months))


@dataclass(frozen=True)
class MonthPlan:
    """What ingest does for one month: the copy it lands, or why it lands nothing."""

    source_month: str
    file_id: int | None
    status: str  # 'landed', 'missing' or 'failed'


def plan_ingest(landings: DataFrame, months: list[str]) -> list[MonthPlan]:
    """Decide per month which copy lands: the last passing copy in landing order.

    Copies replace each other whole, so applying them in landed_at order ends
    with the last passing one in bronze; only that one is written. At most one row
    per asked month reaches the driver.
    """
    if not months:
        return []
    month_list = ", ".join(f"'{check_month(m)}'" for m in months)
    scoped = landings.where(f"source_month IN ({month_list})").coalesce(1)
    seen = {r["source_month"] for r in scoped.select("source_month").distinct().collect()}
    last = passing_copies(scoped).where("is_current").select("source_month", "file_id").collect()
    landed = {r["source_month"]: int(r["file_id"]) for r in last}
    plans = []
    for m in sorted(months):
        if m in landed:
            plans.append(MonthPlan(m, landed[m], "landed"))
        else:
            plans.append(MonthPlan(m, None, "failed" if m in seen else "missing"))
    return plans


def resolve_months(requests: DataFrame) -> list[str]:
    """The distinct valid months the run requests ask for (invalid ones are dropped)."""
    return sorted(r["source_month"] for r in requested_months(requests).collect())


def land_month(trips: DataFrame, lake: str, plan: MonthPlan) -> None:
    """Write one month's copy to bronze with all its rows and stored columns.

    The projection binds the copy's schema (a missing column fails here) before
    the month's folder is replaced.
    """
    rows = project_raw(trips.where(f"file_id = {int(plan.file_id)}"))
    lake_io.write_bronze_month(rows, lake, plan.source_month)


def ingest(
    spark: SparkSession, trips: DataFrame, landings: DataFrame, lake: str, months: list[str]
) -> DataFrame:
    """Audit and land the given months; one row per month with what happened.

    Columns: source_month, file_id, landed_rows, status.
    """
    plans = plan_ingest(landings, months)
    summary = spark.createDataFrame(
        [(p.source_month, p.file_id, p.status) for p in plans], "source_month string, file_id bigint, status string"
    )
    to_land = [p for p in plans if p.status == "landed"]
    if to_land:
        rows = staged_copies(project_raw(trips), summary.where("status = 'landed'"))
        for_each_month(to_land, lambda p: land_month(rows, lake, p))
    counts = lake_io.read_bronze(spark, lake).groupBy("source_month").count()
    landed = [p.source_month for p in plans if p.status == "landed"]
    counts = counts.where("source_month IN ({})".format(", ".join(f"'{m}'" for m in landed) or "NULL"))
    return summary.join(counts, "source_month", "left").selectExpr(
        "source_month", "file_id", "CAST(coalesce(`count`, 0) AS BIGINT) AS landed_rows", "status"
    )


def land_files(spark: SparkSession, files: DataFrame, lake: str) -> DataFrame:
    """Audit monthly trip files and land those that pass, each as its month's bronze copy.

    ``files`` has one row per file: source_month and path (any address that Spark reads).
    Files hold the nineteen delivered columns, in any order and letter case and with any
    numeric types. Every file is audited, and the columns of those that pass are checked,
    before any month is written. Returns source_month, path, size_bytes and status; only
    files of status 'ok' have landed. Two files for one month are refused.
    """
    audited = inspect_files(files.select("source_month", "path"))
    good = {}
    for r in audited.where(f"status = '{STATUS_OK}'").collect():
        if check_month(r["source_month"]) in good:
            raise ValueError(f"several files for {r['source_month']}")
        good[r["source_month"]] = project_delivered(spark.read.parquet(r["path"]))
    for_each_month(sorted(good), lambda month: lake_io.write_bronze_month(good[month], lake, month))
    return audited.select("source_month", "path", "size_bytes", "status")


def audit(landings: DataFrame, months: list[str]) -> DataFrame:
    """Audit status of each landed copy of the given months."""
    month_list = ", ".join(f"'{check_month(m)}'" for m in months) or "NULL"
    return landings.where(f"source_month IN ({month_list})").selectExpr(
        "source_month", "file_id", "size_bytes", f"{copy_status()} AS status"
    )


def refine_month(spark: SparkSession, lake: str, month: str) -> int:
    """Clean one bronze month into its silver partition; returns the silver row count.

    Reads the month's bronze copy, keeps the eleven trip columns with fixed
    types (failing before any write if one is missing), and replaces only
    ``silver/source_month=M``. The count is observed during the write, so the
    month is read once.
    """
    check_month(month)
    bronze = lake_io.read_bronze_month(spark, lake, month)
    silver = cleaning.refine(bronze, carry=())
    observed, obs = _observed_count(silver, f"silver_{month}")
    lake_io.write_silver_month(observed, lake, month)
    return int(obs.get.get("rows", 0))


def _observed_count(df: DataFrame, name: str):
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    obs = Observation(name.replace("-", "_"))
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def refine_months(spark: SparkSession, lake: str, months: list[str]) -> dict[str, int]:
    return dict(zip(months, for_each_month(months, lambda m: refine_month(spark, lake, m))))


def aggregate_gold(spark: SparkSession, lake: str) -> int:
    """Rebuild gold from every silver month, sorted by date; returns the gold row count."""
    daily = metrics.daily_metrics(lake_io.read_silver(spark, lake))
    lake_io.write_gold(daily, lake)
    return lake_io.read_gold(spark, lake).count()


def full_run(
    spark: SparkSession,
    trips: DataFrame,
    landings: DataFrame,
    requests: DataFrame,
    lake: str,
    table: str,
) -> DataFrame:
    """Ingest, refine, aggregate and publish the requested months; returns the table.

    Every step replaces whole folders or the whole table, so repeating the run,
    or finishing a run that stopped part-way, leaves the same tables.
    """
    months = resolve_months(requests)
    landed = ingest(spark, trips, landings, lake, months)
    to_refine = sorted(r["source_month"] for r in landed.where("status = 'landed'").select("source_month").collect())
    refine_months(spark, lake, to_refine)
    aggregate_gold(spark, lake)
    return lake_io.publish_table(spark, lake, table)
