"""Publishing of changed days only, on made-up copies of monthly files."""

import math
import uuid
from pathlib import Path

from made_up import landings, silver, trips
from triplake.operators import cleaning, metrics
from triplake.plans import publishing
from triplake.session import fresh_folder
from triplake.sources.current import current_rows

ROWS = [
    {"file_id": 1, "pickup": "2023-01-01T08:00:00"},
    {"file_id": 1, "pickup": "2023-01-02T08:00:00", "total_amount": float("nan")},
    {"file_id": 1, "pickup": "2023-01-03T08:00:00"},
    {"file_id": 2, "pickup": "2023-01-31T08:00:00", "total_amount": None},
    {"file_id": 2, "pickup": "2023-02-01T08:00:00"},
    # The second copy of January amends the first day, keeps the second, and lacks the third.
    {"file_id": 3, "pickup": "2023-01-01T08:00:00", "total_amount": 13.0},
    {"file_id": 3, "pickup": "2023-01-02T08:00:00", "total_amount": float("nan")},
    {"file_id": 4, "pickup": "2023-01-09T08:00:00"},  # a copy that fails its audit
]
COPIES = [(1, "2023-01", 1, True), (2, "2023-02", 2, True), (3, "2023-01", 4, True), (4, "2023-01", 5, False)]


def new_name():
    return f"days_{uuid.uuid4().hex[:10]}"


def plain(rows):
    return sorted(tuple("nan" if isinstance(v, float) and math.isnan(v) else str(v) for v in r) for r in rows)


def day_files(spark, table):
    folder = next(r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {table}").collect() if r.col_name == "Location")
    return {str(p): p.stat().st_mtime_ns for p in Path(folder.removeprefix("file:")).glob("pickup_date=*/*.parquet")}


def test_only_changed_days_are_republished(spark):
    records, copies, lake, table = trips(spark, ROWS), landings(spark, COPIES), fresh_folder(spark, "lake"), new_name()
    publishing.publish_copies(spark, records, copies.where("file_id < 3"), lake, table)
    before = day_files(spark, table)
    log = publishing.publish_copies(spark, records, copies, lake, table)
    assert plain(log.collect()) == plain([
        (1, "2023-01-01", "added", None, 1, None, 12.0), (1, "2023-01-02", "added", None, 1, None, math.nan), (1, "2023-01-03", "added", None, 1, None, 12.0),
        (2, "2023-01-31", "added", None, 1, None, None), (2, "2023-02-01", "added", None, 1, None, 12.0),
        (3, "2023-01-01", "changed", 1, 1, 12.0, 13.0), (3, "2023-01-03", "removed", 1, None, 12.0, None),
    ])
    after = day_files(spark, table)
    kept = {p for p in before if "01-01" not in p and "01-03" not in p}
    assert {p: before[p] for p in kept} == {p: t for p, t in after.items() if p in before} and len(after) == 4
    rebuilt = metrics.daily_metrics(cleaning.refine(current_rows(records, copies)))
    assert plain(spark.table(table).select(rebuilt.columns).collect()) == plain(rebuilt.collect())
    again = publishing.publish_copies(spark, records, copies, lake, table)
    assert plain(again.collect()) == plain(log.collect()) and day_files(spark, table) == after


def test_a_version_that_stopped_part_way_is_applied_again(spark, monkeypatch):
    gold, lake, table = metrics.daily_metrics(silver(spark, ROWS[:3])), fresh_folder(spark, "lake"), new_name()
    with monkeypatch.context() as stop:
        stop.setattr(publishing, "_apply", lambda *args: 1 / 0)
        try:
            publishing.publish_changes(spark, gold, lake, table, 1)
        except ZeroDivisionError:
            pass
    assert spark.table(table).count() == 0
    publishing.publish_changes(spark, gold, lake, table, 1)
    assert spark.table(table).count() == publishing.read_changes(spark, lake).count() == 3
