"""Recording folders read from files, and hours of use from tags."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from wattsight.jobs.use import use_by_local_hour
from wattsight.plans.stage import new_work_dir
from wattsight.sources.folders import import_folders, read_folders
from wattsight.sources.tables import read_table, signal_lines


def _write(root: str, name: str, lines: list[str]) -> None:
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.writelines(line + "\n" for line in lines)


def test_lines_keep_their_numbers_over_many_splits(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    long = [f"{i},é" * (i % 7) for i in range(5000)]
    odd = ["", '  3,"Kettle, big",1,2 ', ""]
    _write(root, "H1/Tagged_Training_03_17_19/LF2V.csv", long)
    _write(root, "House ö+ 2%/Tagged_Training_03_18_20/TaggingInfo.csv", odd)
    _write(root, "H1/Tagged_Training_03_17_19/TimeTicks1.csv", ["1.5"])
    _write(root, "H1/Tagged_Training_03_17_19/LF1I.csv", [])
    _write(root, "H1/Tagged_Training_03_17_19/Notes.csv", ["not part of a recording"])
    kept = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        base = new_work_dir(spark, "imported")
        rows = {tuple(r) for r in import_folders(spark, root, base).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", kept)
    want = {("H1", "03_17_19", "voltage", 2, i, line) for i, line in enumerate(long)}
    want |= {("House ö+ 2%", "03_18_20", "tags", 0, i, line) for i, line in enumerate(odd)}
    want |= {("H1", "03_17_19", "ticks", 1, 0, "1.5")}
    assert rows == want
    assert signal_lines(spark, base, "voltage").count() == len(long)
    assert read_table(spark, base, "tag_lines").count() == len(odd)


def test_lines_are_numbered_where_they_are_read(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for house in ("H1", "H2"):
        _write(root, f"{house}/Tagged_Training_03_17_19/LF2V.csv", ["a", "b"])
    lines = read_folders(spark, root, "voltage")
    assert {tuple(r) for r in lines.collect()} == {(h, "03_17_19", 2, i, t) for h in ("H1", "H2") for i, t in enumerate("ab")}
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan and "regexp" not in plan


def test_overlapping_tags_count_once_and_are_cut_at_local_hours(spark):
    base = new_work_dir(spark, "tags")
    # 2031-11-02 04:30 UTC is 00:30 in New York; its clocks go back an hour at 06:00 UTC.
    start = int(dt.datetime(2031, 11, 2, 4, 30, tzinfo=dt.timezone.utc).timestamp())
    tags = [(3, 0, 1800), (3, 900, 1800 + 2 * 3600 + 600), (3, 0, 1800), (3, 50, 50), (3, 90, 60), (4, 0, 1)]
    lines = [("H1", "03_17_19", i, f'{a},"x",{start + b},{start + e}.5') for i, (a, b, e) in enumerate(tags) if e > b]
    lines += [("H1", "03_17_19", 90 + i, f'{a},"x",{start + b},{start + e}') for i, (a, b, e) in enumerate(tags) if e <= b]
    spark.createDataFrame(lines, "house string, day string, line_no bigint, line string").write.parquet(f"{base}/tag_lines.parquet")
    spark.sql("select * from values (2L, 'H1', 'UTC'), (1L, 'H1', 'America/New_York') t(house_id, house_code, tz)").write.parquet(
        f"{base}/houses.parquet"
    )
    day = dt.date(2031, 11, 2)
    got = {tuple(r) for r in use_by_local_hour(spark, base).collect()}
    assert got == {("H1", 3, day, 0, 1800.0), ("H1", 3, day, 1, 7200.0), ("H1", 3, day, 2, 600.5), ("H1", 4, day, 0, 1.5)}
