"""Values and tables at the edge of what the readers accept."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from wattsight.functions.parsing import integer_field, seconds_to_ticks
from wattsight.plans import ingest
from wattsight.plans.ingest import ingest_features, latest_uploads, read_quarantine, upsert_features
from wattsight.plans.stage import make_folder, new_work_dir, write_stage
from wattsight.sinks.files import read_csv_table, write_csv_table
from wattsight.sources.signal import parsed_files, samples_and_rejects
from wattsight.streaming.ingest import FeatureSink, feature_path, read_stream_features, run_feature_stream

SIGNAL = ["voltage_lines", "current_lines", "tick_lines"]
LINE = "house string, day string, phase int, line_no bigint, line string"


@pytest.mark.parametrize(
    ("text", "ticks"),
    [("0000000001935619749.5", 19356197495000000), ("123456789012.0000001", 1234567890120000001), ("9" * 30, None), ("1.00000001", None), ("-2.5000000000", -25000000), ("", None), ("1e3", None)],
)
def test_seconds_of_any_length_are_exact_or_refused(spark, text, ticks):
    row = spark.createDataFrame([(text,)], "s string").select(seconds_to_ticks("s").alias("t")).first()["t"]
    assert (row["ticks"], row["exact"]) == (ticks, ticks is not None)


def test_integers_may_have_leading_zeros(spark):
    rows = spark.createDataFrame([("000000000007",), ("99999999999",), ("x",)], "s string").select(integer_field("s").alias("n")).collect()
    assert [r["n"] for r in rows] == [7, None, None]


def test_an_upload_half_a_second_after_a_day_is_late(spark):
    rows = spark.sql(
        "select 1L recording_id, 'H1' house, 'd' day, 1 phases, timestamp_ntz'2031-01-01 00:00:00' started_at,"
        " timestamp_ntz'2031-01-02 00:00:00.5' uploaded_at, '' operator_note"
    )
    out = latest_uploads(rows)
    assert out.first()["late"] and dict(out.dtypes)["uploaded_at"] == "timestamp"


def test_csv_tables_keep_nulls_and_empty_strings_apart(spark):
    rows = [(1, ""), (2, None), (3, ' a "b", c ')]
    path = new_work_dir(spark, "csv")
    write_csv_table(spark.createDataFrame(rows, "n int, s string"), path)
    assert sorted(map(tuple, read_csv_table(spark, path, "n int, s string").collect())) == rows


def test_a_partitioned_stage_without_rows_reads_back(spark):
    df = spark.createDataFrame([], "a string, b int")
    assert write_stage(df, new_work_dir(spark, "empty"), partition_by=["a"]).schema == df.schema


def _samples(df):
    return {tuple(r) for r in df.select("house", "day", "phase", "id_time", "ticks", "real_power").collect()}


def test_a_stream_in_any_order_gives_the_batch_table(spark, small):
    split = new_work_dir(spark, "split")
    for i, name in enumerate(SIGNAL):
        lines = spark.read.parquet(f"{small}/{name}.parquet")
        lines.repartition(3, F.xxhash64("line_no", F.lit(i))).write.parquet(f"{split}/{name}.parquet")
    out = new_work_dir(spark, "stream")
    run_feature_stream(spark, split, out, out + "/progress", max_files=1)
    first = read_stream_features(spark, out).count()
    run_feature_stream(spark, split, out, out + "/progress")
    streamed = read_stream_features(spark, out)
    assert streamed.count() == first == len(_samples(streamed))
    assert _samples(streamed) == _samples(ingest_features(spark, small, new_work_dir(spark, "batch")))


def test_a_replayed_batch_adds_nothing(spark, small):
    files = {k: spark.read.schema(LINE).parquet(f"{small}/{n}.parquet") for k, n in zip(("voltage", "current", "ticks"), SIGNAL)}
    out = new_work_dir(spark, "replay")
    for _ in range(2):
        FeatureSink(out)(samples_and_rejects(parsed_files(files)), 0)
    invalid = parsed_files(files).filter("not ok").select("house", "day", "phase", "line_no", "file", "reason").distinct()
    assert sorted(read_quarantine(spark, out).collect()) == sorted(invalid.collect())
    assert read_stream_features(spark, out).count() == len(_samples(read_stream_features(spark, out))) > 0


def test_a_micro_batch_takes_many_files(spark):
    base, out = new_work_dir(spark, "backlog"), new_work_dir(spark, "stream")
    good = ",".join(["1+2i"] * 6)
    for n in range(3):
        _write_files(spark, base, [("voltage_lines", n, good), ("current_lines", n, good), ("tick_lines", n, f"190000080{n}")])
    run_feature_stream(spark, base, out, out + "/progress")
    rows = spark.read.parquet(feature_path(out)).select("id_time", "batch").collect()
    assert sorted(map(tuple, rows)) == [(0, 0), (1, 0), (2, 0)]


def test_a_folder_has_one_file_of_a_micro_batch_however_many_tasks_there_are(spark, small):
    files = {k: spark.read.schema(LINE).parquet(f"{small}/{n}.parquet") for k, n in zip(("voltage", "current", "ticks"), SIGNAL)}
    out = new_work_dir(spark, "spread")
    FeatureSink(out)(samples_and_rejects(parsed_files(files)).repartition(7), 0)
    table = spark.read.parquet(feature_path(out))
    assert len(table.inputFiles()) == table.select("house", "day").distinct().count() > 0


def _write_files(spark, base, lines):
    """One file of each kind from ``lines``: (kind of file, line number, text), made up for the test."""
    for name in SIGNAL:
        rows = [("H1", "03_17_1900000800", 1, n, text) for kind, n, text in lines if kind == name]
        spark.createDataFrame(rows, LINE).coalesce(1).write.mode("append").parquet(f"{base}/{name}.parquet")


def test_lines_wait_for_their_partners_over_restarts(spark):
    base, out = new_work_dir(spark, "arriving"), new_work_dir(spark, "stream")
    good = ",".join(["1+2i"] * 6)
    deliveries = [
        ([("voltage_lines", 0, good), ("voltage_lines", 5000, good), ("tick_lines", 0, "1900000800.1234567"), ("current_lines", 1, "1+2i")], set()),
        ([("current_lines", 0, good), ("current_lines", 1, "1+2i"), ("voltage_lines", 1, good)], {(0, 19000008001234567)}),
        ([("current_lines", 0, good), ("tick_lines", 5000, "1900000801"), ("tick_lines", 0, "1900000800.1234567"), ("voltage_lines", 0, good)], {(0, 19000008001234567)}),
        ([("current_lines", 5000, good), ("tick_lines", 1, "1900000802")], {(0, 19000008001234567), (5000, 19000008010000000)}),
    ]
    for lines, want in deliveries:
        _write_files(spark, base, lines)
        run_feature_stream(spark, base, out, out + "/progress")
        rows = read_stream_features(spark, out).collect()
        assert len(rows) == len(want) and {(r["id_time"], r["ticks"]) for r in rows} == want
        assert all(r["v_h5"] == r["i_fund"] == (1.0, 2.0) and r["real_power"] == 30.0 for r in rows)
        assert [(r["line_no"], r["file"], r["reason"]) for r in read_quarantine(spark, out).collect()] == [(1, "current", "field_count")]


def test_a_run_stopped_before_its_end_leaves_nothing_twice(spark, odd):
    out = new_work_dir(spark, "stopped")
    table = ingest_features(spark, odd, out)
    rows, rejected = table.count(), sorted(read_quarantine(spark, out).collect())
    assert rejected
    # The list of finished folders is written last; a run that stopped before that has none.
    again = new_work_dir(spark, "stopped")
    make_folder(spark, again)
    for name in ("true", "false"):
        spark.read.parquet(f"{out}/lines/valid={name}").write.partitionBy("house", "day").parquet(f"{again}/lines/valid={name}")
    assert ingest_features(spark, odd, again).count() == rows
    assert sorted(read_quarantine(spark, again).collect()) == rejected
    assert ingest_features(spark, odd, again).count() == rows
    assert sorted(read_quarantine(spark, again).collect()) == rejected


def test_a_folder_sent_again_without_valid_samples_has_no_rows(spark, small):
    out, again = new_work_dir(spark, "merged"), new_work_dir(spark, "again")
    assert upsert_features(spark, small, out).count() > 0
    for name in SIGNAL:
        lines = spark.read.parquet(f"{small}/{name}.parquet")
        lines.withColumn("line", F.lit("damaged for this test")).write.parquet(f"{again}/{name}.parquet")
    log = spark.read.parquet(f"{small}/recordings.parquet")
    log.withColumn("uploaded_at", F.col("uploaded_at") + F.expr("interval 90 days")).write.parquet(os.path.join(again, "recordings.parquet"))
    assert upsert_features(spark, again, out).count() == 0


def test_a_merge_does_not_look_for_its_folders_again_when_it_reads_the_lines(spark, small, monkeypatch):
    plans = []

    def write(df, path, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write_stage(df, path, *args, **kwargs)

    monkeypatch.setattr(ingest, "write_stage", write)
    assert upsert_features(spark, small, new_work_dir(spark, "merged")).count() > 0
    (samples,) = plans
    assert samples.count("FileScan") == 2 * len(SIGNAL)  # each kind of line, and the stored list of folders beside it
    assert "BroadcastHashJoin" in samples and "SortMergeJoin" not in samples


def test_only_new_and_newer_folders_are_merged_again(spark):
    out = new_work_dir(spark, "merged")
    good = ",".join(["1+2i"] * 6)

    def deliver(uploads, lines):
        """Lines and upload log made up for the test: (day, upload time or None) and (day, line number, tick)."""
        base = new_work_dir(spark, "delivered")
        for name in SIGNAL:
            rows = [("H1", day, 1, n, tick if name == "tick_lines" else good) for day, n, tick in lines]
            spark.createDataFrame(rows + rows[:1], LINE).write.parquet(f"{base}/{name}.parquet")
        log = [(k, "H1", day, 1, up, up, None) for k, (day, up) in enumerate(uploads)]
        spark.createDataFrame(
            log, "recording_id long, house string, day string, phases int, started_at string, uploaded_at string, operator_note string"
        ).withColumns({c: F.col(c).cast("timestamp") for c in ("started_at", "uploaded_at")}).write.parquet(f"{base}/recordings.parquet")
        return sorted((r["day"], r["id_time"], r["ticks"]) for r in upsert_features(spark, base, out).collect())

    first = [("a_1", 0, "1"), ("a_1", 1, "2"), ("b_2", 0, "3"), ("c_3", 0, "4"), ("e_5", 0, "no tick")]
    log = [("a_1", "2030-01-01"), ("a_1", "2030-01-02"), ("b_2", "2030-01-01"), ("e_5", "2030-01-01")]
    tick = 10_000_000
    assert deliver(log, first) == [("a_1", 0, tick), ("a_1", 1, 2 * tick), ("b_2", 0, 3 * tick), ("c_3", 0, 4 * tick)]
    # a_1 is uploaded anew, b_2 and c_3 (which the log does not have) are not, d_4 is new.
    second = [("a_1", 0, "5"), ("b_2", 0, "6"), ("c_3", 0, "7"), ("d_4", 0, "8")]
    want = [("a_1", 0, 5 * tick), ("b_2", 0, 3 * tick), ("c_3", 0, 4 * tick), ("d_4", 0, 8 * tick)]
    assert deliver([*log, ("a_1", "2030-01-03")], second) == want
    assert deliver([*log, ("a_1", "2030-01-03")], second) == want
