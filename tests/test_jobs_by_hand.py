"""Jobs on a few lines made up for the test, against results worked out by hand or by a plain loop."""

from __future__ import annotations

import pytest

from household import HOUSE, KETTLE, ON, WATTS, write_house
from wattsight.jobs import detection, outputs, signal
from wattsight.operators.metrics import METRIC_COLS, macro
from wattsight.operators.signatures import restrict_to_submission
from wattsight.operators.thresholds import random_thresholds
from wattsight.plans.stage import new_work_dir

DAYS = ("03_17_1900000800", "03_18_1900087200")
REST = ",0+0i" * 5
#: Volts of the fundamental by line of the first day; one ampere flows, so they are watts too.
VOLTS = [1, 12, 20, 33]


@pytest.fixture(scope="module")
def lines(spark):
    base = new_work_dir(spark, "few-lines")
    schema = "house string, day string, phase int, line_no bigint, line string"

    def write(name, rows, schema=schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{base}/{name}.parquet")

    first, second = [("H1", day, 1) for day in DAYS]
    volts = [(*first, n, f"{v}+0i{REST}") for n, v in enumerate(VOLTS)]
    write("voltage_lines", [*volts, volts[1], (*second, 0, f"7+0i{REST}"), (*second, 1, f"8+0i{REST}")])
    amps = [(*first, n, f"1+0i{REST}") for n in range(4)]
    odd = [(*second, 0, f"1+0i{REST}"), (*second, 1, f"1+0i{REST}"), (*second, 2, "1+0i,2+0i"), (*second, 3, f"one{REST}")]
    write("current_lines", [*amps, amps[2], *odd])
    write("tick_lines", [(*f, n, f"{start + n}.5") for f, start, k in ((first, 1900000800, 4), (second, 1900087200, 2)) for n in range(k)])
    tag = "house string, day string, line_no bigint, line string"
    write("tag_lines", [
        ("H1", DAYS[0], 0, '3,"Kettle",10,20'), ("H1", DAYS[0], 1, '3,"Kettle",30,40'), ("H1", DAYS[0], 1, '3,"Kettle",30,40'),
        ("H1", DAYS[0], 2, '3,"Kettle",50,50'), ("H1", DAYS[1], 0, '3,"Kettle",10,20'), ("H1", DAYS[1], 1, '5,"Lamp",10,20'),
    ], tag)
    write("submission_slots", [(0, "H1", 5, 60, 0), (1, "H1", 5, 120, 0), (2, "H1", 9, 60, 0)], "slot_id bigint, house string, appliance_id int, ts_sec bigint, predicted int")
    return base


@pytest.fixture(scope="module")
def house(spark):
    return write_house(spark, hours=1)


def test_only_lines_of_six_complex_numbers_are_read(spark, lines):
    rows = signal.current_complex(spark, lines).collect()
    assert sorted((r["day"], r["line_no"]) for r in rows) == [*((DAYS[0], n) for n in range(4)), (DAYS[1], 0), (DAYS[1], 1)]
    assert all(tuple(r[4]) == (1.0, 0.0) and tuple(r[9]) == (0.0, 0.0) for r in rows)


def test_files_are_joined_line_by_line(spark, lines):
    rows = signal.zipped_lines(spark, lines).collect()
    assert sorted(r["text"] for r in rows) == sorted(f"{v}+0i{REST}, 1+0i{REST}" for v in [*VOLTS, 7, 8])


def test_series_are_summed_and_compared_with_a_ramp(spark, lines):
    stats = {r["day"]: r for r in signal.series_stats(spark, lines).collect()}
    assert (stats[DAYS[0]]["n_rows"], stats[DAYS[0]]["sum_real_power_fund"], stats[DAYS[0]]["mean_real_power_fund"]) == (4, 66.0, 16.5)
    assert (stats[DAYS[1]]["min_real_power_fund"], stats[DAYS[1]]["max_real_power_fund"]) == (7.0, 8.0)
    assert stats[DAYS[0]]["max_ticks"] - stats[DAYS[0]]["min_ticks"] == 3 * 10**7
    near = {r["day"]: (r["n"], r["msd"]) for r in signal.early_distance(spark, lines).collect()}
    assert near == {DAYS[0]: (4, 1.0 + 4 + 0 + 9), DAYS[1]: (2, 49.0 + 4)}


def test_signatures_of_appliances_asked_for_are_kept_once(spark):
    learned = spark.createDataFrame([("H1", 1), ("H1", 2), ("H2", 2)], "house string, appliance_id int")
    asked = spark.createDataFrame([("H1", 2), ("H1", 2), ("H1", 9)], "house string, appliance_id int")
    assert [tuple(r) for r in restrict_to_submission(learned, asked).collect()] == [("H1", 2)]


def test_signatures_hold_the_whole_step_of_the_kettle(spark, house):
    for job in (detection.submission_signatures, detection.signatures_to_predict):
        (row,) = job(spark, house).collect()
        assert (row["house"], row["appliance_id"], row["n_edges"]) == (HOUSE, KETTLE, len(ON))
        assert sum(row["on_signature"]) == pytest.approx(WATTS) and sum(row["off_signature"]) == pytest.approx(-WATTS)


def test_stored_signatures_are_read_instead_of_learned_again(spark, house):
    path = new_work_dir(spark, "stored") + "/signatures"
    learned = outputs.signature_stage(spark, house, path=path).collect()
    assert outputs.signature_stage(spark, "/no/such/folder", path=path).collect() == learned != []


def test_stored_scores_have_the_least_distance_of_every_minute(spark, house):
    rows = outputs.score_tables(spark, house).collect()
    least: dict[int, tuple] = {}
    for r in rows:
        if r["kind"] == "full":
            a = least.get(r["bin"] // 60, (float("inf"),) * 3)
            least[r["bin"] // 60] = (min(a[0], r["ticks"]), min(a[1], r["msd_on"]), min(a[2], r["msd_off"]))
    binned = {r["bin"]: r for r in rows if r["kind"] == "downsampled"}
    assert {b: (r["ticks"], r["msd_on"], r["msd_off"]) for b, r in binned.items()} == least
    assert all(r["score_on"] == pytest.approx(1 / (r["msd_on"] + 0.01)) and r["score_off"] == pytest.approx(-1 / (r["msd_off"] + 0.01)) for r in binned.values())


def test_interval_files_hold_the_pairs_of_every_threshold(spark, house):
    stored = sorted(map(tuple, outputs.interval_files(spark, house).collect()))
    assert stored == sorted(map(tuple, detection.paired_intervals(spark, house).collect())) != []
    assert all(on < off for *_, on, off in stored)


def test_random_thresholds_are_a_sample_without_repeats(spark):
    scores = [("h", "d", 1, b, (-1.0) ** b * b) for b in range(50)] + [("h", "d", 2, b, 0.5) for b in range(3)]
    df = spark.createDataFrame(scores, "house string, day string, appliance_id int, bin bigint, score_on double")
    rows = random_thresholds(df, 20).collect()
    first = [r["thr"] for r in sorted(rows, key=lambda r: r["rank"]) if r["appliance_id"] == 1]
    assert len(first) == len(set(first)) == 20 and first == sorted(first) and set(first) <= set(map(float, range(50)))
    assert sorted((r["rank"], r["thr"]) for r in rows if r["appliance_id"] == 2) == [(1, 0.5), (2, 0.5), (3, 0.5)]


def test_averages_leave_out_appliances_without_a_result(spark):
    values = {"hl": (0.1, 0.3, None), "hl0": (0.2, 0.6, None), "sensitivity": (1.0, 0.5, None), "precision": (0.5, 0.5, None)}
    rows = [("h", "d", i, *(values.get(c, (0.0,) * 3)[i] for c in METRIC_COLS)) for i in range(3)]
    best = spark.createDataFrame(rows, "house string, day string, appliance_id int, " + ", ".join(f"{c} double" for c in METRIC_COLS))
    (row,) = macro(best).collect()
    assert row["n_appliances"] == 2
    assert [row[c] for c in ("mean_hl", "mean_hl0", "mean_sensitivity", "mean_precision", "ratio")] == pytest.approx([0.2, 0.4, 0.75, 0.5, 0.5])
