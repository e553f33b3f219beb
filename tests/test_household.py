"""Whole runs over a house whose only appliance is known to the minute."""

from __future__ import annotations

import datetime as dt

import pytest

from household import HOUSE, KETTLE, MINUTES, ON, START, WATTS, day_name, write_house
from wattsight.jobs import outputs, prediction, use
from wattsight.plans.pipeline import Params
from wattsight.plans.stage import new_work_dir

ON_MINUTES = sum(b - a for a, b in ON)


@pytest.fixture(scope="module")
def house(spark):
    return write_house(spark, hours=2)


def test_later_folders_test_what_earlier_ones_taught(spark, house):
    (row,) = outputs.train_test(spark, house).collect()
    assert (row["day"], row["appliance_name"], row["in_submission"], row["seen_in_training"]) == (day_name(1), "Kettle", True, False)
    assert row["hl"] < row["hl0"] / 2 and row["sensitivity"] > 0.9


def test_configured_folders_are_followed_and_overlap_is_flagged(spark, house):
    first = ((HOUSE, day_name(0)),)
    (row,) = outputs.train_test(spark, house, Params(train_folders=first, test_folders=first)).collect()
    assert (row["day"], row["seen_in_training"]) == (day_name(0), True)


def test_held_out_tags_are_found_and_training_tags_count_neither_way(spark, house):
    (row,) = outputs.cross_validate(spark, house).collect()
    assert row["day"] == day_name(1) and row["sensitivity"] == 1.0 and row["hl"] < row["hl0"]


def test_minutes_and_energy_of_the_kettle(spark, house):
    rows = use.energy_use(spark, house).collect()
    assert {r["day"] for r in rows} == {day_name(0), day_name(1)}
    for r in rows:
        assert abs(r["on_minutes"] - ON_MINUTES) <= 2 * len(ON)
        assert r["watts"] == pytest.approx(WATTS, rel=0.2)
        assert r["energy_wh"] == pytest.approx(r["watts"] * r["on_minutes"] / 60)
        # 120 W all the hour and the kettle on top; a sample stands for 0.167 s instead of a sixth.
        assert r["folder_wh"] == pytest.approx((120 + WATTS * ON_MINUTES / MINUTES) * 6 * 0.167, rel=1e-6)
    steps = use.appliance_on_time(spark, house).collect()
    assert all(1 <= r["on_minutes"] <= r["scored_minutes"] <= MINUTES for r in steps)


def test_load_by_hour_of_a_zone_with_an_odd_quarter(spark, house):
    rows = use.load_by_local_hour(spark, house).collect()
    start = dt.datetime.fromtimestamp(START, dt.timezone(dt.timedelta(hours=5, minutes=45)))
    hours = [(start + dt.timedelta(hours=h)) for h in range(3)]
    assert sorted((r["local_date"], r["local_hour"]) for r in rows) == [(h.date(), h.hour) for h in hours]
    assert sorted(r["n_samples"] for r in rows) == [5400, 16200, 21600]


def test_the_submission_is_filled_and_reloaded(spark, house):
    out = new_work_dir(spark, "filled")
    rows = prediction.fill_submission(spark, house, out_dir=out).collect()
    assert sorted(r["slot_id"] for r in rows) == sorted([-1, *(h * MINUTES + m for h in range(2) for m in range(1, MINUTES - 1))])
    found = {r["slot_id"]: r["predicted"] for r in rows}
    assert found[-1] == 0
    for h in range(2):
        assert all(found[h * MINUTES + m] == 1 for a, b in ON for m in range(a + 1, b))
        assert found[h * MINUTES + 2] == 0 and found[h * MINUTES + 55] == 0
    again = prediction.fill_submission(spark, house, out_dir=out, reload=True).collect()
    assert sorted(again) == sorted(rows)
    wrong = spark.read.parquet(out + "/thresholds").selectExpr("house", "appliance_id", "-1.0D thr_on", "thr_off").collect()
    spark.createDataFrame(wrong, "house string, appliance_id int, thr_on double, thr_off double").write.mode("overwrite").parquet(out + "/thresholds")
    with pytest.raises(Exception, match="ON threshold can't be negative"):
        prediction.fill_submission(spark, house, out_dir=out, reload=True)


def test_new_uploads_are_detected_from_earlier_folders(spark):
    base = write_house(spark, hours=2, tagged=1)
    out = new_work_dir(spark, "uploads")
    for _ in range(2):
        rows = prediction.detect_new_uploads(spark, base, out_dir=out).collect()
        assert {(r["day"], r["appliance_id"]) for r in rows} == {(day_name(1), KETTLE)}
        starts = sorted((r["on_ticks"] / 1e7 - START - 3600) / 60 for r in rows)
        assert starts == pytest.approx([a for a, _ in ON], abs=1.1)
    assert spark.read.parquet(out + "/intervals").count() == len(ON)


def test_settings_that_make_no_sense_are_refused():
    with pytest.raises(ValueError, match="unknown feature"):
        Params(feature="net_power")
    with pytest.raises(ValueError, match="two thresholds"):
        Params(n_thresholds=1)
