"""Operators checked against brute-force Python versions on small rows built here."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from wattsight.operators import labels, peaks, resample, signatures, similarity
from wattsight.operators.joins import asof_nearest
from wattsight.plans.blocks import dense_positions

KEYS = ["house", "day", "appliance_id"]


def test_forward_moving_average_golden(spark):
    xs = [-101, 100, 105, -100, -90, -120, 50, 20, -20, -40]
    df = spark.createDataFrame(
        [("h", "d", 1, i + 1, float(x)) for i, x in enumerate(xs)], "house string, day string, phase int, id_time bigint, x double"
    )
    got = resample.moving_average(df, "x", 4, "m").orderBy("id_time").collect()
    want = [1.0, 3.75, -51.25, -65, -35, -17.5, 2.5, -13.333333333333334, -30, -40]
    assert [round(r["m"], 9) for r in got] == [round(w, 9) for w in want]


def _series_rows(seed, n_series=3, n=200, gap_every=17):
    rnd = random.Random(seed)
    rows = []
    for s in range(n_series):
        ids = [i for i in range(n) if i % gap_every != 5]
        for i in ids:
            rows.append((f"h{s}", "d", 1, i, float(rnd.randint(-50, 50))))
    return rows


def test_halo_blocks_equal_unblocked_windows(spark):
    rows = _series_rows(1)
    df = spark.createDataFrame(rows, "house string, day string, phase int, id_time bigint, x double")
    small = resample.moving_average(df, "x", 6, "m", block_rows=12)
    big = resample.moving_average(df, "x", 6, "m", block_rows=1_000_000)
    assert small.exceptAll(big).count() == 0 and big.exceptAll(small).count() == 0
    d_small = resample.first_difference(df, "x", "d", block_rows=7)
    by_id = {}
    for h, _, _, i, x in rows:
        by_id.setdefault(h, []).append((i, x))
    want = set()
    for h, pts in by_id.items():
        pts.sort()
        prev = None
        for i, x in pts:
            want.add((h, i, x - (prev if prev is not None else 0.0)))
            prev = x
    got = {(r["house"], r["id_time"], r["d"]) for r in d_small.collect()}
    assert got == want


def test_preprocess_keeps_block_multiple(spark):
    rows = _series_rows(2, n_series=2, n=120)
    df = spark.createDataFrame(rows, "house string, day string, phase int, id_time bigint, real_power_fund double")
    df = df.withColumn("ticks", F.col("id_time") * 10)
    a = resample.preprocess(df, block_rows=13)
    b = resample.preprocess(df, block_rows=1_000_000)
    assert a.count() == b.count() > 0
    assert a.exceptAll(b).count() == 0


def test_dense_positions_over_blocks(spark):
    rows = [("a", i * 3) for i in range(50)] + [("b", i) for i in range(7)]
    df = spark.createDataFrame(rows, "s string, v bigint")
    got = dense_positions(df, ["s"], [F.floor(F.col("v") / 10)], ["v"], out="p").collect()
    for r in got:
        want = r["v"] // 3 if r["s"] == "a" else r["v"]
        assert r["p"] == want


def _brute_pairs(pos, neg):
    """The pairing loop: walk positives in time, keep the higher head, emit at the first negatives."""
    pos = sorted(pos)
    out = []
    if not pos:
        return out
    head = pos[0]
    for nxt in pos[1:] + [(float("inf"), None)]:
        between = [n for n in neg if head[0] <= n[0] < nxt[0]]
        if between:
            low = min(between, key=lambda n: (n[1], n[0]))
            out.append((head[0], low[0]))
            head = nxt
        elif nxt[1] is not None and nxt[1] > head[1]:
            head = nxt
        if head[1] is None:
            break
    return out


def test_pairing_matches_loop(spark):
    rnd = random.Random(5)
    pos_rows, neg_rows, want = [], [], {}
    for case in range(150):
        times = rnd.sample(range(0, 60), rnd.randint(0, 14))
        pos, neg = [], []
        for t in times:
            if rnd.random() < 0.5:
                pos.append((t * 10, float(rnd.randint(1, 4))))
            else:
                neg.append((t * 10, float(-rnd.randint(1, 4))))
        if rnd.random() < 0.2 and pos:
            neg.append((pos[0][0], -1.0))  # a negative at the tick of a positive
        key = ("h", f"d{case}", 1)
        pos_rows += [(*key, t, t // 10, s) for t, s in pos]
        neg_rows += [(*key, t, t // 10, s) for t, s in neg]
        want[key] = sorted(_brute_pairs(pos, neg))
    schema = "house string, day string, appliance_id int, ticks bigint, bin bigint, score double"
    got_rows = peaks.pair_intervals(
        spark.createDataFrame(pos_rows, schema), spark.createDataFrame(neg_rows, schema), KEYS
    ).collect()
    got = {}
    for r in got_rows:
        got.setdefault((r["house"], r["day"], r["appliance_id"]), []).append((r["on_ticks"], r["off_ticks"]))
    for k in want:
        assert sorted(got.get(k, [])) == want[k], k


def test_peaks_plateau_is_not_a_peak(spark):
    rows = [("h", "d", 1, b, b * 10, s) for b, s in enumerate([0.1, 0.1, 0.1, 0.5, 0.2, 0.3, 0.3, 0.9])]
    df = spark.createDataFrame(rows, "house string, day string, appliance_id int, bin bigint, ticks bigint, score_on double")
    got = sorted(r["bin"] for r in peaks.peaks(df, "score_on", True, 0.0).collect())
    # bin 5 (0.3 beside 0.2 and 0.3) is the greatest of a non-flat range; bins 0-2 are flat
    assert got == [3, 5, 7]
    below = df.withColumn("score_off", F.col("score_on") - 1)
    neg = sorted(r["bin"] for r in peaks.peaks(below, "score_off", False, 0.0).collect())
    assert neg == [2, 4, 6]


def test_thresholds_of_the_wrong_sign_are_refused(spark):
    rows = [("h", "d", 1, b, b * 10, s, -s) for b, s in enumerate([0.1, 0.5, 0.2])]
    df = spark.createDataFrame(rows, "house string, day string, appliance_id int, bin bigint, ticks bigint, score_on double, score_off double")
    for positive, threshold in ((True, -0.1), (False, 0.1)):
        with pytest.raises(ValueError, match="ON threshold can't be negative"):
            peaks.peaks(df, "score_on", positive, threshold)
    for pair in ((-0.1, -0.1), (0.1, 0.1)):
        grid = spark.createDataFrame([("h", "d", 1, 0, *pair)], "house string, day string, appliance_id int, idx int, thr_on double, thr_off double")
        with pytest.raises(Exception, match="ON threshold can't be negative"):
            peaks.intervals_for_thresholds(df, grid).collect()


def _covered(t, on, off, w):
    return (on <= t <= off) or (abs(t - on) < w and abs(t - off) < w)


def test_labels_match_predicate(spark):
    rnd = random.Random(3)
    w = 7
    steps, ivs, want = [], [], {}
    for case in range(60):
        key = ("h", f"d{case}", 1)
        case_iv = []
        for _ in range(rnd.randint(0, 4)):
            on = rnd.randint(0, 100)
            off = on + rnd.randint(-10, 20)
            case_iv.append((on, off))
            ivs.append((*key, on, off))
        for t in range(0, 110, 3):
            steps.append((*key, t))
            want[(*key, t)] = int(any(_covered(t, on, off, w) for on, off in case_iv))
    s = spark.createDataFrame(steps, "house string, day string, appliance_id int, ticks bigint")
    iv = spark.createDataFrame(ivs, "house string, day string, appliance_id int, on_ticks bigint, off_ticks bigint")
    got = {(r["house"], r["day"], r["appliance_id"], r["ticks"]): r["lab"] for r in labels.label_steps(s, iv, KEYS, "lab", w_ticks=w).collect()}
    assert got == want


def test_labels_of_many_pairs_match_those_of_each(spark):
    rnd = random.Random(8)
    pairs = [0, 1, 5, 62, 63, 64, 129]
    steps = [("h", f"d{d}", 1, t, 7.0) for d in range(6) for t in range(0, 200, 3)]
    ranges = [("h", f"d{rnd.randrange(7)}", 1, rnd.choice(pairs), on := rnd.randrange(200), on + rnd.randrange(-5, 40)) for _ in range(90)]
    s = spark.createDataFrame(steps, "house string, day string, appliance_id int, ticks bigint, score double")
    iv = spark.createDataFrame(ranges, "house string, day string, appliance_id int, idx int, on_ticks bigint, off_ticks bigint")
    got = labels.label_steps_by_pair(s, iv, KEYS, pairs, "lab", w_ticks=4)
    each = s.crossJoin(spark.createDataFrame([(i,) for i in pairs], "idx int"))
    want = labels.label_steps(each, iv, [*KEYS, "idx"], "lab", w_ticks=4).select(*got.columns)
    assert sorted(got.collect()) == sorted(want.collect())
    assert got.agg(F.sum("lab")).first()[0] > 100


def test_distances_match_a_plain_loop(spark):
    rnd = random.Random(4)
    series = {("h", "a"): 57, ("h", "b"): 20, ("h", "short"): 9, ("g", "a"): 12}
    values = {k: [rnd.uniform(-900, 900) for _ in range(n)] for k, n in series.items()}
    rows = [(*k, 2 * i, 10 * i, v) for k, vs in values.items() for i, v in enumerate(vs)]  # ids with gaps
    sigs = {("h", a): ([rnd.uniform(-500, 500) for _ in range(10)], [rnd.uniform(-500, 500) for _ in range(10)]) for a in range(3)}
    s = spark.createDataFrame(rows, "house string, day string, id_time bigint, ticks bigint, power double")
    g = spark.createDataFrame([(*k, *v) for k, v in sigs.items()] + [("g", 1, [1.0], [1.0])], "house string, appliance_id int, on_signature array<double>, off_signature array<double>")
    full = similarity.full_rate_scores(s, g, "power", block_rows=13)
    got = {(r["house"], r["day"], r["appliance_id"], r["id_time"]): (r["ticks"], r["msd_on"], r["msd_off"]) for r in full.collect()}
    want = {}
    for (house, day), vs in values.items():
        for a in range(3 if house == "h" else 0):
            for i in range(len(vs) - 9):
                want[house, day, a, 2 * (i + 5)] = (10 * (i + 5), *[sum((x - y) ** 2 for x, y in zip(vs[i : i + 10], sig)) for sig in sigs[house, a]])
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], rel=1e-9) for k in want)


def test_normalised_and_binned_scores_by_hand(spark):
    rows = [("h", "d", 1, i, 10 * i, on, off) for i, (on, off) in enumerate([(4.0, 9.0), (0.0, 1.0), (8.0, 5.0), (2.0, 5.0)])] + [("h", "d", 2, 0, 0, 3.0, 3.0)]
    full = spark.createDataFrame(rows, "house string, day string, appliance_id int, id_time bigint, ticks bigint, msd_on double, msd_off double")
    norm = {(r["appliance_id"], r["id_time"]): (r["score_on"], r["score_off"], r["delta_score"]) for r in similarity.normalize_scores(full).collect()}
    assert norm == {(1, 0): (0.5, 0.0, 0.5), (1, 1): (1.0, 1.0, 0.0), (1, 2): (0.0, 0.5, -0.5), (1, 3): (0.75, 0.5, 0.25), (2, 0): (None, None, None)}
    bins = similarity.downsample_normalized(similarity.normalize_scores(full), 2).filter("appliance_id = 1").orderBy("bin").collect()
    assert [(r["bin"], r["ticks"], r["score_on"], r["score_off"], r["msd_on"], r["msd_off"], r["delta_score"]) for r in bins] == [
        (0, 0, 1.0, 1.0, 0.0, 1.0, 0.0), (1, 20, 0.75, 0.5, 2.0, 5.0, 0.25),
    ]
    assert [(r["recip_on"], r["recip_neg_off"]) for r in bins] == [(1 / 0.01, -1 / 1.01), (1 / 2.01, -1 / 5.01)]


def test_asof_nearest_matches_brute_force(spark):
    rnd = random.Random(11)
    samples, events = [], []
    for d in range(5):
        ticks = sorted(rnd.sample(range(0, 5000), 60))
        samples += [("h", f"d{d}", i, t) for i, t in enumerate(ticks)]
        events += [("h", f"d{d}", e, rnd.randint(-200, 5200)) for e in range(20)]
    events.append(("h", "empty", 0, 10))
    s = spark.createDataFrame(samples, "house string, day string, id_time bigint, ticks bigint")
    e = spark.createDataFrame(events, "house string, day string, id_edge bigint, on_time bigint")
    got = {(r["day"], r["id_edge"]): (r["id_time"], r["ticks"]) for r in asof_nearest(e, s, ["house", "day"], ["id_edge"], "on_time", bucket_ticks=300).collect()}
    for _, d, eid, t in events:
        cands = [(abs(st - t), st, i) for _, sd, i, st in samples if sd == d]
        want = (min(cands)[2], min(cands)[1]) if cands else (None, None)
        assert got[(d, eid)] == want, (d, eid)


def test_signatures_positional_mean_and_variance(spark):
    rows = [
        ("h", 1, [1.0, 2.0, 3.0], [5.0, 5.0]),
        ("h", 1, [3.0, 4.0], [7.0, 9.0, 1.0]),
        ("h", 2, [1.0, 1.0], [2.0, 2.0]),
        ("h", 3, [1.0], [1.0]),
    ]
    df = spark.createDataFrame(rows, "house string, appliance_id int, on_window array<double>, off_window array<double>")
    got = {r["appliance_id"]: r for r in signatures.edge_signatures(df, length=10).collect()}
    assert set(got) == {1, 2}
    assert got[1]["on_signature"] == [2.0, 3.0]
    assert got[1]["off_signature"] == [6.0, 7.0]
    assert got[1]["on_variance"] == [2.0, 2.0]
    assert math.isnan(got[2]["on_variance"][0])
    assert got[1]["n_edges"] == 2
