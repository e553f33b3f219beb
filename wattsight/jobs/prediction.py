"""Apply what was learned from tagged folders to other folders.

Learning leaves three tables in the run's output folder: ``series``,
``signatures`` and ``thresholds``.  A later run over the same output folder can
read them again instead of learning anew.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.functions.parsing import TICKS_PER_SECOND
from wattsight.operators import labels, metrics, peaks
from wattsight.plans import pipeline as pl
from wattsight.plans.ingest import features_from_lines, upload_cutoff
from wattsight.plans.pipeline import SCORE_KEYS, Params
from wattsight.plans.stage import new_work_dir, stage_or_reload, staged, write_stage
from wattsight.sinks.files import read_csv_table, write_csv_table
from wattsight.sources.tables import FOLDER, read_table
from wattsight.sources.tags import read_tags

APPLIANCE = ["house", "appliance_id"]
SLOT_COLS = "slot_id bigint, house string, appliance_id int, ts_sec bigint, predicted int"
DAY_SECONDS = 24 * 3600


def stored(spark: SparkSession, path: str, build: Callable[[], DataFrame], reload: bool) -> DataFrame:
    """The table at ``path``: an earlier run's when ``reload`` is set and it is there, else built now."""
    return stage_or_reload(spark, path, build) if reload else write_stage(build(), path)


def chosen_thresholds(series: DataFrame, tags: DataFrame, sigs: DataFrame, p: Params) -> DataFrame:
    """Threshold pair of every appliance: the best of the folder where detection lost least."""
    scores = staged(pl.score(series, sigs, p), "training-scores")
    best = metrics.best(pl.sweep_scores(scores, tags, p)).filter(F.col("hl").isNotNull())
    pick = F.min_by(F.struct("thr_on", "thr_off"), F.struct("hl", "day"))
    return best.groupBy(*APPLIANCE).agg(pick.alias("_t")).select(*APPLIANCE, "_t.thr_on", "_t.thr_off")


def learn(series: DataFrame, tags: DataFrame, p: Params, out_dir: str, reload: bool) -> tuple[DataFrame, DataFrame]:
    """(signatures, thresholds) learned from the given folders and stored in ``out_dir``."""
    spark = series.sparkSession
    sigs = stored(spark, f"{out_dir}/signatures", lambda: pl.edge_signatures_from(tags, series, p), reload)
    return sigs, stored(spark, f"{out_dir}/thresholds", lambda: chosen_thresholds(series, tags, sigs, p), reload)


def detected_intervals(series: DataFrame, sigs: DataFrame, thresholds: DataFrame, p: Params) -> DataFrame:
    """ON/OFF intervals (house, day, appliance_id, on_ticks, off_ticks) at each appliance's thresholds."""
    scores = staged(pl.score(series, sigs, p), "scores")
    grid = scores.select(*SCORE_KEYS).distinct().join(thresholds, on=APPLIANCE).withColumn("idx", F.lit(0))
    return peaks.intervals_for_thresholds(scores, grid).select(*SCORE_KEYS, "on_ticks", "off_ticks")


def folders_with_slots(samples: DataFrame, slots: DataFrame) -> DataFrame:
    """Folders whose signal spans the second of some slot of their house.

    Joined by house and UTC day, so that slots meet only the folders of their day.
    """
    second = F.lit(TICKS_PER_SECOND).cast("bigint")
    spans = samples.groupBy(*FOLDER).agg(F.min("ticks").alias("_from"), F.max("ticks").alias("_to"))
    first, last = (F.floor(F.col(c) / second / DAY_SECONDS) for c in ("_from", "_to"))
    spans = spans.withColumn("_date", F.explode(F.sequence(first, last)))
    wanted = slots.select(
        "house", F.floor(F.col("ts_sec") / DAY_SECONDS).alias("_date"), (F.col("ts_sec") * second).alias("_at")
    ).distinct()
    s, w = spans.alias("s"), wanted.alias("w")
    same_day = (F.col("s.house") == F.col("w.house")) & (F.col("s._date") == F.col("w._date"))
    inside = F.col("w._at").between(F.col("s._from"), F.col("s._to"))
    return s.join(w, same_day & inside, "left_semi").select(*FOLDER).distinct()


def fill_submission(
    spark: SparkSession, base: str, p: Params = Params(), out_dir: str | None = None, reload: bool = False
) -> DataFrame:
    """Every submission slot with 1 where its appliance is predicted on at that second, else 0.

    Learns from ``p.train_folders`` (default: all).  ``out_dir`` receives the
    samples, the series, the signatures, the thresholds and the filled submission
    as CSV with a header; with ``reload`` the first four are read from there if present.
    """
    out = out_dir or new_work_dir(spark, "submission")
    slots = read_table(spark, base, "submission_slots").select("slot_id", "house", "appliance_id", "ts_sec")
    columns = ["house", "day", "phase", "id_time", "ticks", p.feature]
    samples = stored(
        spark, f"{out}/samples", lambda: features_from_lines(spark, base, phases=[p.phase]).select(*columns), reload
    )
    series = stored(spark, f"{out}/series", lambda: pl.preprocessed(samples, p), reload)
    train_series = pl.restrict(series, p.train_folders)
    train_tags = pl.restrict(read_tags(spark, base), p.train_folders)
    p = replace(p, train_folders=(), test_folders=())
    sigs, thresholds = learn(train_series, train_tags, p, out, reload)
    asked = series.join(folders_with_slots(samples, slots), on=FOLDER, how="left_semi")
    intervals = detected_intervals(asked, sigs, thresholds, p)
    steps = slots.withColumn("ticks", F.col("ts_sec") * F.lit(TICKS_PER_SECOND).cast("bigint"))
    filled = labels.label_steps(steps, intervals, APPLIANCE, "predicted", w_ticks=p.label_w_sec * TICKS_PER_SECOND)
    write_csv_table(filled.drop("ticks"), f"{out}/submission")
    return read_csv_table(spark, f"{out}/submission", SLOT_COLS)


def detect_new_uploads(
    spark: SparkSession, base: str, p: Params = Params(), out_dir: str | None = None, cutoff: str | None = None
) -> DataFrame:
    """When each appliance ran in the folders uploaded after ``cutoff``, by what earlier folders taught.

    Learns from folders whose uploads are all at or before the cutoff (default:
    middle of the upload log's time span).  A run that finds the learned tables in
    ``out_dir`` uses them; name a new folder to learn again.  The interval table
    there is replaced by each run.
    """
    out = out_dir or new_work_dir(spark, "new-uploads")
    log = read_table(spark, base, "recordings")
    last = log.groupBy(*FOLDER).agg(F.max(F.col("uploaded_at").cast("timestamp")).alias("_last"))
    roles = staged(last.select(*FOLDER, (F.col("_last") > upload_cutoff(log, cutoff)).alias("is_new")), "roles")
    earlier, new = roles.filter(~F.col("is_new")).select(*FOLDER), roles.filter("is_new").select(*FOLDER)

    def series_of(folders: DataFrame) -> DataFrame:
        return pl.preprocessed(features_from_lines(spark, base, phases=[p.phase], folders=folders), p)

    series = stage_or_reload(spark, f"{out}/series", lambda: series_of(earlier))
    tags = read_tags(spark, base).join(earlier, on=FOLDER, how="left_semi")
    sigs, thresholds = learn(series, tags, p, out, reload=True)
    found = detected_intervals(staged(series_of(new), "new-series"), sigs, thresholds, p)
    return write_stage(found, f"{out}/intervals")
