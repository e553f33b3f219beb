"""Reports on how long appliances ran and how much energy houses used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattsight.functions.local_time import house_zones, local_hour
from wattsight.functions.parsing import TICKS_PER_SECOND
from wattsight.jobs.detection import SCORE_KEYS, appliance_names
from wattsight.operators import metrics
from wattsight.operators.labels import merged_intervals
from wattsight.plans import pipeline as pl
from wattsight.plans.ingest import features_from_lines
from wattsight.plans.pipeline import Params
from wattsight.plans.stage import staged
from wattsight.sources.tables import read_table
from wattsight.sources.tags import read_tags

# Seconds that one sample of the signal stands for.
SAMPLE_SECONDS = 0.167
DAY_TICKS = 24 * 3600 * TICKS_PER_SECOND
QUARTER_TICKS = 900 * TICKS_PER_SECOND


def _detected(series: DataFrame, tags: DataFrame, p: Params) -> tuple[DataFrame, DataFrame]:
    """Signatures learned from the tags, and the minutes that they find each appliance on."""
    sigs = staged(pl.train(tags, series, p)[0], "signatures")
    scores = staged(pl.score(series, sigs, p), "scores")
    return sigs, metrics.on_minutes(pl.sweep_scores(scores, tags, p))


def appliance_on_time(spark: SparkSession, base: str, p: Params = Params()) -> DataFrame:
    """Minutes each appliance is predicted on in each folder, at its best threshold pair.

    Without a useful pair ``on_minutes`` is null: nothing is known, which is not zero.
    """
    series = staged(pl.series_from_lines(spark, base, p), "series")
    return _detected(series, read_tags(spark, base), p)[1]


def energy_use(spark: SparkSession, base: str, p: Params = Params()) -> DataFrame:
    """Estimated energy of each appliance in each folder, and its share of the folder's energy.

    An appliance is taken to draw the mean rise in power at its ON events for as
    long as it is predicted on.  The lines are parsed once, for both sides.
    """
    columns = dict.fromkeys(["house", "day", "phase", "id_time", "ticks", "real_power_fund", p.feature])
    samples = staged(features_from_lines(spark, base, phases=[p.phase]).select(*columns), "samples")
    tags = read_tags(spark, base)
    sigs, on_time = _detected(staged(pl.preprocessed(samples, p), "series"), tags, p)
    rise = F.aggregate("on_signature", F.lit(0.0), lambda total, x: total + x)
    watts = sigs.select("house", "appliance_id", F.greatest(rise, F.lit(0.0)).alias("watts"))
    folders = samples.groupBy("house", "day").agg(
        (F.sum("real_power_fund") * SAMPLE_SECONDS / 3600).alias("folder_wh")
    )
    energy = F.col("watts") * F.col("on_minutes") / 60
    return (
        on_time.filter(F.col("on_minutes").isNotNull())
        .join(watts, on=["house", "appliance_id"])
        .join(appliance_names(tags), on=SCORE_KEYS, how="left")
        .join(folders, on=["house", "day"], how="left")
        .select(
            *SCORE_KEYS, "appliance_name", "on_minutes", "watts", energy.alias("energy_wh"), "folder_wh",
            F.when(F.col("folder_wh") > 0, energy / F.col("folder_wh")).alias("share"),
        )
    )


def load_by_local_hour(spark: SparkSession, base: str) -> DataFrame:
    """Energy, mean and peak power of every house and phase by hour of its local day."""
    zones = house_zones(read_table(spark, base, "houses"))
    samples = features_from_lines(spark, base).select("house", "phase", "ticks", "real_power")
    date, hour = local_hour("ticks", "tz")
    return (
        samples.join(zones, on="house", how="left")
        .groupBy("house", "phase", date.alias("local_date"), hour.alias("local_hour"))
        .agg(
            F.count(F.lit(1)).alias("n_samples"),
            (F.sum("real_power") * SAMPLE_SECONDS / 3600).alias("energy_wh"),
            F.avg("real_power").alias("mean_power"),
            F.max("real_power").alias("max_power"),
        )
    )


def _cut(intervals: DataFrame, ticks: int) -> DataFrame:
    """Intervals cut at every multiple of ``ticks``."""
    step = F.lit(ticks).cast("bigint")

    def cell(t):
        return F.expr(f"({t} - pmod({t}, {ticks}L)) div {ticks}L")

    pieces = intervals.withColumn("_cell", F.explode(F.sequence(cell("on_time"), cell("(off_time - 1)"))))
    return pieces.withColumns({
        "on_time": F.greatest("on_time", F.col("_cell") * step),
        "off_time": F.least("off_time", (F.col("_cell") + 1) * step),
    }).drop("_cell")


def use_by_local_hour(spark: SparkSession, base: str) -> DataFrame:
    """Seconds each appliance was on in every hour of the house's local day, from its tags.

    Time covered by several tags counts once.  Zones differ from UTC by whole
    quarters of an hour, so intervals are cut at quarters (by day first, which
    keeps the lists of cuts short) and each piece lies in one local hour.
    """
    keys = ["house", "appliance_id"]
    tags = read_tags(spark, base).filter(F.col("off_time") > F.col("on_time")).select(*keys, "on_time", "off_time")
    pieces = _cut(_cut(merged_intervals(tags, keys), DAY_TICKS), QUARTER_TICKS)
    date, hour = local_hour("on_time", "tz")
    return (
        pieces.join(house_zones(read_table(spark, base, "houses")), on="house", how="left")
        .groupBy(*keys, date.alias("local_date"), hour.alias("local_hour"))
        .agg((F.sum(F.col("off_time") - F.col("on_time")) / TICKS_PER_SECOND).alias("on_seconds"))
    )
