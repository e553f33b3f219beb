"""Jobs over the raw signal files: parsing views, assembly, power and series steps.

Each job takes a SparkSession and the base path of the line tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from wattsight.functions.complex import (
    arr_add,
    c_abs,
    c_add,
    c_conj,
    c_mul,
    c_mul_conj,
    c_sub,
    cplx,
    im,
    re,
    reciprocal,
)
from wattsight.functions.parsing import complex_parts, seconds_to_ticks, split_fields, trim_blanks
from wattsight.operators.joins import zip_lines
from wattsight.operators.power import FEATURE_COLS, add_power
from wattsight.operators.resample import downsample, first_difference, moving_average
from wattsight.plans.ingest import features_from_lines, samples_from_lines
from wattsight.plans.stage import new_work_dir, write_stage
from wattsight.sources.signal import I_COLS, V_COLS
from wattsight.sources.tables import SIGNAL_KEY, signal_lines

SERIES = ["house", "day", "phase"]


def indexed_fields(spark: SparkSession, base: str) -> DataFrame:
    """Voltage lines split into trimmed fields (trailing empty fields dropped) with their index."""
    v = signal_lines(spark, base, "voltage").dropDuplicates(SIGNAL_KEY)
    f = split_fields(F.col("line"), trailing="all")
    return v.select(
        "house", "day", "phase", F.col("line_no").alias("idx"), f.alias("fields")
    ).withColumn("n_fields", F.size("fields"))


def current_complex(spark: SparkSession, base: str) -> DataFrame:
    """Current lines of exactly six complex literals as six complex columns; the others are written beside them."""
    valid, rejects = _complex_csv(spark, base)
    write_stage(rejects, new_work_dir(spark, "current") + "/rejects")
    return valid


def _complex_csv(spark: SparkSession, base: str):
    c = signal_lines(spark, base, "current").dropDuplicates(SIGNAL_KEY)
    f = c.select(*SIGNAL_KEY, split_fields(F.col("line"), trailing="all").alias("_f"))
    cols = []
    for k, name in enumerate(I_COLS):
        r, i = complex_parts(F.try_element_at(F.col("_f"), F.lit(k + 1)))
        cols.append(F.when(r.isNotNull(), cplx(r, i)).alias(name))
    parsed = f.select(*SIGNAL_KEY, F.size("_f").alias("_n"), *cols)
    good = F.col("_n") == 6
    for name in I_COLS:
        good = good & F.col(name).isNotNull()
    parsed = parsed.withColumn("_ok", good)
    valid = parsed.filter("_ok").select(*SIGNAL_KEY, *I_COLS)
    rejects = parsed.filter(~F.col("_ok")).select(
        *SIGNAL_KEY,
        F.when(F.col("_n") != 6, F.lit("field_count")).otherwise(F.lit("bad_literal")).alias("reason"),
    )
    return valid, rejects


def literal_parts(spark: SparkSession, base: str) -> DataFrame:
    """Every trimmed field of every voltage line parsed as a complex literal."""
    v = indexed_fields(spark, base)
    ex = v.select("house", "day", "phase", F.col("idx").alias("line_no"), F.posexplode("fields").alias("pos", "_s"))
    r, i = complex_parts(F.col("_s"))
    return ex.select(
        "house", "day", "phase", "line_no", F.col("pos").cast("int").alias("pos"),
        r.alias("re"), i.alias("im"), r.isNotNull().alias("ok"),
    )


def exact_ticks(spark: SparkSession, base: str) -> DataFrame:
    """Tick lines as exact 100-ns ticks, null and flagged when not a whole number of ticks."""
    t = signal_lines(spark, base, "ticks").dropDuplicates(SIGNAL_KEY)
    x = seconds_to_ticks(trim_blanks("line"))
    return t.select(*SIGNAL_KEY, x["ticks"].alias("ticks"), x["exact"].alias("exact"))


def assembled(spark: SparkSession, base: str) -> DataFrame:
    """One typed row per valid sample, without power features."""
    return samples_from_lines(spark, base)


def power(spark: SparkSession, base: str) -> DataFrame:
    """Power features of every valid sample."""
    return add_power(samples_from_lines(spark, base)).select(*SERIES, "id_time", *FEATURE_COLS)


def complex_ops(spark: SparkSession, base: str) -> DataFrame:
    """Arithmetic between voltage and current fundamentals of each sample."""
    s = samples_from_lines(spark, base)
    x, y = F.col("v_fund"), F.col("i_fund")
    ry = re(y)
    quot = F.when(ry != 0, cplx(re(x) / ry, im(x) / ry))
    return s.select(
        *SERIES,
        "id_time",
        c_add(x, y).alias("sum"),
        c_sub(x, y).alias("diff"),
        c_mul(x, y).alias("prod"),
        c_mul_conj(x, y).alias("prod_conj"),
        c_conj(x).alias("conj_x"),
        c_abs(x).alias("abs_x"),
        re(x).alias("re_x"),
        im(x).alias("im_x"),
        quot.alias("quot"),
    )


def complex_arrays(spark: SparkSession, base: str) -> DataFrame:
    """Voltage harmonics plus a prefix of the next sample's current harmonics; voltage over re(v_fund)."""
    s = samples_from_lines(spark, base)
    a = s.select(*SERIES, "id_time", F.array(*V_COLS).alias("_a"), re("v_fund").alias("_r"))
    nxt = s.select(*SERIES, (F.col("id_time") - 1).alias("id_time"), F.array(*I_COLS).alias("_b"))
    j = a.join(nxt, on=[*SERIES, "id_time"], how="inner")
    k = (F.col("id_time") % 6 + 1).cast("int")
    b = F.slice(F.col("_b"), 1, k)
    div = F.transform(F.col("_a"), lambda e: F.when(F.col("_r") != 0, cplx(re(e) / F.col("_r"), im(e) / F.col("_r"))))
    return j.select(*SERIES, "id_time", arr_add(F.col("_a"), b).alias("sum_arr"), div.alias("div_arr"))


def reciprocal_power(spark: SparkSession, base: str) -> DataFrame:
    """Reciprocal similarity 1 / (apparent power + 0.01) of each sample."""
    p = add_power(samples_from_lines(spark, base))
    return p.select(*SERIES, "id_time", reciprocal("app_power").alias("recip"))


def moving_avg(spark: SparkSession, base: str, n: int = 6) -> DataFrame:
    """Forward moving average of real fundamental power over the next n ids of each series."""
    f = features_from_lines(spark, base).select(*SERIES, "id_time", F.col("real_power_fund").alias("x_original"))
    return moving_average(f, "x_original", n, "smoothed", series=SERIES).select(
        *SERIES, "id_time", "x_original", "smoothed"
    )


def first_diff(spark: SparkSession, base: str) -> DataFrame:
    """First difference of real fundamental power along each series."""
    f = features_from_lines(spark, base).select(*SERIES, "id_time", F.col("real_power_fund").alias("x"))
    # The difference at block starts reads the rows a second time: from a stage table, not a re-parse.
    f = write_stage(f, new_work_dir(spark, "first_diff_input"))
    return first_difference(f, "x", "first_diff", series=SERIES).select(*SERIES, "id_time", "x", "first_diff")


def downsampled(spark: SparkSession, base: str, bin_size: int = 6) -> DataFrame:
    """Every sixth id of each series, renumbered."""
    f = features_from_lines(spark, base).select(*SERIES, "id_time", "ticks", F.col("real_power_fund").alias("x"))
    return downsample(f, bin_size).select(*SERIES, "id_time", "ticks", "x")


def zipped_lines(spark: SparkSession, base: str) -> DataFrame:
    """Voltage and current files joined line by line into one text line."""
    return zip_lines(signal_lines(spark, base, "voltage"), signal_lines(spark, base, "current"), SIGNAL_KEY)


def early_distance(spark: SparkSession, base: str, k: int = 8) -> DataFrame:
    """Squared distance of each series' first k samples (by ticks) to the ramp 0, 10, 20, ..."""
    f = features_from_lines(spark, base).select(*SERIES, "id_time", "ticks", "real_power_fund")
    w = Window.partitionBy(*SERIES).orderBy("ticks", "id_time")
    first = f.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k)
    sig = (F.col("_r") - 1) * 10.0
    return first.groupBy(*SERIES).agg(
        F.count(F.lit(1)).cast("int").alias("n"),
        F.sum((F.col("real_power_fund") - sig) * (F.col("real_power_fund") - sig)).alias("msd"),
    )


def series_stats(spark: SparkSession, base: str) -> DataFrame:
    """Size, time range and real fundamental power totals of each series."""
    f = features_from_lines(spark, base)
    return f.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("ticks").alias("min_ticks"),
        F.max("ticks").alias("max_ticks"),
        F.sum("real_power_fund").alias("sum_real_power_fund"),
        F.min("real_power_fund").alias("min_real_power_fund"),
        F.max("real_power_fund").alias("max_real_power_fund"),
        F.avg("real_power_fund").alias("mean_real_power_fund"),
    )


def top_power(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k highest real fundamental power samples of every house.

    A row-limited window: Spark keeps k rows per house in every map task
    before the shuffle, so a large house never sends all its rows to one task.
    """
    f = features_from_lines(spark, base).select(*SERIES, "id_time", "ticks", "real_power_fund")
    w = Window.partitionBy("house").orderBy(
        F.col("real_power_fund").desc(), "ticks", "day", "phase", "id_time"
    )
    return (
        f.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("house", F.col("rank").cast("int").alias("rank"), "day", "phase", "id_time", "ticks", "real_power_fund")
    )
