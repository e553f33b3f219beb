"""Parse the appliance tagging files (``TaggingInfo.csv``) into typed tags.

A tag line is ``appliance_id,"Appliance Name",on_seconds,off_seconds``; the
line number is the tag (edge) id inside its folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.functions.parsing import integer_field, seconds_to_ticks, split_fields
from wattsight.sources.tables import tag_lines

TAG_COLS = ["house", "day", "id_edge", "appliance_id", "appliance_name", "on_time", "off_time"]


def parsed_tags(lines: DataFrame) -> DataFrame:
    """Every distinct tag line with its parsed fields, ``ok`` and ``reason``."""
    fields = split_fields(F.col("line"), trailing="keep")
    df = lines.dropDuplicates(["house", "day", "line_no"]).select(
        "house", "day", "line_no", "line", fields.alias("_f")
    )
    n_ok = F.size("_f") == 4
    app = integer_field(F.try_element_at(F.col("_f"), F.lit(1)))
    on = seconds_to_ticks(F.try_element_at(F.col("_f"), F.lit(3)))
    off = seconds_to_ticks(F.try_element_at(F.col("_f"), F.lit(4)))
    df = df.select(
        "house",
        "day",
        "line_no",
        n_ok.alias("_n_ok"),
        F.when(n_ok, app).alias("appliance_id"),
        F.when(n_ok, F.regexp_replace(F.try_element_at(F.col("_f"), F.lit(2)), '"', "")).alias("appliance_name"),
        F.when(n_ok, on["ticks"]).alias("on_time"),
        F.when(n_ok, off["ticks"]).alias("off_time"),
        F.when(n_ok, on["exact"] & off["exact"]).alias("_t_ok"),
    )
    reason = (
        F.when(~F.col("_n_ok"), F.lit("field_count"))
        .when(F.col("appliance_id").isNull(), F.lit("bad_appliance_id"))
        .when(~F.col("_t_ok"), F.lit("inexact_or_not_decimal_time"))
    )
    return df.withColumn("reason", reason).withColumn("ok", F.col("reason").isNull())


def tags_from_lines(lines: DataFrame) -> DataFrame:
    """Valid tags: house, day, id_edge, appliance_id, appliance_name, on_time, off_time."""
    p = parsed_tags(lines).filter("ok")
    return p.select(
        "house",
        "day",
        F.col("line_no").alias("id_edge"),
        "appliance_id",
        "appliance_name",
        "on_time",
        "off_time",
    )


def tag_quarantine(lines: DataFrame) -> DataFrame:
    return parsed_tags(lines).filter(~F.col("ok")).select("house", "day", "line_no", "reason")


def read_tags(spark: SparkSession, base: str) -> DataFrame:
    return tags_from_lines(tag_lines(spark, base))
