"""A made-up house whose appliance is known to the minute, as raw line tables."""

from __future__ import annotations

from wattsight.plans.stage import new_work_dir

START = 1_900_000_800  # a whole hour of UTC
HOUSE, KETTLE, WATTS = "H1", 3, 1200
LINES_PER_SECOND = 6
MINUTES = 60
# Minutes (from, to) of each recorded hour in which the kettle is on.
ON = [(5, 9), (15, 19), (25, 29), (35, 39), (45, 49)]


def day_name(hour: int) -> str:
    return f"03_17_{START + 3600 * hour}"


def write_house(spark, hours: int, tagged: int | None = None) -> str:
    """Folders of one hour each; only the first ``tagged`` have tags (default: all).  Returns their base folder."""
    base = new_work_dir(spark, "household")
    lines = spark.range(hours * MINUTES * 60 * LINES_PER_SECOND).selectExpr(
        f"id div {3600 * LINES_PER_SECOND} hour", f"id % {3600 * LINES_PER_SECOND} line_no"
    ).selectExpr(
        f"'{HOUSE}' house", f"concat('03_17_', {START} + 3600 * hour) day", "1 phase", "line_no",
        f"{START} + 3600 * hour + line_no div {LINES_PER_SECOND} second",
        f"1000000 + line_no % {LINES_PER_SECOND} * 1500000 fraction",
        " or ".join(f"line_no between {a * 360} and {b * 360 - 1}" for a, b in ON) + " is_on",
    )
    rest = ",".join(["0+0i"] * 5)
    key = ["house", "day", "phase", "line_no"]
    lines.selectExpr(*key, f"'120+0i,{rest}' line").write.parquet(f"{base}/voltage_lines.parquet")
    amps = f"if(is_on, {WATTS // 120 + 1}, 1)"
    lines.selectExpr(*key, f"concat({amps}, '+0i,{rest}') line").write.parquet(f"{base}/current_lines.parquet")
    lines.selectExpr(*key, "concat(second, '.', lpad(fraction, 7, '0')) line").write.parquet(f"{base}/tick_lines.parquet")
    tags = [
        (HOUSE, day_name(h), i, f'{KETTLE},"Kettle",{START + 3600 * h + 60 * a},{START + 3600 * h + 60 * b}')
        for h in range(hours if tagged is None else tagged) for i, (a, b) in enumerate(ON)
    ]
    spark.createDataFrame(tags, "house string, day string, line_no bigint, line string").write.parquet(f"{base}/tag_lines.parquet")
    slots = [(h * MINUTES + m, HOUSE, KETTLE, START + 3600 * h + 60 * m, 0) for h in range(hours) for m in range(1, MINUTES - 1)]
    slots.append((-1, HOUSE, 7, START + 60, 1))  # an appliance that nothing is known of
    spark.createDataFrame(slots, "slot_id bigint, house string, appliance_id int, ts_sec bigint, predicted int").write.parquet(
        f"{base}/submission_slots.parquet"
    )
    log = [(h, HOUSE, day_name(h), START + 3600 * h, START + 3600 * h + 4000) for h in range(hours)]
    spark.createDataFrame(log, "recording_id bigint, house string, day string, s bigint, u bigint").selectExpr(
        "recording_id", "house", "day", "1 phases", "timestamp_seconds(s) started_at", "timestamp_seconds(u) uploaded_at"
    ).write.parquet(f"{base}/recordings.parquet")
    spark.sql(f"select 1L house_id, '{HOUSE}' house_code, 'Asia/Kathmandu' tz").write.parquet(f"{base}/houses.parquet")
    return base
