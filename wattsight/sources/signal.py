"""Parse the voltage, current and tick files and assemble typed samples.

A sample is the line ``k`` of the three files of one ``(house, day, phase)``
folder.  Instead of two sort-merge joins, the three parsed inputs are unioned
and grouped once on the sample key: a single shuffle that also removes
repeated deliveries of a line, with fixed-width aggregation buffers that run in
the code-generated hash aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.functions.complex import cplx
from wattsight.functions.parsing import COMPLEX_LINE, fixed_fields, numbers_in, seconds_to_ticks, trim_blanks
from wattsight.sources.tables import SIGNAL_KEY, signal_lines

HARMONICS = ["fund", "h1", "h2", "h3", "h4", "h5"]
V_COLS = [f"v_{h}" for h in HARMONICS]
I_COLS = [f"i_{h}" for h in HARMONICS]
KIND_CODE = {"voltage": 0, "current": 1, "ticks": 2}
# Kinds of a sample with a valid line in each file, one bit for each.
COMPLETE = 0b111
# Rows of one folder per shuffle chunk when assembling samples; keeps one
# very long folder spread over many tasks and output files.
DEFAULT_CHUNK_ROWS = 1_000_000
_PARTS = [f"c{k}" for k in range(12)]


def parsed_complex_lines(lines: DataFrame) -> DataFrame:
    """Per line: ``ok``, ``reason`` and the twelve parts c0..c11 (re, im per harmonic).

    A line is valid with exactly six literals (one trailing empty field
    ignored).  One pattern pass reads all twelve numbers; only lines that it
    does not match are split to tell what is wrong.
    """
    numbers = lines.select(*SIGNAL_KEY, "line", numbers_in("line", COMPLEX_LINE, len(_PARTS)).alias("_n"))
    ok = F.col("_n").isNotNull()
    width_ok = fixed_fields("line", 6)[0]
    return numbers.select(
        *SIGNAL_KEY,
        ok.alias("ok"),
        F.when(ok, F.lit(None)).when(width_ok, F.lit("bad_literal")).otherwise(F.lit("field_count")).alias("reason"),
        *[F.col("_n")[k].cast("double").alias(c) for k, c in enumerate(_PARTS)],
    )


def parsed_tick_lines(lines: DataFrame) -> DataFrame:
    """Per tick line: exact ``ticks`` (null when invalid), ``ok`` and ``reason``."""
    t = seconds_to_ticks(trim_blanks("line"))
    return lines.select(
        *SIGNAL_KEY,
        t["exact"].alias("ok"),
        F.when(~t["exact"], F.lit("inexact_or_not_decimal")).alias("reason"),
        t["ticks"].alias("ticks"),
    )


def parsed_signal(spark: SparkSession, base: str, phases: list[int] | None = None) -> DataFrame:
    """Union of the three parsed files with a ``kind`` code and ``file`` name.

    Columns: house, day, phase, line_no, file, kind, ok, reason, c0..c11, ticks.
    """
    files = {kind: signal_lines(spark, base, kind) for kind in KIND_CODE}
    if phases is not None:
        files = {kind: lines.filter(F.col("phase").isin(phases)) for kind, lines in files.items()}
    return parsed_files(files)


def parsed_files(files: dict[str, DataFrame]) -> DataFrame:
    """The lines of the three kinds of file, parsed and in one table; batch tables and streams alike."""
    frames = []
    for kind, lines in files.items():
        if kind == "ticks":
            p = parsed_tick_lines(lines).select(
                *SIGNAL_KEY, "ok", "reason", *[F.lit(None).cast("double").alias(c) for c in _PARTS], "ticks"
            )
        else:
            p = parsed_complex_lines(lines).withColumn("ticks", F.lit(None).cast("bigint"))
        frames.append(p.withColumn("file", F.lit(kind)).withColumn("kind", F.lit(KIND_CODE[kind])))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _grouped_lines(parsed: DataFrame, chunk_rows: int) -> DataFrame:
    """One row per (house, day, phase, line_no): parts of its valid lines, which kinds are there, reasons of invalid ones.

    Shuffled once, on (house, day, line_no chunk), so that a folder's samples
    land in few tasks and its output files stay few and large.
    """
    # Invalid lines are not filtered out first (a filter would be pushed
    # below the parse and evaluate it twice); they simply never set a bit.
    aggs = []
    for k in range(12):
        aggs.append(F.max(F.when(F.col("kind") == 0, F.col(f"c{k}"))).alias(f"v{k}"))
        aggs.append(F.max(F.when(F.col("kind") == 1, F.col(f"c{k}"))).alias(f"i{k}"))
    aggs.append(F.max(F.when(F.col("ok"), F.col("ticks"))).alias("ticks"))
    kind_bit = F.when(~F.col("ok"), 0).when(F.col("kind") == 0, 1).when(F.col("kind") == 1, 2).otherwise(4)
    aggs.append(F.bit_or(kind_bit).alias("_kinds"))
    aggs += [F.min(F.when(F.col("kind") == code, F.col("reason"))).alias(f"_{file}") for file, code in KIND_CODE.items()]
    return (
        parsed.withColumn("_chunk", F.floor(F.col("line_no") / F.lit(chunk_rows)))
        .repartition("house", "day", "_chunk")
        .groupBy("house", "day", "_chunk", "phase", "line_no")
        .agg(*aggs)
    )


def sample_columns() -> list[Column]:
    """House, day, phase, id_time, ticks, v_fund..v_h5 and i_fund..i_h5 from a line_no and the parts v0..v11, i0..i11."""
    cols = [F.col("house"), F.col("day"), F.col("phase"), F.col("line_no").alias("id_time"), F.col("ticks")]
    for side in "vi":
        cols += [cplx(F.col(f"{side}{2 * k}"), F.col(f"{side}{2 * k + 1}")).alias(f"{side}_{h}") for k, h in enumerate(HARMONICS)]
    return cols


def assemble_samples(parsed: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """One row per sample whose voltage, current and tick lines are all valid.

    Output: house, day, phase, id_time (= line_no), ticks, v_fund..v_h5, i_fund..i_h5.
    """
    return _grouped_lines(parsed, chunk_rows).filter(F.col("_kinds") == COMPLETE).select(*sample_columns())


def samples_and_rejects(parsed: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The rows of ``assemble_samples`` with ``valid`` set, and one row without it per invalid line.

    The latter have the ``file`` and ``reason``; their ``id_time`` is the line
    number.  An invalid line that is delivered again counts once.
    """
    what = "struct<valid: boolean, file: string, reason: string>"
    entry = lambda when, valid, file, reason: F.when(when, F.struct(F.lit(valid).alias("valid"), F.lit(file).alias("file"), reason.alias("reason")).cast(what))
    entries = [entry(F.col("_kinds") == COMPLETE, True, None, F.lit(None))]
    entries += [entry(F.col(f"_{file}").isNotNull(), False, file, F.col(f"_{file}")) for file in KIND_CODE]
    rows = _grouped_lines(parsed, chunk_rows).withColumn("_entry", F.explode(F.array_compact(F.array(*entries))))
    return rows.select(*sample_columns(), "_entry.*")
