"""Streaming ingestion of signal lines into the feature table.

The three line tables are read as file streams.  Lines of a sample can arrive
in any order and in different micro-batches, so they wait in Spark's state store
until their partners are there: one state for each block of line numbers of a
folder and phase.  It also remembers which samples have left and which invalid
lines were reported, so repeated deliveries add nothing.  A micro-batch reads
its own lines and the states they belong to, never what came before.

Finished samples and rejected lines of a micro-batch are written once, in parts
of their own that a replay of the micro-batch replaces.  They are brought together
by folder first, so that a part has few files however many tasks there are.  Progress and states
are kept in the query's checkpoint folder.  For very many folders, let
``spark.sql.streaming.stateStore.providerClass`` name the RocksDB provider, which
keeps states on disk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wattsight.operators.power import add_power
from wattsight.plans.ingest import read_features, write_lines
from wattsight.plans.stage import new_work_dir
from wattsight.sources.signal import DEFAULT_CHUNK_ROWS, KIND_CODE, parsed_files, sample_columns
from wattsight.sources.tables import FOLDER, SIGNAL_FILES, table_path

LINE_SCHEMA = "house string, day string, phase int, line_no bigint, line string"
#: Files of each line table in a micro-batch.  Every micro-batch opens all states and writes to all folders it has
#: lines of, so with few files in each a long backlog costs mostly that.
BATCH_FILES = 256
#: Line numbers of one folder and phase that share a state.
BLOCK_LINES = 1024
PARTS = [f"c{k}" for k in range(12)]
WAITING = np.dtype([("line", "i8"), ("kind", "i1"), ("ticks", "i8"), ("parts", "f8", len(PARTS))])
#: Bits of a line number's mark: its sample has left, and one for each file whose invalid line was reported.
LEFT, REPORTED = 1, {code: 2 << code for code in KIND_CODE.values()}
STATE = "marks binary, waiting binary"
SIDES = [f"{side}{k}" for side in "vi" for k in range(len(PARTS))]
ROWS = "house string, day string, phase int, line_no long, ticks long, " + ", ".join(f"{c} double" for c in SIDES) + ", valid boolean, file string, reason string"


def parsed_stream(spark: SparkSession, base: str, max_files: int = BATCH_FILES) -> DataFrame:
    """The three line tables read as one stream of parsed lines (same columns as a batch parse)."""
    lines = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", max_files)
    # A stream source takes a folder, or a pattern; as a pattern the path may name a single file too.
    return parsed_files({kind: lines.parquet(table_path(base, table)[:-1] + "[t]") for kind, table in SIGNAL_FILES.items()})


def match_lines(marks: np.ndarray, waiting: np.ndarray, new: pd.DataFrame, start: int) -> tuple[np.ndarray, np.ndarray, pd.DataFrame]:
    """Samples that ``new`` lines of a block complete, the lines that wait now, and the lines to report.

    ``marks`` has a byte for each line number from ``start`` and is brought up to date.
    """
    new = new.drop_duplicates(["line_no", "kind", "ok"])
    marked = marks[new["line_no"] - start]
    rejected = new[~new["ok"] & (marked & new["kind"].map(REPORTED) == 0)]
    np.bitwise_or.at(marks, rejected["line_no"] - start, rejected["kind"].map(REPORTED).to_numpy(np.uint8))

    fresh = new[new["ok"] & (marked & LEFT == 0)]
    lines = np.zeros(len(fresh), WAITING)
    lines["line"], lines["kind"], lines["ticks"], lines["parts"] = fresh["line_no"], fresh["kind"], fresh["ticks"], fresh[PARTS]
    waiting = np.concatenate((waiting, lines))
    order = np.unique(waiting[["line", "kind"]], return_index=True)[1]  # sorted, and each line once
    waiting = waiting[order]
    whole = np.isin(waiting["line"], (lambda line, n: line[n == len(KIND_CODE)])(*np.unique(waiting["line"], return_counts=True)))
    samples = waiting[whole].reshape(-1, len(KIND_CODE))
    marks[samples["line"][:, 0] - start] |= LEFT
    return samples, waiting[~whole], rejected


def complete_samples(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Samples completed and invalid lines first seen by the new lines of one block."""
    house, day, phase, block = key
    kept = state.get if state.exists else (bytes(BLOCK_LINES), b"")
    marks, waiting = np.frombuffer(kept[0], np.uint8).copy(), np.frombuffer(kept[1], WAITING)
    samples, waiting, rejected = match_lines(marks, waiting, pd.concat(list(batches)), block * BLOCK_LINES)
    state.update((marks.tobytes(), waiting.tobytes()))
    voltage, current, ticks = (samples[:, KIND_CODE[kind]] for kind in ("voltage", "current", "ticks"))
    found = pd.DataFrame(np.hstack((voltage["parts"], current["parts"])), columns=SIDES)
    yield found.assign(house=house, day=day, phase=phase, line_no=ticks["line"], ticks=ticks["ticks"], valid=True, file=None, reason=None)[_columns()]
    if len(rejected):
        empty = dict.fromkeys(SIDES, np.nan)
        yield rejected[["line_no", "ticks", "file", "reason"]].assign(house=house, day=day, phase=phase, valid=False, **empty)[_columns()]


def _columns() -> list[str]:
    return ["house", "day", "phase", "line_no", "ticks", *SIDES, "valid", "file", "reason"]


def sample_stream(parsed: DataFrame) -> DataFrame:
    """Samples and rejected lines (see ``samples_and_rejects``) of a stream of parsed lines, each as soon as it is known."""
    block = F.floor(F.col("line_no") / BLOCK_LINES)
    # A null would turn a batch's ticks into floating-point numbers, which are too coarse for them.
    lines = parsed.withColumns({"ticks": F.coalesce("ticks", F.lit(0)), "_block": block})
    return (
        lines.groupBy("house", "day", "phase", "_block")
        .applyInPandasWithState(complete_samples, ROWS, STATE, "append", GroupStateTimeout.NoTimeout)
        .select(*sample_columns(), "valid", "file", "reason")
    )


class FeatureSink:
    """``foreachBatch`` writer of samples and rejected lines; a batch that is replayed replaces its own rows."""

    def __init__(self, out_dir: str):
        self.out_dir = out_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.repartition(*FOLDER, F.floor(F.col("id_time") / DEFAULT_CHUNK_ROWS))
        write_lines(add_power(rows).withColumn("batch", F.lit(batch_id)), self.out_dir, ["valid", "batch", *FOLDER])


def run_feature_stream(spark: SparkSession, base: str, out_dir: str, checkpoint: str, max_files: int = BATCH_FILES) -> None:
    """Process every line available now, ``max_files`` files of each table at a time, then stop; rerunning resumes from the checkpoint."""
    q = (
        sample_stream(parsed_stream(spark, base, max_files))
        .writeStream.foreachBatch(FeatureSink(out_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def feature_path(out_dir: str) -> str:
    """Where the stream into ``out_dir`` keeps its feature table."""
    return f"{out_dir}/lines/valid=true"


def read_stream_features(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_features(spark, feature_path(out_dir))


def stream_features(spark: SparkSession, base: str) -> DataFrame:
    """Run the ingestion stream to the end of the available lines, restart it once, and return the table."""
    out = new_work_dir(spark, "stream_ingest")
    run_feature_stream(spark, base, out, out + "/_checkpoint")
    run_feature_stream(spark, base, out, out + "/_checkpoint")
    return read_stream_features(spark, out)
