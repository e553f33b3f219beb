"""Streaming scoring: keep the binned score table current as samples arrive.

Signatures are trained once, from the tags and the feature table that the
ingestion stream has written, and stay fixed.  That table is itself read as a stream;
every micro-batch rescores the folders it touched from all their samples
received so far (those of no other folder are read) and replaces those folders' bins in the score table (dynamic
partition overwrite), so each bin is present exactly once and a replayed
batch rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.plans import pipeline as pl
from wattsight.plans.ingest import read_features
from wattsight.plans.pipeline import Params
from wattsight.plans.stage import new_work_dir, write_stage
from wattsight.sources.tables import FOLDER
from wattsight.sources.tags import read_tags
from wattsight.streaming.ingest import feature_path, read_stream_features, run_feature_stream

SCORE_SCHEMA = (
    "house string, day string, appliance_id int, bin long, ticks long, msd_on double, msd_off double, score_on double, score_off double"
)
SCORE_COLS = ["house", "day", "appliance_id", "bin", "ticks", "msd_on", "msd_off", "score_on", "score_off"]


class ScoreSink:
    """``foreachBatch`` writer replacing the bins of every touched folder."""

    def __init__(self, features: str, signatures: DataFrame, out: str, p: Params):
        self.features, self.signatures, self.out, self.p = features, signatures, out, p

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The feature table is divided by house and day; named values let Spark open only the parts of this batch's folders.
        touched = batch.select(*FOLDER).distinct().collect()
        if not touched:
            return
        inside = F.col("house").isin(list({r["house"] for r in touched})) & F.col("day").isin(list({r["day"] for r in touched}))
        folders = spark.createDataFrame(touched, "house string, day string")
        feats = read_features(spark, self.features).filter(inside).join(folders, on=FOLDER, how="left_semi")
        series = pl.preprocessed(feats, self.p)
        scores = pl.score(series, self.signatures, self.p).select(*SCORE_COLS)
        (
            # A folder's bins are few: one task writes them to one file.
            scores.repartition(*FOLDER)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*FOLDER)
            .parquet(self.out)
        )


def run_score_stream(spark: SparkSession, features: str, signatures: DataFrame, out: str, checkpoint: str, p: Params) -> None:
    schema = read_features(spark, features).schema
    q = (
        spark.readStream.schema(schema)
        .parquet(features)
        .select(*FOLDER)  # the sink reads the samples of these folders from the table
        .writeStream.foreachBatch(ScoreSink(features, signatures, out, p))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def stream_scores(spark: SparkSession, base: str, p: Params = Params()) -> DataFrame:
    """Ingest the signal as a stream, score it as a stream against fixed signatures, return the bins."""
    work = new_work_dir(spark, "stream_score")
    run_feature_stream(spark, base, work + "/ingest", work + "/ingest/_checkpoint")
    series, tags = pl.preprocessed(read_stream_features(spark, work + "/ingest"), p), read_tags(spark, base)
    signatures = write_stage(pl.train(tags, series, p)[0], work + "/signatures")
    for _ in range(2):
        run_score_stream(
            spark, feature_path(work + "/ingest"), signatures, work + "/scores", work + "/_checkpoint", p
        )
    return spark.read.schema(SCORE_SCHEMA).parquet(work + "/scores").select(*SCORE_COLS)
