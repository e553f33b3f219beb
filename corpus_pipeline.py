"""From raw documents to packed training sequences.

Toxic documents go first, then exact copies and near duplicates, of which one
stays, then long passages that repeat between the remaining texts.  What is left
is encoded and packed.  Each stage is written as Parquet before the next one
reads it, so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.llm.encoding import tokenizer_file
from wattsight.llm.exact_duplicates import drop_exact_duplicates
from wattsight.llm.near_duplicates import drop_near_duplicates
from wattsight.llm.packing import cut_documents, pack_pieces
from wattsight.llm.queries import table
from wattsight.llm.repeated_passages import drop_repeated_passages
from wattsight.llm.toxicity import THRESHOLD, fit_toxicity, held_out, score_toxicity
from wattsight.plans.stage import Scratch, staged


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold; a third of the labels is left out for tests."""
    scorer = fit_toxicity(docs, table(spark, sf_dir, "labels").filter(~held_out(F.col("doc_id"))))
    scored = score_toxicity(docs.withColumnRenamed("score", "_score") if "score" in docs.columns else docs, scorer)
    return scored.filter(F.col("score") < THRESHOLD).drop("score").toDF(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with the same text, and of a row that was delivered twice."""
    return drop_exact_duplicates(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return drop_near_duplicates(docs, words=5, similarity=0.8)


def cut_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur elsewhere too."""
    return drop_repeated_passages(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents with their places in training sequences."""
    pieces = staged(cut_documents(docs, tokenizer_file("word_bpe_49k.json")), "pieces")
    return pack_pieces(pieces).select("sequence_id", "offset", "doc_id", "start", "length", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near duplicates", drop_similar),
    ("repeated passages", cut_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the packed pieces.

    What a stage returned is removed as soon as the next one is written.
    """
    docs, scratch, last = table(spark, sf_dir, "documents"), Scratch(spark, "corpus"), ""
    for name, stage in STAGES:
        docs = scratch.staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        if last:
            scratch.remove(last)
        last = name.replace(" ", "-")
    return docs
