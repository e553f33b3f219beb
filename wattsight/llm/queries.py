"""The operations of this package applied to the whole tables of one folder.

Each function takes the session and ``base``, the folder that holds the tables
``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages`` as Parquet, and returns
digests of what the operation makes, so that results can be compared without
moving texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.llm.byte_bpe import decode_documents, encode_documents
from wattsight.llm.encoding import tokenizer_file
from wattsight.llm.exact_duplicates import exact_duplicates
from wattsight.llm.hard_negatives import hard_negatives
from wattsight.llm.near_duplicates import near_duplicates
from wattsight.llm.packing import cut_documents, pack_pieces
from wattsight.llm.ranked_search import ranked_search
from wattsight.llm.repeated_passages import cut_repeats
from wattsight.llm.simhash_balls import simhash_duplicates
from wattsight.llm.token_shards import read_token_shards, write_token_shards
from wattsight.llm.toxicity import THRESHOLD, fit_toxicity, held_out, score_toxicity
from wattsight.llm.url_rules import filter_urls
from wattsight.llm.vector_tree import nearest_vectors
from wattsight.llm.warc import read_archives, write_archives
from wattsight.plans.stage import new_work_dir, staged

#: Explicit URL rules of the crawl: verdict, host and path.
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def corpus_token_shards(spark: SparkSession, base: str) -> DataFrame:
    """Token ids of all documents, written as wavelet shards and read back from them."""
    path = new_work_dir(spark, "token-shards")
    write_token_shards(table(spark, base, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return read_token_shards(spark, path, with_ids=False)


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_vectors(table(spark, base, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Place of every piece of every document in the training sequences."""
    pieces = cut_documents(table(spark, base, "documents"), tokenizer_file("word_bpe_49k.json"))
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(staged(digests, "pieces")).select(
        "doc_id", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def page_archives(spark: SparkSession, base: str) -> DataFrame:
    """WARC records of all pages, written and read back."""
    files = write_archives(table(spark, base, "pages"), new_work_dir(spark, "page-archives"))
    return read_archives(files, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "digest_matches"
    )


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents with identical texts; the row with the largest doc_id stays."""
    return exact_duplicates(table(spark, base, "documents"))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Verdict on every page's URL."""
    return filter_urls(table(spark, base, "pages"), URL_RULES)


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned without the labels of a held-out third."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    scorer = fit_toxicity(docs, table(spark, base, "labels").filter(~held_out(F.col("doc_id"))))
    return score_toxicity(docs, scorer).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def byte_bpe_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Byte-level BPE ids of every document, and the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = encode_documents(table(spark, base, "documents"), ranks)
    return decode_documents(encoded, ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates(table(spark, base, "documents"), words=4, similarity=0.8)


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without its strings of 200 bytes that occur elsewhere."""
    docs = table(spark, base, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cut = cut_repeats(docs).select("doc_id", "n_removed", "n_spans", F.sha2("kept", 256).alias("cut_sha256")).distinct()
    whole = docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("text_sha256"))
    none = F.lit(0).cast("long")
    return whole.join(cut, "doc_id", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", none).alias("n_removed"), F.coalesce("n_spans", none).alias("n_spans"),
        F.coalesce("cut_sha256", "text_sha256").alias("kept_sha256"),
    )


def benchmark_sources(spark: SparkSession, base: str) -> DataFrame:
    """The 50 documents that have most of each benchmark item's terms, to look for leaked test questions."""
    return ranked_search(table(spark, base, "documents"), table(spark, base, "benchmark"), k=50)


def embedding_negatives(spark: SparkSession, base: str) -> DataFrame:
    """Hard negatives of every hundredth vector; every seventh row has a label moved by one, as a labelling error would."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(table(spark, base, "embeddings").withColumn("label", moved), F.col("vec_id") % 100 == 0)


def fingerprint_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose fingerprints over four-word shingles differ in four bits or fewer."""
    return simhash_duplicates(table(spark, base, "documents"), words=4, distance=4)
