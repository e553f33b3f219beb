"""The corpus pipeline, stage by stage and as a whole, on a small made-up corpus."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from wattsight.llm.encoding import tokenizer_file
from wattsight.plans.stage import new_work_dir, staged

# Mild insults, made up for the test.
INSULT = "you stupid filthy idiot, you worthless trash"
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score double"


@pytest.fixture(scope="module")
def corpus(spark, prose):
    """Clean documents with one case for each stage among them, and the folder that they are in."""
    draw, passage = random.Random(6), prose(500, 60)
    texts = {i: prose(100 + i, 120) for i in range(80)}
    texts |= {i: f"{prose(100 + i, 40)} {INSULT} {draw.random()} {prose(300 + i, 40)}" for i in range(80, 120)}
    texts |= {200: texts[3], 201: texts[4] + " ending", 202: f"{prose(700, 50)} {passage} {prose(701, 50)}", 203: f"{prose(702, 50)} {passage}", 204: None, 205: ""}
    rows = [(i, t, "en", "made up", len(t or ""), 0.5) for i, t in texts.items()]
    rows += [rows[7], rows[7]]  # delivered three times
    base = new_work_dir(spark, "corpus")
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{base}/documents.parquet")
    labels = [(i, 1, int(80 <= i < 120)) for i in range(120)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    return base, texts, passage


def test_each_stage_takes_its_own_cases_and_no_others(spark, corpus):
    base, texts, passage = corpus
    docs, kept = spark.read.parquet(f"{base}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs, base), "tested-stage")
        assert docs.columns == columns
        rows = docs.collect()
        kept[name] = {r["doc_id"]: r for r in rows}
        assert len(rows) == len(kept[name]) + 2 * (name == "toxicity")  # the row delivered three times
    clean = set(texts) - set(range(80, 120))
    assert clean <= kept["toxicity"].keys() and len(kept["toxicity"].keys() - clean) <= 4
    assert kept["exact copies"].keys() == kept["toxicity"].keys() - {3, 204}
    assert kept["near duplicates"].keys() == kept["exact copies"].keys() - {201}
    last = kept["repeated passages"]
    assert last.keys() == kept["near duplicates"].keys()
    assert last[7]["text"] == texts[7]
    assert all(passage[20:-20] not in (r["text"] or "") and r["n_chars"] == len(r["text"] or "") for r in last.values())
    assert all(last[i]["text"] == texts[i] for i in set(range(80)) - {3})


def test_the_whole_pipeline_packs_every_document_that_stays(spark, corpus):
    from tokenizers import Tokenizer

    base, texts, _ = corpus
    pieces: dict = {}
    for r in corpus_pipeline.run(spark, base).collect():
        pieces.setdefault(r["doc_id"], {})[r["start"]] = np.frombuffer(r["ids"], "<u4").tolist()
    assert {i for i in set(texts) - set(range(80, 120)) if i not in pieces} == {3, 201, 204}
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    ids = [i for _, part in sorted(pieces[7].items()) for i in part]
    assert ids == [*tokenizer.encode(texts[7], add_special_tokens=False).ids, 1]


def test_an_empty_corpus_gives_an_empty_result(spark, corpus):
    base = new_work_dir(spark, "nothing")
    for name in ("documents", "labels"):
        spark.read.parquet(f"{corpus[0]}/{name}.parquet").limit(0).write.parquet(f"{base}/{name}.parquet")
    assert corpus_pipeline.run(spark, base).count() == 0
