"""Operations on documents against plain versions of what they compute."""

from __future__ import annotations

import hashlib
import re
import time
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wattsight.llm import token_shards
from wattsight.llm.byte_bpe import SPLIT_PATTERN, decode_documents, encode_documents, read_ranks
from wattsight.llm.components import connected_components
from wattsight.llm.encoding import distinct_words, tokenizer_file, word_ids
from wattsight.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates
from wattsight.llm.near_duplicates import drop_near_duplicates, near_duplicates
from wattsight.llm.packing import cut_documents, pack_pieces
from wattsight.llm.repeated_passages import RunLengthIndex, cut_repeats, drop_repeated_passages
from wattsight.llm.token_shards import WaveletMatrix, read_token_shards, write_token_shards
from wattsight.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from wattsight.plans.stage import new_work_dir, staged


def encoded(name: str, texts: list[str | None]) -> list[list[int]]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_wavelet_matrix_answers_without_unpacking():
    ids = np.random.default_rng(1).integers(0, 700, 3000)
    wavelet = WaveletMatrix.build(ids)
    assert (wavelet.ids() == ids).all()
    for at in (0, 7, 512, 2999):
        assert wavelet.access(at) == ids[at]
        assert wavelet.rank(ids[at], at) == np.count_nonzero(ids[:at] == ids[at])
        assert wavelet.select(ids[at], wavelet.rank(ids[at], at)) == at
    assert wavelet.rank(5000, 3000) == 0 and wavelet.select(5000, 0) == -1


def test_wavelet_matrix_has_a_plane_for_each_byte():
    ids = np.random.default_rng(2).integers(0, 70_000, 40_000) // 7 * 7
    wavelet = WaveletMatrix.build(ids)
    assert len(wavelet.planes) == 3 and (wavelet.ids() == ids).all()
    for at in (0, 16_383, 16_384, 32_768, 39_999):
        assert wavelet.access(at) == ids[at]
        assert wavelet.rank(ids[at], at) == np.count_nonzero(ids[:at] == ids[at])
        assert wavelet.select(ids[at], wavelet.rank(ids[at], at)) == at
    assert wavelet.rank(1, 40_000) == 0 and wavelet.select(1, 0) == -1


def test_shards_give_back_all_ids_in_order(spark, docs, texts, no_docs):
    path = new_work_dir(spark, "shards")
    write_token_shards(docs, path, tokenizer_file("byte_bpe_50k.json"), shard_tokens=2000)
    start = 0
    for row, ids in zip(read_token_shards(spark, path).orderBy("doc_id").collect(), encoded("byte_bpe_50k.json", texts)):
        want = np.array([*ids, 0], "<u4").tobytes()
        assert (row["start"], row["n_tokens"], row["ids_crc32"], bytes(row["ids"])) == (start, len(ids) + 1, zlib.crc32(want), want)
        start += len(ids) + 1
    write_token_shards(no_docs, path + "-none", tokenizer_file("byte_bpe_50k.json"))
    assert read_token_shards(spark, path + "-none").count() == 0


def test_distinct_words_stay_in_arrow_and_give_the_texts_back(texts):
    words, which, counts = distinct_words(pa.array(texts))
    assert isinstance(words, pa.Array)  # an object for each word takes longer than finding the words
    parts = np.split(np.array(words.to_pylist(), object)[which], np.cumsum(counts)[:-1])
    assert ["".join(p) for p in parts] == [t or "" for t in texts]


def test_plain_words_have_the_ids_they_have_alone():
    words = [" this.\nThat", "(and)", " süß,", "!", " it's", " 4x", "a\tb", "", " end"] * 20
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in word_ids(tokenizer_file(name), words)] == encoded(name, words)


def test_shards_encode_a_word_of_many_texts_once(spark, monkeypatch):
    seen = spark.sparkContext.accumulator(0)

    def counted(tokenizer, words):
        seen.add(len(words))
        return word_ids(tokenizer, words)

    monkeypatch.setattr(token_shards, "word_ids", counted)
    docs = spark.range(40).selectExpr("id as doc_id", "'one two three' as text").repartition(8)
    write_token_shards(docs, new_work_dir(spark, "shards"), tokenizer_file("byte_bpe_50k.json"))
    assert seen.value == 3


def test_shards_leave_no_shuffle_files(spark):
    files = lambda: [f for f in Path(spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()[0]).rglob("shuffle_*.data")]
    before = set(files())
    docs = spark.range(400).selectExpr("id as doc_id", "concat('word', id) as text").repartition(8)
    write_token_shards(docs, new_work_dir(spark, "shards"), tokenizer_file("byte_bpe_50k.json"))
    for _ in range(50):  # Spark removes them in the background
        if not set(files()) - before:
            break
        time.sleep(0.1)
    assert not set(files()) - before


def test_byte_bpe_is_what_tiktoken_gives_and_decodes_back(docs, texts, no_docs):
    import tiktoken

    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    whole = tiktoken.Encoding("whole", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens={})
    rows = {r["doc_id"]: r for r in decode_documents(encode_documents(docs, ranks, chunk_bytes=20_000), ranks).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert np.frombuffer(rows[3 * i]["ids"], "<u4").tolist() == whole.encode_ordinary(text or "")
        assert rows[3 * i]["decoded"].decode() == (text or "")
    assert encode_documents(no_docs, ranks).count() == 0


def test_packing_places_every_id_once(docs, texts, no_docs):
    rows = pack_pieces(staged(cut_documents(docs, tokenizer_file("word_bpe_49k.json")), "pieces")).collect()
    parts, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        parts[r["doc_id"]][r["start"]] = np.frombuffer(r["ids"], "<u4").tolist()
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, ids in enumerate(encoded("word_bpe_49k.json", texts)):
        assert [t for _, part in sorted(parts[3 * i].items()) for t in part] == [*ids, 1]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert pack_pieces(staged(cut_documents(no_docs, tokenizer_file("word_bpe_49k.json")), "pieces")).count() == 0


def test_texts_are_cut_where_their_ids_are_put_together(docs, capsys):
    cut_documents(docs, tokenizer_file("word_bpe_49k.json")).explain()
    steps = re.findall(r"(FlatMapCoGroupsInArrow|MapInArrow)", capsys.readouterr().out)
    assert steps == ["FlatMapCoGroupsInArrow", "MapInArrow"]  # the second one encodes the words


@pytest.mark.parametrize("counters", [1, 1000])
def test_exact_duplicates_keep_the_largest_id(docs, texts, no_docs, counters):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(3 * i)
    want = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_duplicates(docs, counters).collect()} == want
    kept = drop_exact_duplicates(docs, counters)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {max(g) for g in groups.values()}
    assert exact_duplicates(no_docs).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(3, 3), (259, 300)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in [7, *range(200, 260), 300]}}


def test_near_duplicates_find_every_link(docs, texts, no_docs):
    sets = {}
    for i, t in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[3 * i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    want = {(i, len(sets[i]), g, g == i) for i, g in group.items()}
    assert {tuple(r) for r in near_duplicates(docs).collect()} == want
    assert drop_near_duplicates(docs).columns == docs.columns
    assert near_duplicates(no_docs).count() == 0


def test_run_length_index_measures_every_match():
    text = np.append(np.random.default_rng(2).integers(1, 4, 150), 0)
    text[90:120] = text[10:40]
    common = lambda i, j: next((k for k in range(len(text)) if max(i, j) + k >= len(text) or text[i + k] != text[j + k]), 0)
    want = [max(common(i, j) for j in range(len(text)) if j != i) for i in range(len(text))]
    assert RunLengthIndex(text).matching_lengths().tolist() == want


@pytest.mark.parametrize("group_segments", [0, 2000])
def test_repeated_passages_are_cut_everywhere(docs, texts, no_docs, group_segments):
    """With no segments allowed per group all are compared by their hashes, with the same result."""
    data, seen = {3 * i: (t or "").encode() for i, t in enumerate(texts)}, defaultdict(int)
    for d in data.values():
        for i in range(len(d) - 199):
            seen[d[i : i + 200]] += 1
    rows = {r["doc_id"]: r for r in cut_repeats(docs, group_segments=group_segments).collect()}
    for i, d in data.items():
        gone = np.zeros(len(d), bool)
        for k in range(len(d) - 199):
            if seen[d[k : k + 200]] > 1:
                gone[k : k + 200] = True
        assert (i in rows) == gone.any()
        if i in rows:
            assert (rows[i]["n_removed"], bytes(rows[i]["kept"])) == (gone.sum(), np.frombuffer(d, np.uint8)[~gone].tobytes())
            assert rows[i]["n_spans"] == np.count_nonzero(np.diff(np.concatenate(([0], gone.astype(int)))) == 1)
    assert drop_repeated_passages(docs).columns == docs.columns
    assert cut_repeats(no_docs).count() == 0


def test_toxicity_is_learned_and_held_out_texts_are_told_apart(spark, texts, docs, no_docs, prose):
    # "vileword" stands for an insult in these made-up texts.
    rows = [(i, prose(i, 80).replace("ember", "vileword") if i % 3 == 0 else prose(i, 80).replace("ember", "elder"), int(i % 3 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scorer = fit_toxicity(table.drop("toxic"), table.filter("doc_id < 250").select("doc_id", "toxic"))
    scored = score_toxicity(table, scorer).filter("doc_id >= 250").collect()
    assert np.mean([(r["score"] >= 0.5) == bool(r["toxic"]) for r in scored]) > 0.95
    odd = [r["score"] for r in score_toxicity(docs, scorer).collect()]
    assert len(odd) == len(texts) and all(0 <= s <= 1 for s in odd)
    nothing = fit_toxicity(docs, table.select("doc_id", "toxic").limit(0))
    assert score_toxicity(docs, nothing).agg(F.min("score"), F.max("score")).first()[:] == (0.5, 0.5)
    assert score_toxicity(no_docs, scorer).count() == 0
    assert isinstance(scorer.score(pa.array([None, ""], pa.string())), np.ndarray)


def test_one_insult_in_a_long_ordinary_text_is_found(spark, prose):
    # "vileword" stands for an insult in these made-up texts, once in 600 words.
    rows = [(i, prose(i, 300) + (" vileword " if i % 4 == 0 else " ") + prose(i + 1000, 300), int(i % 4 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scorer = fit_toxicity(table.drop("toxic"), table.filter("doc_id < 400").select("doc_id", "toxic"))
    scored = score_toxicity(table, scorer).filter("doc_id >= 400").collect()
    assert [r["score"] >= THRESHOLD for r in scored] == [bool(r["toxic"]) for r in scored]
    # A score depends on the text alone, not on the one before it.
    texts = pa.array([r["text"] for r in scored])
    assert np.allclose(scorer.score(texts), [scorer.score(texts.slice(i, 1))[0] for i in range(len(texts))])


def test_rare_expressions_are_kept_however_many_there_are(spark):
    # Made-up texts of random letters from many scripts: more than a million different expressions.
    letters = np.random.default_rng(3).integers(0x4E00, 0x9FA5, (400, 3000))
    rows = [(i, "".join(map(chr, line)), i % 2) for i, line in enumerate(letters.tolist())]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    counted = [r["text"] for r in table.filter("pmod(xxhash64(doc_id), 4) > 0").select("text").collect()]
    want = {data[i : i + 4] for data in (t.encode() for t in counted) for i in range(len(data) - 3)}
    keys = fit_toxicity(table.drop("toxic"), table.drop("text")).models.known[-1][0]
    assert len(want) > 1_000_000 and np.isin([int.from_bytes(w, "big") for w in want], keys).all()
