"""Ordered packing against the library's own token ids and a full search for the cheapest cuts."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from weekcast.llm import ordered_packing as packing

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def padding(length, capacity):
    return 0 if length & (length - 1) == 0 else capacity - length


@pytest.mark.parametrize("seed", range(30))
def test_cuts_are_the_cheapest(seed):
    draw = random.Random(seed)
    capacity = draw.choice([8, 16, 32])
    places, at = [0], 0
    while len(places) < 40:
        at += draw.randint(1, capacity // draw.choice([1, 2, 4]))
        places.append(at)
    cost = [float(draw.choice([0, 1, 3, 9])) for _ in places]
    least = [0.0] + [float("inf")] * (len(places) - 1)
    for end in range(1, len(places)):
        for start in range(end):
            length = places[end] - places[start]
            if length <= capacity:
                least[end] = min(least[end], least[start] + padding(length, capacity) + cost[end] + packing.SEQUENCE)
    cuts = packing.cheapest_cuts(np.array(places), np.array(cost), capacity)
    lengths = np.diff([0, *cuts])
    assert cuts[-1] == places[-1] and lengths.max() <= capacity
    paid = sum(padding(int(n), capacity) + cost[places.index(c)] + packing.SEQUENCE for n, c in zip(lengths, cuts))
    assert paid == pytest.approx(least[-1])


@pytest.mark.parametrize("stretch", [1, 50, 400, 10**6])
def test_documents_longer_and_shorter_than_a_stretch(monkeypatch, stretch):
    monkeypatch.setattr(packing, "STRETCH", stretch)
    draw = random.Random(stretch)
    sizes = [draw.choice([1, 2, 7, 30, 64, 500]) for _ in range(200)]
    documents = [(i, np.arange(n, dtype=np.uint32) % 50 + i) for i, n in enumerate(sizes)]
    rows = list(packing.placed_pieces(iter(documents), np.arange(300) % 10 == 0, 7, capacity=64))
    joined, used = [[] for _ in sizes], {}
    for doc_id, start, length, ids, size, sequence, offset in rows:
        assert start == len(joined[doc_id]) and size == sizes[doc_id] and offset == used.get(sequence, 0)
        joined[doc_id] += np.frombuffer(ids, "<u4").tolist()
        used[sequence] = offset + length
    assert joined == [ids.tolist() for _, ids in documents]
    assert [row[0] for row in rows] == sorted(row[0] for row in rows)
    assert list(used) == list(range(7, 7 + len(used))) and max(used.values()) <= 64


def test_pieces_hold_every_token_once_and_in_order(spark, tmp_path):
    draw = random.Random(4)
    sentence = lambda: " ".join(draw.choice(["tea", "kettle", "boils", "İ.", "slowly"]) for _ in range(draw.randint(3, 20))) + "."
    texts = [None, "", " ", "one", "same.", "same."] + [" ".join(sentence() for _ in range(draw.randint(1, 40))) for _ in range(120)]
    texts += ["word " * 9000, "x" * 5000]
    schema = "doc_id long, text string, offset string"
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], schema).repartition(3)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = packing.corpus_in_order(spark, str(tmp_path)).toPandas()
    plain = Tokenizer.from_file(VOCABULARY)
    for doc_id, pieces in rows.sort_values("start").groupby("doc_id"):
        ids = np.array([*plain.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert pieces.start.tolist() == [0, *(pieces.start + pieces.length)[:-1]] and set(pieces.doc_tokens) == {len(ids)}
        assert pieces.length.sum() == len(ids)
        assert [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(pieces.start, pieces.length)] == pieces.ids_crc32.tolist()
    assert rows.doc_id.nunique() == len(texts)
    lengths = []
    for _, pieces in rows.sort_values("offset").groupby("sequence_id"):
        assert pieces.offset.tolist() == [0, *(pieces.offset + pieces.length)[:-1]]
        lengths.append(int(pieces.length.sum()))
    assert max(lengths) <= packing.CAPACITY
    padded = sum(padding(n, packing.CAPACITY) for n in lengths)
    assert padded <= 0.02 * sum(lengths) + 3 * packing.CAPACITY
    docs.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert packing.corpus_in_order(spark, str(tmp_path / "none")).count() == 0


def test_sentence_ends_are_marks():
    plain = Tokenizer.from_file(VOCABULARY)
    ends = packing.sentence_end_ids(plain)
    ids = plain.encode("it ends. or not, 3.5 wow!", add_special_tokens=False)
    assert [token for token, i in zip(ids.tokens, ids.ids) if ends[i]] == [".</w>", ".</w>", "!</w>"]
