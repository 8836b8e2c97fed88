"""Token alignment against a plain merge of the libraries' own tokens."""

import hashlib
import os
from collections import Counter

import pyarrow as pa
import pytest

from weekcast.llm import alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [
    "Hello world, unbelievable tokenisation! 12345", None, "", " ", "  two  spaces \n\n next\tline ", "same words", "same words",
    "naïve café 한국어 텍스트 日本語 🙂🙂", "<|endoftext|> <s> </s>", "block \u2581 element", "nul \0 byte", "a\u00a0b \u2003 c", "\n x",
    "word " * 500 + "end", "x" * 300, "İ. b don't we'll", "line\r\nbreak \r\n  indented", "\ufeffmark e\u0301 .",
]


def plain_alignment(texts):
    """Groups and links of every text, token by token."""
    import sentencepiece
    from tokenizers import Tokenizer

    a_coder, b_coder = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a_coder.encode_special_tokens = True
    a_bytes, b_bytes = alignment.byte_level_values(a_coder), alignment.piece_values(b_coder)
    out = []
    for text in texts:
        a = a_coder.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = b_coder.encode(text) if text else []
        sides = [b"".join(values[i] for i in ids) for values, ids in ((a_bytes, a), (b_bytes, b))]
        if not text or sides != [(" " + text).encode()] * 2:
            out.append(([], [], [], []))
            continue
        spans = []
        for values, ids in ((a_bytes, a), (b_bytes, b)):
            at, own = 0, []
            for i in ids:
                own.append((at, at + len(values[i])))
                at += len(values[i])
            spans.append(own)
        links = [(i, j) for (s, e), i in zip(spans[0], a) for (s2, e2), j in zip(spans[1], b) if s < e2 and s2 < e]
        ends = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups = [[[i for (_, e), i in zip(own, ids) if low < e <= high] for own, ids in zip(spans, (a, b))]
                  for low, high in zip([0, *ends], ends)]
        out.append((a, b, groups, links))
    return out


def expected_rows(texts):
    aligned = plain_alignment(texts)
    held = Counter(pair for *_, links in aligned for pair in set(links))
    best = {}
    for (a, _), n in held.items():
        best[a] = max(best.get(a, 0), n)
    rows = []
    for doc_id, (a, b, groups, links) in enumerate(aligned):
        text = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        digest = hashlib.sha256(text.encode()).hexdigest() if text else ""
        n_best = sum(held[pair] == best[pair[0]] for pair in links)
        rows.append((doc_id, len(a), len(b), len(groups), len(links), digest, n_best, sum(held[pair] for pair in links)))
    return rows


def found_rows(spark, folder):
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    return sorted(tuple(row) for row in alignment.corpus_alignment(spark, folder).select(columns).collect())


@pytest.mark.parametrize("lane_words, slice_bytes", [(64, 4 << 20), (1, 40)])
def test_alignment_equals_a_merge_token_by_token(monkeypatch, lane_words, slice_bytes):
    monkeypatch.setattr(alignment, "LANE_WORDS", lane_words)
    known = alignment.Vocabularies(*FILES, most_words=100)
    plain = plain_alignment(TEXTS)
    for start, stop in alignment.row_slices(pa.array(TEXTS), slice_bytes):
        found = {k: v.to_pylist() for k, v in alignment.align_slice(known, pa.array(TEXTS[start:stop])).items()}
        for k, (a, b, groups, links) in enumerate(plain[start:stop]):
            assert [found[c][k] for c in ("n_a", "n_b", "n_groups", "n_links")] == [len(a), len(b), len(groups), len(links)]
            assert found["groups"][k] == ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
            pairs = {(p >> 32, p & 0xFFFFFFFF): n for p, n in zip(found["pairs"][k], found["times"][k])}
            assert pairs == Counter(links)


def test_counts_are_those_of_the_whole_corpus(spark, tmp_path):
    rows = list(enumerate(TEXTS))
    schema = "doc_id long, text string, n_best string, bundle string"
    docs = spark.createDataFrame([(*row, "own", "own") for row in rows], schema).repartition(5)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert found_rows(spark, str(tmp_path)) == expected_rows(TEXTS)


def test_tasks_of_a_worker_share_the_vocabularies(spark):
    def kept(batches):
        from weekcast.llm import alignment

        rows = sum(batch.num_rows for batch in batches)
        yield pa.RecordBatch.from_pydict({"rows": [rows], "kept": [len(alignment._LOADED)]})

    docs = spark.range(16, numPartitions=16).selectExpr("id AS doc_id", "concat('same words ', id) AS text")
    assert alignment.align_tokens(docs, *FILES).where("n_a > 0").count() == 16
    found = spark.range(16, numPartitions=16).mapInArrow(kept, "rows long, kept long").collect()
    assert sum(row["rows"] for row in found) == 16 and max(row["kept"] for row in found) == 1


def test_real_documents_and_an_empty_table(spark, tmp_path):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    some = docs.where("length(text) < 600").toPandas().sort_values("doc_id")
    spark.createDataFrame(some[["doc_id", "text"]]).write.parquet(str(tmp_path / "some" / "documents.parquet"))
    expected = [(int(doc_id), *row[1:]) for doc_id, row in zip(some["doc_id"], expected_rows(list(some["text"])))]
    assert len(expected) > 20 and found_rows(spark, str(tmp_path / "some")) == expected
    docs.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert found_rows(spark, str(tmp_path)) == []
