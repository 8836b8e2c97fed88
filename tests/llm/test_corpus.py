"""Corpus operators against brute force, exact round trips and the libraries they stand on."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from weekcast.llm import (
    benchmarks,
    dialogues,
    language,
    near_duplicates,
    packing,
    quality,
    repeated_passages,
    search,
    tokens,
    toxicity,
)
from weekcast.llm.text import Words
from weekcast.llm.training import chosen_documents, once_each

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = ["", None, " ", "a", "  two  words\n\n", "x\ty\r\nz", "é́ naïve ΑΣ.", "<|endoftext|> a. b", "it's.. ok!?."]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def corpus(spark, texts, **extra):
    rows = [(i, t, *[v for v in extra.values()]) for i, t in enumerate(texts)]
    kinds = "".join(f", {k} string" for k in extra)
    return spark.createDataFrame(rows, "doc_id long, text string" + kinds)


def sentences(seed, n, words=60):
    draw = random.Random(seed)
    return [" ".join(draw.choice("abcdefghij") + str(draw.randrange(40)) for _ in range(words)) for _ in range(n)]


def test_words_are_runs_of_other_than_white_space():
    found = Words(pa.array(ODD))
    for i, text in enumerate(ODD):
        own = [found.raw[a:b].tobytes().decode() for a, b in zip(found.starts, found.ends)]
        assert own[found.limits[i] : found.limits[i + 1]] == WORD.findall(text or "")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_equal_those_of_the_library(name):
    from tokenizers import Tokenizer

    texts = ODD + sentences(1, 5) + ["long word. " * 3000]
    plain = Tokenizer.from_file(vocabulary(name))
    expected = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    own = tokens.UnitTokenizer(vocabulary(name), most_units=50)
    assert own.lengths(pa.array(texts)).tolist() == [len(e) for e in expected]
    got = [[] for _ in texts]
    for row, ids in own.ids(pa.array(texts)):
        got[row] += ids.tolist()
    assert got == expected


def test_counts_keep_other_columns_and_replace_clashing_ones(spark):
    docs = corpus(spark, ODD, n_tokens="old", note="kept")
    rows = tokens.count_tokens(docs, vocabulary("byte_bpe_50k.json"), limit=2).orderBy("doc_id").collect()
    assert [r["note"] for r in rows] == ["kept"] * len(ODD)
    assert rows[1]["n_tokens"] == 0 and rows[1]["n_bytes"] == 0 and not rows[1]["over_limit"]


def test_packing_places_every_token_once(spark):
    varied = [sentences(n, 1, 7 * n)[0] for n in range(1, 60)]
    texts = ODD + varied + ["word " * 9000] + ["same text"] * 50
    docs = corpus(spark, texts)
    pieces = packing.token_pieces(docs, vocabulary("word_bpe_49k.json")).toPandas()
    placed = packing.pack_documents(docs, vocabulary("word_bpe_49k.json")).toPandas()
    ids = {(r.doc_id, r.piece): r.token_ids for r in pieces.itertuples()}
    assert len(placed) == len(ids)
    assert all(zlib.crc32(ids[r.doc_id, r.piece]) == r.ids_crc32 for r in placed.itertuples())
    for _, rows in placed.sort_values("offset").groupby("sequence_id"):
        ends = rows.offset + rows.length
        assert rows.offset.tolist() == [0, *ends[:-1]] and ends.max() <= packing.CAPACITY
    assert placed.sequence_id.nunique() <= -(-placed.length.sum() // packing.CAPACITY) + 1
    assert packing.pack_documents(docs.limit(0), vocabulary("word_bpe_49k.json")).count() == 0


def plain_components(texts):
    """The smallest text that each one reaches through links, and the shingle sets, by comparing all pairs."""
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group, sets


@pytest.mark.parametrize("crowd, carried", [(8, 1024), (0, 1024), (0, 76)])
def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, monkeypatch, crowd, carried):
    monkeypatch.setattr(near_duplicates, "PAIRS_PER_DOCUMENT", crowd)
    monkeypatch.setattr(near_duplicates, "MOST_CARRIED_SHINGLES", carried)
    draw, texts = random.Random(3), [None, "", "One two", "one TWO", "one"]
    for base in sentences(4, 12, 80):
        for edits in (0, 0, 1, 2, 3, 5, 9):
            words = base.split()
            for _ in range(edits):
                words[draw.randrange(len(words))] = "new" + str(draw.randrange(99))
            texts.append(" ".join(words))
    group, sets = plain_components(texts)
    rows = near_duplicates.near_duplicates(corpus(spark, texts)).orderBy("doc_id").collect()
    assert [r["component_id"] for r in rows] == group
    assert [r["n_shingles"] for r in rows] == [len(s) for s in sets]
    assert [r["kept"] for r in rows] == [g == i for i, g in enumerate(group)]
    assert near_duplicates.near_duplicates(corpus(spark, texts).limit(0)).count() == 0


def test_repeated_passages_equal_a_scan_in_order(spark):
    base = sentences(5, 6, 70)
    texts = [*base, base[0] + " " + base[1], "x " * 50, base[2][30:] + " end", None, "", base[3], "loop de " * 30]
    seen, expected = set(), []
    for text in texts:
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            gone |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        expected.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    rows = repeated_passages.remove_repeated_passages(corpus(spark, texts)).orderBy("doc_id").collect()
    assert [(r["n_words"], r["n_removed"], r["text"]) for r in rows] == expected


def test_leaks_are_found_inside_long_documents_only_where_planted(spark):
    items = sentences(6, 30, 35)
    other = sentences(7, 6, 500)
    texts = [other[0] + " " + items[3].upper() + " " + other[1], other[2], items[9], None, "", other[3] + " " + items[5][:40]]
    benchmark = spark.createDataFrame([*enumerate(items), (99, None), (100, " ")], "item_id long, text string")
    found = benchmarks.with_leaks(corpus(spark, texts), benchmark).orderBy("doc_id").collect()
    assert [[x["item_id"] for x in r["leaks"]] for r in found] == [[3], [], [9], [], [], []]
    assert benchmarks.without_leaks(corpus(spark, texts, leaks="own"), benchmark).columns == ["doc_id", "text", "leaks"]


def test_items_with_parts_of_one_or_two_words_are_found(spark):
    # The questions and texts are made up for this test.
    items = [(1, "Which city is the capital of Norland", "Ostby"), (2, "Who built the tower of Norland", "Ada Lund")]
    texts = [
        "So which city is the capital of Norland ostby of course", "which city is the capital of Norland",
        "who built the tower of Norland ada lund did", "who built the tower of Norland Lund Ada", "a red kite flies",
    ]
    asked = spark.createDataFrame(items, "item_id long, question string, answer string")
    plain = spark.createDataFrame([(3, "red kite flies")], "item_id long, text string")
    found = [benchmarks.with_leaks(corpus(spark, texts), b).orderBy("doc_id").collect() for b in (asked, plain)]
    assert [[x["item_id"] for x in r["leaks"]] for r in found[0]] == [[1], [], [2], [], []]
    assert [[x["item_id"] for x in r["leaks"]] for r in found[1]] == [[], [], [], [], [3]]


def test_search_equals_a_full_product(spark):
    draw = np.random.default_rng(8)
    vectors = draw.normal(0, 0.2, (300, 16)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (350, [1.0, None]), (400, [float("nan")])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = search.nearest(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect()
    codes = np.floor(vectors * 256).astype(int)
    expected = []
    for q in range(0, 300, 50):
        scores = codes @ codes[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        expected += [(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(order)]
    assert [tuple(r) for r in got] == expected


def test_every_speaker_has_a_view_that_learns_their_turns_only(spark):
    # The dialogue is made up for this test.
    rows = [(1, 0, "system", "Be kind"), (1, 1, "ann", "hi <|end|>"), (1, 2, "bo", None), (1, 3, None, "x"), (2, 0, "system", "y")]
    views = dialogues.perspectives(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    found = views.orderBy("assistant", "turn").collect()
    assert len(found) == 12 and {r["assistant"] for r in found} == {"ann", "bo", "unnamed"}
    assert all(r["learn"] == (r["speaker"] == r["assistant"]) for r in found)
    assert found[1]["header"] + found[1]["body"] == "<|assistant|>\nhi < |end|><|end|>\n"


def test_languages_are_told_apart(spark):
    # Word lists are made up for this test.
    kinds = {"aa": ["lorema", "ipsumo", "dolorit"], "bb": ["krzyw", "szczek", "wrobl"]}
    draw = random.Random(9)
    rows = [(i, " ".join(draw.choices(kinds[k], k=40)), k) for i, k in enumerate(["aa", "bb"] * 20)]
    docs = spark.createDataFrame(rows + [(90, "12 34", None), (91, None, None)], "doc_id long, text string, lang string")
    found = language.identify_language(docs, language.language_samples(docs)).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found] == ["aa", "bb"] * 20 + ["und", "und"]
    assert [r["rejected"] for r in found] == [False] * 40 + [True, True]


@pytest.mark.parametrize(
    "report, label, column", [(toxicity.document_toxicity, 1, "toxic"), (quality.document_quality, 0, "quality")]
)
def test_scores_rank_held_out_documents(spark, report, label, column):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = report(spark, folder).where("held_out").join(labels, "doc_id")
    right = scored.groupBy(column).agg(F.avg((F.col("predicted") == F.col(column)).cast("double"))).collect()
    share = dict(map(tuple, right))
    assert share[label] > 0.6 and share[1 - label] > 0.95


def test_a_large_group_of_near_copies(spark):
    draw, texts = random.Random(12), []
    for _ in range(300):
        words = [f"w{i}" for i in range(200)]
        for _ in range(draw.randint(1, 7)):
            words[draw.randrange(200)] = f"n{draw.randrange(9999)}"
        texts.append(" ".join(words))
    rows = near_duplicates.near_duplicates(corpus(spark, texts)).orderBy("doc_id").collect()
    assert [r["component_id"] for r in rows] == plain_components(texts)[0]


OPERATORS = [
    toxicity.document_toxicity, benchmarks.benchmark_leaks, packing.packed_corpus, dialogues.conversation_views,
    quality.document_quality, near_duplicates.duplicate_groups, search.nearest_embeddings, tokens.document_tokens,
    repeated_passages.passage_report, language.document_languages, corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def without_rows(spark, tmp_path_factory):
    source, folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "benchmark", "conversations", "embeddings"):
        spark.read.parquet(f"{source}/{name}.parquet").limit(0).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("query", OPERATORS, ids=lambda q: q.__module__.split(".")[-1])
def test_empty_tables_give_empty_results(spark, without_rows, query):
    assert query(spark, without_rows).count() == 0


def test_documents_without_labels_score_nothing(spark, without_rows, tmp_path):
    corpus(spark, ODD).write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(f"{without_rows}/labels.parquet").write.parquet(str(tmp_path / "labels.parquet"))
    for report in (toxicity.document_toxicity, quality.document_quality):
        rows = report(spark, str(tmp_path)).collect()
        assert len(rows) == len(ODD) and all(r["score"] < 1e-9 and r["predicted"] == 0 for r in rows)
    found = language.identify_language(corpus(spark, ODD), {}).orderBy("doc_id").collect()
    assert {(r["lang_pred"], r["score"]) for r in found} == {("und", 0.0)}
    assert [r["rejected"] for r in found] == [not any(c.isalpha() for c in t or "") for t in ODD]


def test_training_counts_each_text_once(spark):
    docs = corpus(spark, ["same"] * 50 + [f"text {i}" for i in range(20)] + [None, ""])
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("mark"))
    wanted = {0: 1000, 1: 1000}
    rows = once_each(chosen_documents(docs, labels.union(labels), "mark", wanted).collect(), wanted)
    assert sorted(r["text"] for r in rows) == sorted(["same"] + [f"text {i}" for i in range(20)])
    assert len(once_each(rows, {0: 3, 1: 4})) == 7 and len(once_each(rows, {None: 5})) == 5


def test_stages_keep_source_columns_of_any_name(spark):
    a, b = sentences(13, 2)
    rows = [(1, f"{a} plus", 0, "s", "r", "k"), (2, b, 0, "s", "r", "k"), (3, f"{b} {a}", 0, "s", "r", "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, score string, _row string, row string")
    docs = docs.withColumn("lang", F.lit("xx"))
    for stage in (corpus_pipeline.known_language, corpus_pipeline.one_of_each_group, corpus_pipeline.first_passages):
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "n_chars", "score", "_row", "row", "lang"]
        assert {tuple(r)[3:] for r in docs.collect()} == {("s", "r", "k", "xx")}


def test_hash_of_kept_words(spark, tmp_path):
    corpus(spark, ["a  b", None]).write.parquet(str(tmp_path / "documents.parquet"))
    rows = repeated_passages.passage_report(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [r["kept_sha256"] for r in rows] == [hashlib.sha256(t).hexdigest() for t in (b"a b", b"")]


def test_documents_without_an_id_stay_and_lose_repeated_passages(spark):
    a, b, c, d = sentences(10, 4)
    rows = [(None, a, 0), (None, b, 0), (None, a, 0), (7, c, 0), (8, b, 0), (None, f"{d} {c}", 0), (9, f"{d} end", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert sorted(r["text"] for r in kept.collect()) == sorted([a, b, c, f"{d} {c}", f"{d} end"])
    cut = corpus_pipeline.first_passages(spark, kept, "").collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in cut) == sorted([(0, a), (0, b), (0, f"{d} {c}"), (9, "end")])
    assert all(r["n_chars"] == len(r["text"]) for r in cut if r["doc_id"] == 9)


def test_repeated_rows_stay_once_and_texts_that_share_an_id_stay_apart(spark):
    a, b, c, d = sentences(11, 4)
    rows = [(1, a)] * 3 + [(5, f"{b} {a} end"), (5, c), (6, ""), (6, ""), (7, f"{d} {c}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.lit(0))
    kept = corpus_pipeline.one_of_each_group(spark, docs, "").select("doc_id", "text").collect()
    assert sorted(map(tuple, kept)) == sorted(set(rows))
    copies = docs.where("doc_id != 6").union(docs.where("doc_id = 5"))
    cut = corpus_pipeline.first_passages(spark, copies, "").select("doc_id", "text").collect()
    assert sorted(map(tuple, cut)) == sorted([(1, a), (5, f"{b} end"), (5, c), (7, d)])
