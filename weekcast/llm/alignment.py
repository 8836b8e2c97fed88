"""Alignment of the tokens that two vocabularies make of the same text.

Tokens are linked where their bytes overlap, and a place where a token of both sides ends is a cut.
All documents of a slice are merged in lockstep: one state vector holds a pointer into the tokens of
either side for every document. Each step links the two tokens pointed at, advances the side whose token
ends first, or both at a cut, and drops finished documents from the vector. Documents that are much
longer than the rest are entered as several lanes, cut where a word begins, since both sides end a
token there.

How often two ids meet is counted over the whole corpus. Documents stay in bundles of a few slices, so
the counts are looked up once per bundle and pair of ids, not once per document.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast.llm.storage import stored
from weekcast.llm.text import row_slices, text_bytes

SLICE_BYTES = 1 << 20
BUNDLE_SLICES = 6
LANE_WORDS = 64
MOST_WORDS = 250_000
ENCODED_AT_ONCE = 4_000
JOINED_WORDS = 64
#: A space after a visible character. No token of either kind goes on from one to the other.
_WORD_START = r"([\pL\pM\pN\pP\pS]) "
_WORD_END = r"[\pL\pM\pN\pP\pS]\z"

ALIGNED = (
    "bundle long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "pairs array<long>, times array<int>"
)


def byte_level_values(tokenizer) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary.

    Such a vocabulary spells printable bytes as themselves and the k-th other byte as character 256 + k.
    """
    plain = [b for b in range(256) if chr(b).isprintable() and b != 32]
    spelt = {chr(b): b for b in plain}
    spelt |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    out = [b""] * tokenizer.get_vocab_size()
    for token, i in tokenizer.get_vocab().items():
        out[i] = bytes(spelt[c] for c in token) if all(c in spelt for c in token) else token.encode()
    return out


def piece_values(model) -> list[bytes]:
    """The bytes of each id of a sentencepiece vocabulary with byte fallback."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [
        bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("\u2581", " ").encode() for i, p in enumerate(pieces)
    ]


class Side:
    """Token ids of one vocabulary for every word seen so far."""

    def __init__(self, values: list[bytes]):
        self.sizes = np.array([len(v) for v in values], np.int64)
        self.begin = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(values), np.uint8)
        self.flat, self.limits = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def spell(
        self, ids: list[list[int]], raw: np.ndarray, limits: np.ndarray, joined: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of words, how many each has, and whether they spell its bytes.

        ``ids`` are those of texts of ``joined`` words each. Where the tokens of a text do not spell it or one goes
        on from a word to the next, none of its words counts as spelt.
        """
        first = np.arange(0, len(limits) - 1, joined)
        lengths = np.diff(np.append(limits[first], limits[-1]))
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.int32, int(counts.sum()))
        owner = np.repeat(np.arange(len(ids)), counts)
        spelt = np.bincount(owner, self.sizes[flat], len(ids)) == lengths
        flat, owner = flat[spelt[owner]], owner[spelt[owner]]
        chars = self.bytes[_ranges(self.begin[flat], self.sizes[flat])]
        wrong = np.repeat(np.arange(len(ids)), lengths * spelt)[chars != raw[np.repeat(spelt, lengths)]]
        ends = np.cumsum(self.sizes[flat]) + np.cumsum(lengths * ~spelt)[owner]
        at = np.searchsorted(ends, limits, "right")
        spelt &= np.logical_and.reduceat(np.append(0, ends)[at[1:]] == limits[1:], first)
        spelt[wrong] = False
        return flat, np.diff(at), np.repeat(spelt, joined)[: len(limits) - 1]

    def keep(self, flat: np.ndarray, counts: np.ndarray) -> None:
        """Remember the ids of new words."""
        self.flat = np.append(self.flat, flat)
        self.limits = np.append(self.limits, self.limits[-1] + np.cumsum(counts))

    def tokens(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a sequence of words, and where each word's ids begin and the last one's end."""
        counts = self.limits[words + 1] - self.limits[words]
        return self.flat[_ranges(self.limits[words], counts)], np.append(0, np.cumsum(counts))


def _ranges(begin: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each ``begin`` on, as many as its size says, one range after the other."""
    done = np.cumsum(sizes)
    return np.repeat(begin - done + sizes, sizes) + np.arange(done[-1] if len(done) else 0)


class Vocabularies:
    """A byte-level tokenizer file (side A) and a sentencepiece model (side B), with the words they know.

    Special strings inside a text are plain text. When more than ``most_words`` words are held, all are
    forgotten.
    """

    def __init__(self, byte_level: str, pieces: str, most_words: int = MOST_WORDS):
        import sentencepiece
        from tokenizers import Tokenizer

        self.a_coder = Tokenizer.from_file(byte_level)
        self.a_coder.encode_special_tokens = True
        self.b_coder = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.values = byte_level_values(self.a_coder), piece_values(self.b_coder)
        labels = np.array([str(i) for i in range(max(map(len, self.values)))], "S")
        self.labels = labels.view(np.uint8).reshape(len(labels), -1)
        self.most_words = most_words
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.a, self.b = (Side(values) for values in self.values)
        self.spelt = np.zeros(0, bool)

    def _learn(self, words: list[str], joined: int) -> list[str]:
        """Encode new words in texts of ``joined`` words; returns those that must be encoded alone."""
        texts = ["".join(words[i : i + joined]) for i in range(0, len(words), joined)]
        raw = text_bytes(pa.array(words))
        a = self.a.spell([e.ids for e in self.a_coder.encode_batch_fast(texts, add_special_tokens=False)], *raw, joined)
        b = self.b.spell(self.b_coder.encode([text[1:] for text in texts], num_threads=1), *raw, joined)
        spelt = a[2] & b[2]
        done = spelt | (joined == 1)
        for side, (flat, counts, _) in ((self.a, a), (self.b, b)):
            side.keep(flat[np.repeat(done, counts)], counts[done])
        self.known.update(zip(compress(words, done), range(len(self.known), len(self.known) + len(words))))
        self.spelt = np.append(self.spelt, spelt[done])
        return list(compress(words, ~done))

    def places(self, words: pa.Array) -> np.ndarray:
        """Where each word, which starts with a space, is remembered. New ones are encoded."""
        coded = words.dictionary_encode()
        strings = coded.dictionary.to_numpy(False).tolist()
        if len(self.known) + len(strings) > self.most_words:
            self.forget()
        unknown = np.fromiter((word not in self.known for word in strings), bool, len(strings))
        ended = pc.match_substring_regex(coded.dictionary, _WORD_END).to_numpy(False)
        alone = list(compress(strings, unknown & ~ended))
        for joined, new in ((JOINED_WORDS, list(compress(strings, unknown & ended))), (1, alone)):
            for start in range(0, len(new), ENCODED_AT_ONCE):
                alone += self._learn(new[start : start + ENCODED_AT_ONCE], joined)
        at = np.fromiter(map(self.known.__getitem__, strings), np.int64, len(strings))
        return at[coded.indices.to_numpy()] if len(strings) else np.zeros(0, np.int64)


def words_of(texts: pa.Array) -> pa.Array:
    """Lists of the words of each text, every one with the spaces before it; a null or empty text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    nothing, space = (pa.scalar(value, pa.large_string()) for value in ("", " "))
    spaced = pc.binary_join_element_wise(nothing, texts, space)
    whole = pc.match_substring(texts, "\0")
    marked = pc.replace_substring_regex(pc.if_else(whole, nothing, spaced), _WORD_START, "\\1\0 ")
    marked = pc.replace_substring_regex(marked, "\0 \\z", " ")  # a last space stays with the word before it
    lists = pc.split_pattern(marked, "\0")
    if not pc.any(pc.or_(whole, pc.equal(texts, nothing))).as_py():
        return lists
    rows = zip(texts.to_pylist(), whole.to_pylist(), lists.to_pylist())
    return pa.array([[" " + t] if odd else own if t else [] for t, odd, own in rows], pa.list_(pa.large_string()))


def lockstep(
    end_a: np.ndarray, end_b: np.ndarray, a: np.ndarray, b: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Merge the tokens of all lanes at once: linked tokens of A and B, and the tokens that end at a cut.

    ``end_a`` and ``end_b`` are byte positions; ``a`` and ``b`` the first tokens of each lane and ``stop`` the
    token of A after its last. Both sides of a lane end at the same byte.
    """
    links_a, links_b, cuts_a, cuts_b = ([np.zeros(0, np.int32)] for _ in range(4))
    going = a < stop
    a, b, stop = a[going], b[going], stop[going]
    while len(a):
        links_a.append(a)
        links_b.append(b)
        here, there = end_a[a], end_b[b]
        cut = here == there
        cuts_a.append(a[cut])
        cuts_b.append(b[cut])
        a, b = a + (here <= there), b + (there <= here)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return tuple(np.concatenate(x) for x in (links_a, links_b, cuts_a, cuts_b))


def _group_texts(ids: tuple, cuts: tuple, limits: tuple, labels: np.ndarray) -> pa.Array:
    """``a1,a2|b1;a3|b2`` for each document from its ids, the tokens at cuts and its limits on both sides."""
    (ids_a, ids_b), (cuts_a, cuts_b), (limits_a, limits_b) = ids, cuts, limits
    total = len(ids_a) + len(ids_b)
    place = []
    for size, own, other, shift in ((len(ids_a), cuts_a, cuts_b, 0), (len(ids_b), cuts_b, cuts_a, 1)):
        group = np.zeros(size + 1, np.int64)
        group[own + 1] = 1
        before = np.append(0, other + 1)  # tokens of the other side up to the end of each group
        place.append(np.arange(size) + before[np.cumsum(group)[:size] + shift])
    chars = np.zeros((total, labels.shape[1] + 1), np.uint8)
    chars[place[0], :-1], chars[place[1], :-1] = labels[ids_a], labels[ids_b]
    chars[:, -1] = ord(",")
    chars[place[0][cuts_a], -1], chars[place[1][cuts_b], -1] = ord("|"), ord(";")
    limits = limits_a + limits_b
    filled = np.diff(limits) > 0
    chars[limits[1:][filled] - 1, -1] = 0  # nothing follows a document's last id
    sizes, digits = np.empty(total, np.int64), (labels != 0).sum(axis=1)
    sizes[place[0]], sizes[place[1]] = digits[ids_a], digits[ids_b]
    kept = np.append(0, np.cumsum(sizes + 1))[limits] - np.append(0, np.cumsum(filled))
    return pa.StringArray.from_buffers(len(limits) - 1, pa.py_buffer(kept.astype(np.int32)), pa.py_buffer(chars[chars != 0]))


def align_slice(known: Vocabularies, texts: pa.Array) -> dict[str, pa.Array]:
    """The columns of :func:`align_tokens` that come from the text, for a few megabytes of texts."""
    lists = words_of(texts)
    sizes = pc.list_value_length(lists).to_numpy(False)
    words = known.places(lists.flatten())
    owner = np.repeat(np.arange(len(texts)), sizes)
    spoilt = np.bincount(owner[~known.spelt[words]], minlength=len(texts)) > 0
    words, sizes = words[~spoilt[owner]], np.where(spoilt, 0, sizes)
    ids, word_limits = zip(known.a.tokens(words), known.b.tokens(words))
    docs = np.append(0, np.cumsum(sizes))
    place = np.arange(len(words)) - np.repeat(docs[:-1], sizes)
    lanes = np.append(np.flatnonzero(place % LANE_WORDS == 0), len(words))
    end_a, end_b = np.cumsum(known.a.sizes[ids[0]]), np.cumsum(known.b.sizes[ids[1]])
    first = [limits[lanes].astype(np.int32) for limits in word_limits]
    links_a, links_b, *cuts = lockstep(end_a, end_b, first[0][:-1], first[1][:-1], first[0][1:])
    cuts = [np.sort(c) for c in cuts]
    limits = [own[docs] for own in word_limits]

    width = len(known.b.sizes)
    doc = np.repeat(np.arange(len(texts)), np.diff(limits[0]))
    pair = (doc[links_a] * len(known.a.sizes) + ids[0][links_a]) * width + ids[1][links_b]
    linked = np.bincount(doc[links_a], minlength=len(texts))
    del links_a, links_b
    pair, times = np.unique(pair, return_counts=True)
    held, pair = np.divmod(pair, len(known.a.sizes) * width)
    pair_limits = pa.array(np.searchsorted(held, np.arange(len(texts) + 1)), pa.int32())
    counts = [np.diff(limits[0]), np.diff(limits[1]), np.diff(np.searchsorted(cuts[0], limits[0])), linked]
    return dict(zip(("n_a", "n_b", "n_groups", "n_links"), map(pa.array, counts))) | {
        "groups": _group_texts(ids, cuts, limits, known.labels),
        "pairs": pa.ListArray.from_arrays(pair_limits, pa.array(pair // width << 32 | pair % width)),
        "times": pa.ListArray.from_arrays(pair_limits, pa.array(times.astype(np.int32))),
    }


_LOADED: dict[tuple[str, str], Vocabularies] = {}


def loaded(byte_level: str, pieces: str) -> Vocabularies:
    """The vocabularies of two files, kept for all batches and tasks of a Python worker.

    Tasks must get them through this function: a function nested in another is sent to each task with its own
    copy of the globals that it names.
    """
    key = (byte_level, pieces)
    if key not in _LOADED:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        _LOADED[key] = Vocabularies(*key)
    return _LOADED[key]


def align_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """The tokens of every text under two vocabularies, and how they overlap.

    Side A is the byte-level tokenizer file ``byte_level``, which gets the text with a space before it; side B the
    sentencepiece model ``pieces``, which adds that space itself. Columns: ``doc_id``; the numbers of tokens
    (``n_a``, ``n_b``), of groups between cuts and of links; ``groups``, the decimal ids as ``a1,a2|b1;a3|b2``;
    ``pairs``, the different linked ids as A's times 2^32 plus B's, with how often each is linked (``times``); and
    ``bundle``, which documents aligned together share.

    A null or empty text has no tokens, nor has one that the tokens of a side do not spell. Repeated rows stay
    repeated, other columns are left out, and an empty table gives an empty one.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = loaded(byte_level, pieces)
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            pa.default_memory_pool().release_unused()
            for start, stop in row_slices(batch.column(1), SLICE_BYTES):
                part = batch.slice(start, stop - start)
                bundle = np.full(len(part), number // BUNDLE_SLICES)
                columns = {"bundle": pa.array(bundle), "doc_id": part.column(0)}
                yield pa.RecordBatch.from_pydict(columns | align_slice(known, part.column(1)))
                number += 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(aligned, ALIGNED)


def with_corpus_counts(aligned: DataFrame) -> DataFrame:
    """Replace ``pairs`` and ``times`` by what the whole corpus says about a document's links.

    The count of a pair of ids is the number of documents that hold it linked. ``count_sum`` adds it up over the
    links of a document, and ``n_best`` is the number of links whose count no other partner of the same id of A
    exceeds. ``aligned`` is read several times; pass a stored table.
    """
    by_a = Window.partitionBy(F.shiftright("pair", 32))  # at most one row per id of B
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    counts = stored(counts.withColumn("best", F.col("n") == F.max("n").over(by_a)), "pair_counts")
    wanted = aligned.select(F.col("bundle").alias("asked_by"), F.explode("pairs").alias("pair")).distinct().join(counts, "pair")
    kept = [name for name in aligned.columns if name not in ("bundle", "pairs", "times")]

    def look_up(docs: pa.Table, found: pa.Table) -> pa.Table:
        found = found.sort_by("pair")
        pair, n, best = (found[c].to_numpy() for c in ("pair", "n", "best"))
        lists = docs["pairs"].combine_chunks()
        at = np.searchsorted(pair, lists.flatten().to_numpy())
        times = docs["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
        limits = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy()))
        sums = [np.append(0, np.cumsum(times * value[at]))[limits] for value in (best, n)]
        out = docs.select(kept)
        for name, total in zip(("n_best", "count_sum"), sums):
            out = out.append_column(name, pa.array(np.diff(total), pa.int64()))
        return out

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema if f.name in kept)
    bundles = aligned.groupBy("bundle").cogroup(wanted.groupBy("asked_by"))
    return bundles.applyInArrow(look_up, f"{kinds}, n_best long, count_sum long")


def corpus_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of every document of ``folder`` align, with the vocabularies in TOKENIZER_DIR."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = align_tokens(spark.read.parquet(f"{folder}/documents.parquet"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return with_corpus_counts(stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned"))
