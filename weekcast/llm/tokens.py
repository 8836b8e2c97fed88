"""Token counts and token ids of whole texts, by batch encoding inside Arrow functions.

Texts are cut at single spaces and line breaks that stand between two visible characters, and
before a full stop or comma that ends a word. No token of the supported vocabularies (byte-level
and word-end byte-pair encodings) crosses such a place, so the tokens of a text are those of its
units in order, and a unit seen before need not be encoded again. Other white space stays inside a
unit. Batches are worked off in slices of about
equal bytes, and a text longer than a slice is cut between units, so memory is bounded by the
slice and by the number of remembered units.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.text import row_slices

SLICE_BYTES = 6 << 20
MOST_UNITS = 1_000_000
ENCODED_AT_ONCE = 10_000  # the library's results are far larger than the ids in them

_WHITE = r"\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200b}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}"
#: Two white-space characters in a row, one that is neither space nor line break, or a full stop or
#: comma that ends a run of punctuation: such texts are cut at plain places only. U+0130 counts as
#: punctuation, because its lower case ends in a combining dot.
_UNUSUAL = (
    rf"[{_WHITE}][{_WHITE}]|[^\PZ ]|[\x00\t\v\f\r\x1c-\x1f\x{{85}}\x{{200b}}\x{{feff}}]"
    r"|(?:^|[^\pL\pN]|\x{130})[.,](?:[ \n]|$)"
)
_SAFE_CUT = re.compile(r"(?<=[!-~])(?= [!-~])")


class UnitTokenizer:
    """A tokenizer file of the tokenizers library that remembers the ids of units.

    Special strings inside a text count as the library treats them by default. When more than
    ``most_units`` units are held, all are forgotten and the memory starts anew.
    """

    def __init__(self, path: str, most_units: int = MOST_UNITS):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.most_units = most_units
        normal = self.tokenizer.normalizer
        self.folds = normal is not None and normal.normalize_str("AZ") == "az"
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.starts = np.zeros(1 << 12, np.int64)
        self.counts = np.zeros(1 << 12, np.int64)
        self.flat = np.zeros(1 << 14, np.uint32)
        self.used = 0

    def _learn(self, units: list[str]) -> None:
        encoded = self.tokenizer.encode_batch_fast(units, add_special_tokens=False)
        ids = [e.ids for e in encoded]
        first, lengths = len(self.known), np.fromiter(map(len, ids), np.int64, len(ids))
        total = int(lengths.sum())
        self.known.update(zip(units, range(first, first + len(units))))
        self.starts = _room(self.starts, first + len(units))
        self.counts = _room(self.counts, first + len(units))
        self.flat = _room(self.flat, self.used + total)
        self.counts[first : first + len(units)] = lengths
        self.starts[first : first + len(units)] = self.used + np.cumsum(lengths) - lengths
        self.flat[self.used : self.used + total] = np.fromiter(chain.from_iterable(ids), np.uint32, total)
        self.used += total

    def _places(self, units: pa.Array) -> np.ndarray:
        """Where each unit is remembered; unknown ones are encoded in one batch."""
        coded = units.dictionary_encode()
        strings = coded.dictionary.to_numpy(False).tolist()
        if len(self.known) + len(strings) > self.most_units:
            self.forget()
        new = [u for u in strings if u not in self.known]
        for start in range(0, len(new), ENCODED_AT_ONCE):
            self._learn(new[start : start + ENCODED_AT_ONCE])
        at = np.fromiter(map(self.known.__getitem__, strings), np.int64, len(strings))
        return at[coded.indices.to_numpy()] if len(strings) else np.zeros(0, np.int64)

    def _units(self, texts: pa.Array) -> pa.Array:
        """The units of each text, in order; together they are the text."""
        unusual = pc.match_substring_regex(texts, _UNUSUAL)
        marked = texts.filter(pc.invert(unusual))
        if self.folds and not pc.any(pc.match_substring(marked, "<|")).as_py():
            marked = pc.ascii_lower(marked)
        for mark, cut in ((" ", "\0 "), ("\n", "\0\n\0"), (".\0", "\0.\0"), (",\0", "\0,\0")):
            marked = pc.replace_substring(marked, mark, cut)
        lists = pc.split_pattern(marked, "\0").cast(pa.large_list(pa.large_string()))
        plain = [_SAFE_CUT.split(t) for t in texts.filter(unusual).to_pylist()]
        if not plain:
            return lists
        both = pa.concat_arrays([lists, pa.array(plain, lists.type)])
        return both.take(pa.array(np.argsort(np.argsort(unusual.to_numpy(False), kind="stable"))))

    def slices(self, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Row range, remembered places of its units, and the limits of each row in them.

        A text longer than a slice comes as several ranges of the same row.
        """
        texts = texts.cast(pa.large_string()).fill_null("")
        for start, stop in row_slices(texts, SLICE_BYTES):
            part = texts.slice(start, stop - start)
            lists = self._units(part)
            units, limits = lists.flatten(), np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy()))
            if stop - start == 1 and len(units) > 1 << 20:
                for a in range(0, len(units), 1 << 20):
                    some = self._places(units.slice(a, 1 << 20))
                    yield start, stop, some, np.array([0, len(some)])
            else:
                yield start, stop, self._places(units), limits

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text; null counts as empty."""
        out = np.zeros(len(texts), np.int64)
        for start, stop, places, limits in self.slices(texts):
            total = np.append(0, np.cumsum(self.counts[places]))
            out[start:stop] += np.diff(total[limits])
        return out

    def ids(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        """Row and token ids, in order; the ids of a very long text come in several parts."""
        for start, stop, places, limits in self.slices(texts):
            counts = self.counts[places]
            total = np.append(0, np.cumsum(counts))
            order = np.repeat((self.starts[places] - total[:-1]).astype(np.int32), counts)
            order += np.arange(len(order), dtype=np.int32)
            flat, cuts = self.flat[order], total[limits]
            for row in range(start, stop):
                yield row, flat[cuts[row - start] : cuts[row - start + 1]]


def _room(array: np.ndarray, size: int) -> np.ndarray:
    if size <= len(array):
        return array
    grown = np.zeros(max(size, 2 * len(array)), array.dtype)
    grown[: len(array)] = array
    return grown


_LOADED: dict[str, UnitTokenizer] = {}


def loaded(path: str) -> UnitTokenizer:
    """The tokenizer of a file, kept for all batches and tasks of a Python worker."""
    if path not in _LOADED:
        _LOADED[path] = UnitTokenizer(path)
    return _LOADED[path]


def token_count(text: Column | str, path: str) -> Column:
    """Number of tokens of a text column under the tokenizer file ``path``.

    Null and empty texts have 0 tokens. Only the lengths leave the Python worker. The file must
    be readable under the same path on every machine.
    """

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(loaded(path).lengths(texts))

    return count(text)


def count_tokens(docs: DataFrame, path: str, limit: int = 512, text: str = "text") -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to every row.

    Null texts count as empty. Columns of these names that the table already has are replaced.
    """
    return docs.withColumns(
        {
            "n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"),
            "n_tokens": token_count(text, path),
        }
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document of ``folder``, with the byte-level vocabulary in TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).drop("text")
