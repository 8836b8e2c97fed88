"""Periodic runs against a comparison of every word with every later one."""

import hashlib
import random

import numpy as np
import pytest

from weekcast.llm import periodic_runs
from weekcast.llm.text import Words


def plain_runs(words):
    """Every run of a text, period by period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            if not same and start is not None:
                length = i + period - start
                if length >= max(24, 3 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def texts(seed):
    draw = random.Random(seed)
    out = [None, "", " ", "a " * 23, "a " * 24, "a b " * 12, "x " + "a " * 500 + "b " + "a " * 500]
    for _ in range(60):
        words = []
        for _ in range(draw.randint(1, 6)):
            unit = [draw.choice("abcd") + draw.choice(["", "1"]) for _ in range(draw.choice([1, 2, 3, 5, 7, 8, 9, 15, 16, 17, 40, 70]))]
            words += (unit * draw.randint(1, 7))[: draw.randint(5, 400)]
        out.append("  ".join(words))
    return out


@pytest.mark.parametrize("largest", [1 << 15, 16])
@pytest.mark.parametrize("seed", range(4))
def test_runs_equal_a_comparison_of_all_words(monkeypatch, seed, largest):
    import pyarrow as pa

    monkeypatch.setattr(periodic_runs, "LARGEST_BLOCK", largest)
    made = texts(seed)
    words = Words(pa.array(made))
    found = periodic_runs.find_runs(words.hashes, words.limits)
    for i, text in enumerate(made):
        assert [tuple(r[1:]) for r in found.tolist() if r[0] == i] == plain_runs((text or "").split()), text


@pytest.mark.parametrize("size", [32, 256, 512, 4096, 65536])
def test_transform_multiplies_polynomials_exactly(size):
    draw = np.random.default_rng(size)
    a, b = draw.integers(-30000, 30000, (2, 2, size)).astype(float)
    product = periodic_runs._reduced(periodic_runs.transform(a, back=True) * periodic_runs.transform(b))
    found = periodic_runs.untransform(product) * pow(size, -1, periodic_runs.PRIME) % periodic_runs.PRIME
    for distance in (0, 1, size // 3):
        expected = (a * np.roll(b, -distance, axis=1)).sum(axis=1) % periodic_runs.PRIME
        assert found[:, distance].tolist() == expected.tolist()


def test_report_of_whole_documents(spark):
    made = texts(9) + ["a b c " * 9 + "end " + "d e " * 13]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(made)], "doc_id long, text string, runs string")
    rows = periodic_runs.run_report(docs).orderBy("doc_id").collect()
    assert len(rows) == len(made)
    for row, text in zip(rows, made):
        words = (text or "").split()
        runs = plain_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None, None, None))
        assert (row["n_runs"], row["start"], row["length"], row["period"]) == (len(runs), *best)
        assert row["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
        lines = "".join("%d,%d,%d\n" % run for run in runs)
        assert row["runs_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        assert row["collapsed_sha256"] == hashlib.sha256(kept.encode()).hexdigest()
    assert periodic_runs.run_report(docs.limit(0)).count() == 0
