"""Periodic runs against a plain search over every period; all texts are made up here."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from geocorpus.llm.queries import repeated_stretches
from geocorpus.llm.repeats import find_repeats, octaves, z_function


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by comparing all words at every distance."""
    runs = []
    for period in range(1, len(words) // 4 + 1):
        same = "".join("x" if a == b else "." for a, b in zip(words, words[period:], strict=False))
        for found in re.finditer("x+", same):
            start, length = found.start(), found.end() - found.start() + period
            unit = words[start:start + period]
            shorter = any(period % d == 0 and unit == unit[:d] * (period // d) for d in range(1, period))
            if length >= max(6, 4 * period) and not shorter:
                runs.append((start, length, period))
    return sorted(runs)


def made_up_texts() -> list[str | None]:
    random = np.random.default_rng(7)
    texts = [None, "", " \n", "a", "a " * 5, "a " * 6, "a\tb\n" * 3, "a b " * 4 + "a", "a b c " * 4, "é é é é é é", "x" * 50_000, "same " * 3000, "a b a b a b a b c " * 9]
    for _ in range(150):
        texts.append(" ".join(random.choice(["a", "b"], random.integers(1, 120))))
        unit = list(random.choice(["a", "b", "c", "d"], random.integers(1, 70)))
        around = [list(random.choice(["a", "b", "c", "x"], random.integers(0, 40))) for _ in range(2)]
        texts.append(" ".join(around[0] + (unit * 9)[:random.integers(1, 9 * len(unit) + 1)] + around[1]))
    return texts + texts[20:40]


def test_runs_match_a_search_over_all_periods(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").selectExpr("*", "1 runs", "2 Key").repartition(5)
    rows = {r.doc_id: r for r in find_repeats(docs).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        words = (text or "").split()
        wanted = plain_runs(words)
        repeated = {at for start, length, period in wanted for at in range(start + period, start + length)}
        assert [tuple(run) for run in rows[k].runs] == wanted, text
        assert rows[k].collapsed == " ".join(w for at, w in enumerate(words) if at not in repeated)


def test_repeated_and_null_ids_keep_their_own_runs(spark):
    docs = spark.createDataFrame([(1, "a " * 8), (1, "a " * 8), (1, "b c " * 5), (None, "a " * 7), (None, "x")], "doc_id int, text string")
    found = Counter((r.doc_id, tuple(r.runs[0]) if r.runs else None) for r in find_repeats(docs).collect())
    assert found == {(1, (0, 8, 1)): 2, (1, (0, 10, 2)): 1, (None, (0, 7, 1)): 1, (None, None): 1}


def test_the_run_with_most_periods_is_reported(spark):
    docs = spark.createDataFrame([(1, "a " * 6 + "x " + "b c " * 6 + "y " + "b " * 6), (2, "no run")], "doc_id bigint, text string")
    first, second = sorted(repeated_stretches(docs).collect())
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (3, 0, 6, 1, 6000)
    assert tuple(second)[:6] == (2, 0, None, None, None, None)


@pytest.mark.parametrize("words", [0, 5, 6, 15, 16, 1000])
def test_octaves_cover_every_period_once(words):
    periods = [period for octave in octaves(words) for period in range(octave.low, octave.high)]
    assert len(set(periods)) == len(periods) and set(periods) >= set(range(1, words // 4 + 1 if words >= 6 else 1))


def test_z_function():
    assert z_function(list("aabaabx")) == [7, 1, 0, 3, 1, 0, 0]
