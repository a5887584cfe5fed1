"""Periodic runs of words against a search over every period and place."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from adresko.llm.periodic_runs import find_runs, run_summary, scan_lags, surviving_segments


def every_run(words):
    """(start, length, period) of all runs, from the definition."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j > i and j + period - i >= max(6, 4 * period):
                found.setdefault((i, j + period - i), period)
            i = j + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def by_segments(words):
    words = np.array(words, np.int64)
    segments = surviving_segments(words, np.zeros(len(words), np.int64))
    return [(a + start, length, period) for a, b in segments for start, length, period in scan_lags(words[a:b])]


pieces = st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=7), st.integers(1, 9))


@settings(max_examples=500, deadline=None)
@given(st.lists(pieces, max_size=7))
def test_runs_match_every_period_and_place(parts):
    words = [w for words, times in parts for w in words * times]
    assert by_segments(words) == every_run(words)


def test_one_word_said_very_often_takes_few_steps():
    assert by_segments([0] * 300_000 + [1, 2] * 100_000) == [(0, 300_000, 1), (300_000, 200_000, 2)]


def test_documents_lose_their_repeated_rounds(spark, made_up_docs, no_docs):
    extra = [(900, "a b c " * 5 + "end\n\tof it", "", "", "", ""), (None, " go go go go go go", "", "", "", ""), (None, " go go go go go go", "", "", "", "")]
    docs = made_up_docs.unionByName(spark.createDataFrame(extra, made_up_docs.schema))
    texts = sorted((r.doc_id or -1, r.text or "") for r in docs.collect())
    got = sorted(((r.doc_id or -1, [tuple(x) for x in r.runs], r.collapsed) for r in find_runs(docs).collect()), key=lambda r: (r[0], r[2]))
    for (doc_id, text), found in zip(texts, got, strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = every_run(words) if len(words) < 2000 else [(0, len(words), 2)]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert found == (doc_id, runs, " ".join(w for i, w in enumerate(words) if i not in gone))
    assert find_runs(no_docs).count() == 0


def test_summary_names_the_longest_run(spark):
    rows = spark.createDataFrame([(1, "a b " * 4 + "x y z " + "c " * 8), (2, "no loop")], "doc_id long, text string")
    found = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in run_summary(find_runs(rows)).collect()}
    assert found == {1: (2, 0, 8, 2, 4000), 2: (0, None, None, None, None)}
