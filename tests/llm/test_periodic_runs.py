"""Periodic runs against a search through every period."""

import random

import numpy as np

from loanmart.llm.periodic_runs import find_runs, runs


def _expected(words, least_words=6, least_periods=4):
    """Stretches that keep a period, unless a smaller one covers them."""
    found = []
    for period in range(1, len(words) // least_periods + 1):
        at = 0
        while at < len(words) - period:
            start = at
            while at < len(words) - period and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            covered = any(s <= start and start + length <= s + n for s, n, _ in found)
            if length >= max(least_words, least_periods * period) and not covered:
                found.append((start, length, period))
            at += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_those_of_every_period():
    pick = random.Random(1)
    texts = [[pick.randrange(letters) for _ in range(pick.randrange(60))] for letters in (1, 2, 3) for _ in range(150)]
    for _ in range(200):  # a period with a few changes and something around it
        period = [pick.randrange(4) for _ in range(pick.randrange(1, 12))] * pick.randrange(3, 9)
        for _ in range(pick.randrange(3)):
            period[pick.randrange(len(period))] = pick.randrange(4)
        texts.append([pick.randrange(4) for _ in range(pick.randrange(6))] + period + [9])
    sizes = np.array([len(t) for t in texts])
    firsts, owners = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(texts)), sizes)
    numbers = np.concatenate([np.array(t, int) + 10 * i for i, t in enumerate(texts)])
    for rule in ((6, 4), (6, 3), (1, 5)):
        expected = [(int(first) + s, n, p) for first, t in zip(firsts, texts) for s, n, p in _expected(t, *rule)]
        assert list(map(tuple, runs(numbers, owners, *rule).tolist())) == expected


def test_collapsed_texts(spark):
    texts = ["a b a b a b a b a  end", "x\n" * 7, "no run here", "", None, " \t", "h h h h h"]
    docs = spark.createDataFrame([(i, t, "r") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = {r.doc_id: ([tuple(run) for run in r.runs], r.text) for r in find_runs(docs).collect()}
    assert found == {
        0: ([(0, 9, 2)], "a b end"), 1: ([(0, 7, 1)], "x"), 2: ([], "no run here"),
        3: ([], ""), 4: ([], ""), 5: ([], ""), 6: ([], "h h h h h"),
    }


def test_runs_of_odd_and_empty_tables(odd_docs, no_docs):
    found = find_runs(odd_docs).collect()
    # Two long texts go round the same 1,009 words.
    assert sorted((r.doc_id, tuple(r.runs[0])) for r in found if r.runs) == [(6, (0, 30_000, 1009)), (7, (0, 29_997, 1009))]
    texts = [r.text for r in odd_docs.collect() if r.doc_id not in (6, 7)]
    assert sorted(r.text for r in found if not r.runs) == sorted(" ".join((t or "").split()) for t in texts)
    assert find_runs(no_docs).count() == 0
