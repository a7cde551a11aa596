"""Vector search against all inner products, written out."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanmart.llm.vector_search import best_places, nearest_vectors

SCHEMA = "vec_id long, embedding array<double>, block int, own string"


def _expected(rows, every, k):
    fit = [(i, [math.floor(256 * x) for x in v]) for i, v, *_ in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for at, (query, vector) in enumerate(fit):
        if query % every == 0:
            scores = [(-sum(a * b for a, b in zip(vector, other)), i) for j, (i, other) in enumerate(fit) if j != at]
            found += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("scale, zeros", [(1.0, 0.0), (1.0, 0.9), (1e6, 0.3)])
def test_matches_equal_all_inner_products(spark, scale, zeros):
    pick = random.Random(scale)
    vector = lambda: [0.0 if pick.random() < zeros else pick.uniform(-scale, scale) for _ in range(pick.randrange(6, 9))]
    rows = [(i, vector()) for i in range(120)]
    rows += [(200 + i, rows[20][1]) for i in range(30)]  # ties
    rows += [rows[10], rows[20], (10, vector())]  # a repeated row, and an id with two vectors
    rows += [(300, None), (310, [1.0, None]), (320, [math.nan]), (330, [math.inf, 1.0]), (None, [1.0] * 6), (340, [])]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(4)
    for limits in ({}, {"block_components": 100, "least_blocks": 2}):
        found = nearest_vectors(table, F.col("vec_id") % 10 == 0, k=5, **limits)
        assert sorted(map(tuple, found.collect())) == _expected(rows, 10, 5)


def test_few_or_no_candidates(spark):
    search = lambda rows: nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, k=5)
    assert search([]).count() == 0
    assert search([(0, [1.0], 0, "")]).count() == 0
    assert list(map(tuple, search([(0, [1.0], 0, ""), (1, [0.5], 0, "")]).collect())) == [(0, 1, 1, 256 * 128)]


def test_the_first_of_equal_scores_are_kept():
    scores = np.random.default_rng(4).integers(0, 4, (50, 30))
    row, place = best_places(scores, 6)
    for i, line in enumerate(scores):
        assert sorted(place[row == i]) == sorted(np.lexsort((np.arange(30), -line))[:6])
