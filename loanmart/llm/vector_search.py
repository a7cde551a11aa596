"""The best matches of many vectors among all others, by exact inner product.

Vectors are read as sparse rows of whole numbers. Candidates and queries are dealt over
a grid; a task gets one block of each. It turns the candidates into postings, a list for
every component, and adds up scores component by component: each query's weight times the
postings, onto an array with a place for every candidate. What a block's selection
leaves of each query is merged over the blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
# Components in a block of candidates or queries, and how many blocks share the candidates at least.
BLOCK_COMPONENTS = 8_000_000
LEAST_BLOCKS = 32
SCORES_AT_ONCE = 1 << 18


def _sparse_rows(vectors: pa.ChunkedArray, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, component number and weight of all components that aren't 0 once scaled and rounded down."""
    sizes = vectors.combine_chunks().value_lengths().to_numpy()
    values = np.floor(scale * vectors.combine_chunks().flatten().to_numpy().astype(float)).astype(np.int64)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    terms = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    held = values != 0
    return rows[held], terms[held], values[held]


def _postings(rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, n: int, kind: type) -> dict[int, tuple]:
    """For each component the candidates that hold it and their weights; one value for each candidate if most do."""
    order = np.argsort(terms, kind="stable")
    numbers, starts = np.unique(terms[order], return_index=True)
    postings = {}
    for term, part in zip(numbers.tolist(), np.split(order, starts[1:])):
        places, values = rows[part], weights[part].astype(kind)
        if 2 * len(places) > n:
            whole = np.zeros(n, kind)
            whole[places] = values
            places, values = slice(None), whole
        postings[term] = places, values
    return postings


def best_places(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, place) of every row's k highest scores; of equal ones, the first places."""
    n = scores.shape[1]
    if n <= k:
        return np.nonzero(np.ones(scores.shape, bool))
    least = np.partition(scores, n - k, axis=1)[:, n - k, None]
    above, level = scores > least, scores == least
    return np.nonzero(above | (level & (np.cumsum(level, axis=1) <= k - above.sum(axis=1, keepdims=True))))


def _search(k: int, scale: int):
    """Each query's k best candidates in one cell of the grid."""

    def run(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        n, names = len(candidates), ["query", "query_id", "own", "vec_id", "score"]
        if not n or not len(queries):
            return pa.table({name: pa.array([], pa.int64()) for name in names})
        candidates = candidates.sort_by("vec_id")
        rows, terms, weights = _sparse_rows(candidates["vector"], scale)
        asked, asked_terms, asked_weights = _sparse_rows(queries["vector"], scale)
        # 32 bits hold the scores of ordinary vectors and are added up twice as fast.
        most = float(np.abs(weights).max(initial=0)) * float(np.abs(asked_weights).max(initial=0)) * (int(terms.max(initial=0)) + 1)
        kind = np.int32 if most < 2**31 else np.int64
        postings = _postings(rows, terms, weights, n, kind)
        own = np.bincount(asked, minlength=len(queries)).astype(np.int64) * 0
        np.add.at(own, asked, asked_weights**2)
        vec_ids, query, query_ids = (t.to_numpy() for t in (candidates["vec_id"], queries["query"], queries["vec_id"]))
        parts, at_once = [], max(1, SCORES_AT_ONCE // n)
        for first in range(0, len(queries), at_once):
            end = min(first + at_once, len(queries))
            scores = np.zeros((end - first, n), kind)
            a, b = np.searchsorted(asked, [first, end])
            for term in np.unique(asked_terms[a:b]).tolist():
                if term not in postings:
                    continue
                places, values = postings[term]
                having = a + np.flatnonzero(asked_terms[a:b] == term)
                if isinstance(places, slice) and 2 * len(having) > end - first:
                    weight = np.zeros(end - first, kind)
                    weight[asked[having] - first] = asked_weights[having]
                    scores += np.multiply.outer(weight, values)
                else:
                    for row, weight in zip((asked[having] - first).tolist(), asked_weights[having].astype(kind)):
                        scores[row, places] += weight * values
            row, place = best_places(scores, k)
            parts.append([query[first + row], query_ids[first + row], own[first + row], vec_ids[place], scores[row, place].astype(np.int64)])
        return pa.table({name: np.concatenate(columns) for name, columns in zip(names, zip(*parts))})

    return run


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int, vector: str = "embedding", scale: int = SCALE,
    block_components: int = BLOCK_COMPONENTS, least_blocks: int = LEAST_BLOCKS,
) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k best matches of every row where ``is_query`` holds.

    A component x counts as floor(scale * x); the score is the inner product of two rows'
    components, those beyond the shorter row's end counting as 0. Of equal scores, the smaller
    vec_id comes first. A query is never its own match, but a repeated row is one for its copy.
    Rows without vec_id or vector, or with a null or non-finite component, take no part. Scores
    must fit into 64 bits. An empty table gives an empty result; extra columns are ignored.
    """
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(
        "vec_id", F.col(vector).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asked"), F.monotonically_increasing_id().alias("query")
    ).where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))
    size = F.size("vector").cast("long")
    total, of_queries = rows.agg(F.sum(size), F.sum(F.when(F.col("asked"), size))).first()
    n_blocks = max(least_blocks, -(-(total or 0) // block_components))
    n_groups = max(1, -(-(of_queries or 0) // block_components))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = rows.select("vec_id", "vector", (F.col("query") % n_blocks).cast("int").alias("block"), every(n_groups).alias("group"))
    queries = rows.where("asked").select("query", "vec_id", "vector", every(n_blocks).alias("block"), (F.col("query") % n_groups).cast("int").alias("group"))
    cells = candidates.groupBy("block", "group").cogroup(queries.groupBy("block", "group"))
    # One more than asked for, since the query itself may be among them.
    found = cells.applyInArrow(_search(k + 1, scale), "query long, query_id long, own long, vec_id long, score long")
    place = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    best = found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k + 1)
    itself = F.min(F.when((F.col("vec_id") == F.col("query_id")) & (F.col("score") == F.col("own")), F.col("rank")))
    best = best.withColumn("itself", F.coalesce(itself.over(Window.partitionBy("query")), F.lit(k + 1))).where("rank != itself")
    return best.select("query_id", (F.col("rank") - (F.col("rank") > F.col("itself")).cast("int")).alias("rank"), "vec_id", "score")
