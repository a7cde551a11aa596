"""Connected components, within bounded groups in a task and over all links in Spark."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart.llm.text import materialise

LINK_SCHEMA = "a long, b long"


def star_links(ids: np.ndarray, compare: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect exactly what the pairs accepted by ``compare`` connect.

    ``compare(i, rest)`` tells which members of ``rest`` are linked to member i.
    A member that is reached leaves ``rest``, so a dense group takes few comparisons
    and no pair inside an already connected part is looked at again.
    """
    rest, links = np.arange(len(ids)), []
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        queue = [root]
        while queue and len(rest):
            hit = compare(queue.pop(), rest)
            reached = rest[hit]
            links.extend((int(ids[x]), int(ids[root])) for x in reached if ids[x] != ids[root])
            queue.extend(reached)
            rest = rest[~hit]
    return links


def link_groups(
    rows: DataFrame,
    weight_limit: int,
    link: Callable[[np.ndarray, list[bytes]], list[tuple[int, int]]],
) -> DataFrame:
    """Links (a, b) that ``link`` finds within each group of (group, id, data, weight) rows.

    ``weight`` is the group's total. A group above ``weight_limit`` is dealt into
    blocks, and every pair of blocks is one unit of work: each pair of rows meets in
    some unit, no unit outgrows a task, and each returns at most one link per row.
    """
    blocks = F.greatest(F.lit(1), F.ceil(F.col("weight") / F.lit(weight_limit)))
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    units = (
        rows.withColumn("blocks", blocks).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("group", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "id", "data")
    )
    dealt = units.repartition("group", "low", "high").sortWithinPartitions("group", "low", "high", "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, data = None, [], []

        def close() -> list[tuple[int, int]]:
            return link(np.array(ids, np.int64), data) if len(ids) > 1 else []

        for batch in batches:
            links = []
            columns = [batch.column(i).to_pylist() for i in range(5)]
            for group, low, high, id_, value in zip(*columns):
                if (group, low, high) != key:
                    links += close()
                    key, ids, data = (group, low, high), [], []
                ids.append(id_)
                data.append(value)
            yield _batch(links)
        yield _batch(close())

    return dealt.mapInArrow(run, LINK_SCHEMA)


def _batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links``; a component is named by its smallest id.

    Alternates two steps until nothing changes: every id hands the smallest id it
    knows to its larger neighbours, then to its smaller ones. Each round is a few
    shuffles of at most one row per link, and the number of rounds grows with the
    logarithm of the longest chain. Every round is written out.
    """
    edges = materialise(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        wide = both.where("b > a").join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = wide.groupBy("a").agg(F.min("b").alias("m"))
        near = wide.join(low, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = materialise(near.union(low).distinct(), "links")
        now = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        state = now
