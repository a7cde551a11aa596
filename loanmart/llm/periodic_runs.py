"""Stretches of a text that repeat the same few words over and over.

A run is a longest stretch in which words a period apart are equal. The factors of a
text, its stretches of 1, 2, 4, 8 ... words, are numbered so that equal ones share a
number; a factor's number comes from those of its halves. A factor that occurs again
within its own length proposes that distance as a period, and factors that follow
each other with the same distance belong to the same run. Factors that occur only once are
in no run and leave the search, so that later lengths look at little of an ordinary text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanmart.llm.text import utf8

LEAST_WORDS, LEAST_PERIODS = 6, 4
WORDS_AT_ONCE = 200_000
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def runs(words: np.ndarray, owners: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> np.ndarray:
    """(start, length, period) of every run, by start, then period.

    ``words`` holds numbers of equal words, in the order of the texts, and ``owners`` the text of
    each; equal words of different texts have different numbers. A run has at least
    ``least_words`` words and ``least_periods`` periods, of which there must be three or more.
    """
    found = [np.zeros((0, 3), np.int64)]
    names, places, size = words.astype(np.int64), np.arange(len(words)), 1
    longest = int(np.bincount(owners).max(initial=0))
    while len(places):
        order = places[np.argsort(names[places], kind="stable")]
        again, apart = names[order[1:]] == names[order[:-1]], np.diff(order)
        # A longer distance is proposed by the next length, a shorter one was by the last.
        near = again & (apart <= size) & (2 * apart > size)
        starts, periods = order[:-1][near], apart[near]
        by_period = np.lexsort((starts, periods))
        starts, periods = starts[by_period], periods[by_period]
        new = np.flatnonzero(np.append(True, (np.diff(starts) != 1) | (np.diff(periods) != 0))[: len(starts)])
        last = np.append(new[1:], len(starts)) - 1
        lengths = starts[last] - starts[new] + size + periods[new] if len(new) else new
        enough = lengths >= np.maximum(least_words, least_periods * periods[new])
        found.append(np.column_stack([starts[new], lengths, periods[new]])[enough])
        if least_periods * size >= longest:
            break
        repeated = np.zeros(len(words) + size, bool)
        repeated[order[1:][again]] = repeated[order[:-1][again]] = True
        places = np.flatnonzero(repeated[:-size] & repeated[size:])
        places = places[owners[places] == owners[places + size]]
        names[places] = np.unique(names[places] * len(words) + names[places + size], return_inverse=True)[1]
        size *= 2
    all_found = np.concatenate(found)
    return all_found[np.lexsort((all_found[:, 2], all_found[:, 0]))]


def _in_texts(texts: list[list[bytes]], least_words: int, least_periods: int) -> tuple[pa.Array, pa.Array]:
    """The runs of each text and what is left of it with every run cut down to its first period."""
    numbers, offset = [], 0
    for words in texts:
        own: dict[bytes, int] = {}
        numbers.append(np.fromiter((own.setdefault(w, len(own)) for w in words), np.int64, len(words)) + offset)
        offset += len(own)
    sizes = np.array([len(words) for words in texts], np.int64)
    firsts, owners = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(texts)), sizes)
    found = runs(np.concatenate([np.zeros(0, np.int64), *numbers]), owners, least_words, least_periods)
    owner = owners[found[:, 0]]
    ends = np.searchsorted(owner, np.arange(len(texts) + 1))
    depth = np.zeros(len(owners) + 1, np.int64)
    np.add.at(depth, found[:, 0] + found[:, 2], 1)
    np.add.at(depth, found[:, 0] + found[:, 1], -1)
    dropped = np.cumsum(depth) > 0
    texts = [
        b" ".join(words if a == b else [w for w, out in zip(words, dropped[first : first + len(words)].tolist()) if not out])
        for words, first, a, b in zip(texts, firsts.tolist(), ends.tolist(), ends[1:].tolist())
    ]
    parts = [pa.array(column) for column in (found[:, 0] - firsts[owner], found[:, 1], found[:, 2])]
    listed = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.StructArray.from_arrays(parts, fields=list(_RUN)))
    return listed, pa.array(texts, pa.binary()).cast(pa.string())


def find_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """doc_id, runs (start, length, period in words) and the collapsed text of every document.

    Words are runs of characters other than ASCII white space, numbered from 0. The
    collapsed text keeps the first period of every run and all words outside runs,
    joined by one space. A null or empty text has no runs and collapses to an empty
    one. Repeated rows are searched one by one, an empty table gives an empty
    result and extra columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, texts, n = 0, [], 0
            for at, text in enumerate(batch.column(1), 1):
                texts.append(text.as_py().split())
                n += len(texts[-1])
                if n >= WORDS_AT_ONCE or at == len(batch):
                    columns = [batch.column(0).slice(first, len(texts)), *_in_texts(texts, least_words, least_periods)]
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "runs", "text"])
                    first, texts, n = at, [], 0

    return docs.select("doc_id", utf8().alias("text")).mapInArrow(
        run, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, text string"
    )
