"""Toxicity by a learnt lexicon, matched with misspellings and read in context.

The lexicon holds the words that set toxic documents apart in a bounded sample of
labelled rows. It is kept as a trie, and each word of a text is run through the
trie together with the automaton of all words within one edit of it, so misspelled
terms are caught. The words around a match tell a quoted or reported term from
abuse; a small logistic model weighs the four kinds of matches.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanmart.llm.text import materialise, sample_labels, utf8

SAMPLE_ROWS = 50_000  # labelled rows to learn from
# Evidence (log-likelihood ratio) from which a word counts as a term.
LEAST_EVIDENCE = 12.0
# Distinct neighbourhoods per toxic document with the word: copies of one text repeat theirs.
LEAST_VARIETY = 0.5
FUZZY_LETTERS = 5  # shorter terms have too many innocent neighbours
WINDOW = 4  # words looked at on either side of a match

QUOTES = "\"“”„«»‘"
REPORTING = frozenset("said says called wrote quote quoted quotes word term insult slur reported".split())
KINDS = ("abuse", "quoted", "misspelled", "misspelled_quoted")
# Where the labels say nothing about a kind of match, its weight stays at this.
PRIOR_BIAS, PRIOR_WEIGHTS, PRIOR_STRENGTH = -2.0, np.array([4.0, 1.0, 3.0, 0.5]), 0.1

_PARTS = re.compile(r"\w+")
_PIECES = re.compile(r"\W*\w+\W*|\W+")
# Runs without ASCII white space that are remembered: how many, and up to how many bytes.
REMEMBERED, REMEMBERED_BYTES = 100_000, 200


def spell(word: str, trie: dict) -> int:
    """1 if the trie holds the word, 2 if it holds one within an edit, else 0.

    States of the automaton are (letters read, edits used); each is followed only
    where the trie goes on. After the one edit the rest must match letter by letter.
    """

    def rest(node: dict, at: int) -> bool:
        for letter in word[at:]:
            node = node.get(letter)
            if node is None:
                return False
        return None in node and node[None] >= FUZZY_LETTERS

    node, near = trie, False
    for at in range(len(word) + 1):
        letter = word[at] if at < len(word) else None
        if not near:
            near = letter is not None and rest(node, at + 1)
            for branch in node:
                if near or branch is None:
                    continue
                near = rest(node[branch], at) or (letter is not None and branch != letter and rest(node[branch], at + 1))
        if letter is None:
            return 1 if None in node else 2 * near
        if letter not in node:
            return 2 * near
        node = node[letter]
    return 0


@dataclass
class ToxicityModel:
    """What was learnt: terms, innocent words that look like one, and the weights of matches."""

    terms: list[str]
    lookalikes: set[str] = field(default_factory=set)
    bias: float = PRIOR_BIAS
    weights: np.ndarray = field(default_factory=PRIOR_WEIGHTS.copy)

    def matcher(self) -> _Matcher:
        return _Matcher(self)


class _Matcher(dict):
    """Kind of match (0 none, 1 exact, 2 misspelled) of runs without white space, remembered; the clearest if there are several."""

    def __init__(self, model: ToxicityModel) -> None:
        super().__init__()
        self.trie, self.lookalikes = {}, model.lookalikes
        for term in model.terms:
            node = self.trie
            for letter in term:
                node = node.setdefault(letter, {})
            node[None] = len(term)
        # One edit leaves one half of a term as it is. By a word's length: the halves that
        # terms of about that length have, as (letters, beginnings) and (letters, endings).
        halves: dict[int, tuple[dict, dict]] = {}
        for term in model.terms:
            cut = len(term) // 2
            for length in range(len(term) - 1, len(term) + 2):
                heads, tails = halves.setdefault(length, ({}, {}))
                heads.setdefault(cut, set()).add(term[:cut])
                tails.setdefault(len(term) - cut, set()).add(term[cut:])
        self.halves = {n: (list(heads.items()), list(tails.items())) for n, (heads, tails) in halves.items()}

    def spelt(self, part: str) -> int:
        """As ``spell``, for the few words that share half of a term."""
        heads, tails = self.halves.get(len(part), ((), ()))
        for n, known in heads:
            if part[:n] in known:
                return spell(part, self.trie)
        for n, known in tails:
            if part[-n:] in known:
                return spell(part, self.trie)
        return 0

    def kind(self, word: bytes) -> int:
        kind = 0
        for part in _PARTS.findall(word.decode("utf-8", "replace").lower()):
            found = self.spelt(part)
            if found and part not in self.lookalikes:
                kind = min(kind or 3, found)
        return kind

    def __missing__(self, word: bytes) -> int:
        kind = self.kind(word)
        if len(word) <= REMEMBERED_BYTES:
            if len(self) > REMEMBERED:
                self.clear()
            self[word] = kind
        return kind

    def matches(self, text: bytes) -> list[int]:
        """How many matches of each of the KINDS a text has.

        Other spaces, punctuation and markup may join words to one run; each counts by itself.
        """
        words, found = text.split(), [0, 0, 0, 0]
        if not any(map(self.__getitem__, words)):
            return found
        words = [piece for word in words for piece in ((word,) if word.isalnum() else _pieces(word))]
        for at, kind in enumerate(map(self.__getitem__, words)):
            if kind:
                before = b" ".join(words[max(0, at - WINDOW) : at + 1]).decode("utf-8", "replace").lower()
                after = b" ".join(words[at : at + WINDOW + 1]).decode("utf-8", "replace").lower()
                marked = any(q in before for q in QUOTES) and any(q in after for q in QUOTES)
                quoted = marked or not REPORTING.isdisjoint(_PARTS.findall(f"{before} {after}"))
                found[2 * (kind - 1) + quoted] += 1
        return found


def _pieces(run: bytes) -> list[bytes]:
    """The words of a run, each with what follows it up to the next."""
    return [piece.encode() for piece in _PIECES.findall(run.decode("utf-8", "replace"))]


def _evidence(toxic: Column, clean: Column, n_toxic: int, n_clean: int) -> Column:
    """Log-likelihood ratio of a word's documents among toxic and clean ones; 0 if toxic ones have it less often."""
    both, n = toxic + clean, n_toxic + n_clean
    part = lambda k, expected: F.when(k > 0, k * F.log(k / expected)).otherwise(0.0)
    return F.when(
        toxic * n_clean > clean * n_toxic,
        2 * (part(toxic, both * (n_toxic / n)) + part(clean, both * (n_clean / n))),
    ).otherwise(0.0)


def _document_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents by word and label, summed within the task."""
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts[toxic].update(set(_PARTS.findall(text.decode("utf-8", "replace").lower())))
    words = list(counts[0].keys() | counts[1].keys())
    for at in range(0, len(words), 50_000):
        part = words[at : at + 50_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array([counts[1][w] for w in part]), pa.array([counts[0][w] for w in part])],
            names=["word", "toxic", "clean"],
        )


def _neighbourhoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word of a text with a hash of the words before and after it."""
    for batch in batches:
        for text in batch.column(0):
            words = _PARTS.findall(text.as_py().decode("utf-8", "replace").lower())
            around = [crc32(f"{a} {b}".encode()) for a, b in zip(["", *words], [*words[1:], ""])]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(around, pa.int64())], names=["word", "around"])


def _fit_weights(matches: np.ndarray, toxic: np.ndarray) -> tuple[float, np.ndarray]:
    """Logistic regression by Newton steps, drawn towards the prior weights."""
    x = np.column_stack([np.ones(len(matches)), np.log1p(matches)])
    prior = np.concatenate([[PRIOR_BIAS], PRIOR_WEIGHTS])
    beta = prior.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (toxic - p) - PRIOR_STRENGTH * (beta - prior)
        curve = (x * (p * (1 - p))[:, None]).T @ x + PRIOR_STRENGTH * np.eye(len(beta))
        step = np.linalg.solve(curve, slope)
        beta += step * min(1.0, 2.0 / max(1e-9, np.abs(step).max()))
    return float(beta[0]), beta[1:]


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn the lexicon and the weights from at most ``sample_rows`` labelled documents.

    ``labels`` has doc_id and toxic (0 or 1; rows with null are left out). The sample
    is the labels with the smallest hashes of doc_id, so it is the same on every run
    and small enough to send to every task. Without labels, the model has no terms.
    """
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sample = sample_labels(known, sample_rows)
    texts = materialise(docs.select("doc_id", utf8().alias("text")).join(F.broadcast(sample), "doc_id").select("text", "toxic"), "labelled-texts")
    n = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if not n.get(0) or not n.get(1):
        return ToxicityModel([])
    counted = texts.mapInArrow(_document_words, "word string, toxic long, clean long")
    words = materialise(counted.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "labelled-words")
    ranked = words.withColumn("evidence", _evidence(F.col("toxic"), F.col("clean"), n[1], n[0])).where(
        (F.col("evidence") >= LEAST_EVIDENCE)
        & (F.col("toxic") * n[0] > 10 * F.col("clean") * n[1])
        & (F.length("word") > 2)
    )
    # Words that come from copies of a few toxic texts keep the same neighbours; terms have many.
    places = texts.where("toxic = 1").mapInArrow(_neighbourhoods, "word string, around long")
    variety = places.groupBy("word").agg(F.count_distinct("around").alias("places"))
    terms = ranked.join(variety, "word").where(F.col("places") >= LEAST_VARIETY * F.col("toxic"))
    model = ToxicityModel([r["word"] for r in terms.orderBy("word").collect()])

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = model.matcher()
        for batch in batches:
            found = [w for w in batch.column(0).to_pylist() if matcher.spelt(w) == 2]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], names=["word"])

    innocent = words.where(F.col("clean") * n[1] >= F.col("toxic") * n[0]).select("word")
    model.lookalikes = {r["word"] for r in innocent.mapInArrow(near, "word string").collect()}
    rows = texts.mapInArrow(_matches(model), f"toxic int, {', '.join(f'{k} long' for k in KINDS)}").toPandas().to_numpy(float)
    model.bias, model.weights = _fit_weights(rows[:, 1:], rows[:, 0])
    return model


def _matches(model: ToxicityModel):
    """Matches of each kind in (text, other column) rows, after the other column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = model.matcher()
        for batch in batches:
            found = np.array([matcher.matches(text.as_py()) for text in batch.column(0)], np.int64).reshape(-1, len(KINDS))
            yield pa.RecordBatch.from_arrays([batch.column(1), *map(pa.array, found.T)], names=[batch.schema.names[1], *KINDS])

    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1), predicted (1 from 0.5 on) and the matches of each kind for every text.

    A null or empty text has no matches and gets the score of one. Repeated rows are
    scored one by one, an empty table gives an empty result, extra columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select(utf8().alias("text"), "doc_id").mapInArrow(
        _matches(model), f"doc_id {kind}, {', '.join(f'{k} long' for k in KINDS)}"
    )
    evidence = sum((F.lit(float(w)) * F.log1p(k) for w, k in zip(model.weights, KINDS)), F.lit(model.bias))
    score = 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), evidence))))
    return found.select("doc_id", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"), *KINDS)
