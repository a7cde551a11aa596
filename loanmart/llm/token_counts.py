"""Token counts by a tokenizer compiled into a finite-state transducer.

Byte-pair encoding of a word can be followed symbol by symbol: the last token of a
prefix is the only one that fits the encoding before it. What matters for the next
symbols is finite: which token ended where, for those ends from which a longer token
may still grow. That makes the states of a deterministic transducer, whose
transitions carry the number of tokens that each symbol adds or, when tokens merge,
takes away. States are built when a text first reaches them.

Long texts are counted in chunks by several tasks. A chunk is a map from the state
before it to the state after it: white space always leads back to the start, so the
map is the open piece before the first white space, the count of what is closed, and
the open piece after the last one. Such maps compose associatively, so they are
combined in pairs, as in a parallel prefix scan.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanmart.llm.text import CHUNK_CHARS, deal_chunks, split_long_texts

# Words and states that a worker remembers before it starts afresh.
REMEMBERED = 1_000_000
REMEMBERED_WORD_BYTES = 64


class WordTransducer:
    """Counts the tokens of one pre-tokenised word, given in the vocabulary's characters."""

    def __init__(self, vocabulary: list[str], merges: list[tuple[str, str]], word_end: str) -> None:
        self.word_end = word_end
        self.ranks = {tuple(pair): i for i, pair in enumerate(merges)}
        self.fits: dict[tuple[str | None, str], bool] = {}
        self.trie: dict = {}
        for token in vocabulary:
            node = self.trie
            for symbol in self.symbols(token):
                node = node.setdefault(symbol, {})
            node[None] = token
        self._reset()

    def _reset(self) -> None:
        self.transitions: list[dict[str, tuple[int, int]]] = [{}]
        # A state's open ends: the token that ended there, the path read since, tokens added since.
        self.open_ends: list[tuple] = [((None, self.trie, 0),)]
        self.numbers: dict[tuple, int] = {}

    def symbols(self, token: str) -> list[str]:
        if self.word_end and token.endswith(self.word_end) and token != self.word_end:
            body = token[: -len(self.word_end)]
            return [*body[:-1], body[-1] + self.word_end]
        return list(token)

    def merge(self, parts: list[str]) -> list[str]:
        """Plain byte-pair merging: always the pair learnt first, from the left."""
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts = [*parts[:at], parts[at] + parts[at + 1], *parts[at + 2 :]]
        return parts

    def follows(self, last: str | None, token: str) -> bool:
        """Whether ``token`` can stand right after ``last`` in an encoding."""
        known = self.fits.get((last, token))
        if known is None:
            before = [] if last is None else [last]
            parts = self.merge([s for t in (*before, token) for s in self.symbols(t)])
            self.fits[last, token] = known = parts == [*before, token]
        return known

    def _build(self, state: int, symbol: str) -> tuple[int, int]:
        grown = [(last, path[symbol], added) for last, path, added in self.open_ends[state] if symbol in path]
        token, change = next(
            (path[None], 1 - added) for last, path, added in grown if None in path and self.follows(last, path[None])
        )
        ends = [(last, path, added + change) for last, path, added in grown if len(path) > (None in path)]
        ends.append((token, self.trie, 0))
        key = tuple((last, id(path), added) for last, path, added in ends)
        if key not in self.numbers:
            self.numbers[key] = len(self.open_ends)
            self.open_ends.append(tuple(ends))
            self.transitions.append({})
        step = self.transitions[state][symbol] = (self.numbers[key], change)
        return step

    def count(self, word: str) -> int:
        if len(self.transitions) > REMEMBERED or len(self.fits) > 4 * REMEMBERED:
            self._reset()
            self.fits.clear()
        state = total = 0
        transitions = self.transitions
        for symbol in (*word[:-1], word[-1] + self.word_end):
            step = transitions[state].get(symbol) or self._build(state, symbol)
            state = step[0]
            total += step[1]
        return total


class TokenCounter(dict):
    """Token counts of white-space separated pieces of UTF-8 text, remembered by piece.

    The tokenizer's own rules normalise a piece and cut it into words; special tokens
    in the text count as one token each, as the tokenizer takes them by default.
    """

    def __init__(self, definition: str) -> None:
        super().__init__()
        model = json.loads(definition)["model"]
        tokenizer = Tokenizer.from_str(definition)
        self.normalise, self.cut = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        special = [re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(sorted(special, key=len, reverse=True)) or r"(?!)")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.words = WordTransducer(list(model["vocab"]), merges, model.get("end_of_word_suffix") or "")

    def __missing__(self, piece: bytes) -> int:
        total = self._count(piece.decode("utf-8", "replace"))
        if len(piece) <= REMEMBERED_WORD_BYTES:
            if len(self) > REMEMBERED:
                self.clear()
            self[piece] = total
        return total

    def _count(self, text: str) -> int:
        if text.isascii() and text.isalpha():  # one word, whose letters are their own bytes
            return self.words.count(self.normalise(text))
        word = text.rstrip(".,!?;:")
        if word != text and word[-1:].lower().isalpha():  # marks after a letter are a word of their own
            return self[word.encode()] + self[text[len(word) :].encode()]
        plain = self.special.split(text)
        words = (word for part in plain if part for word, _ in self.cut(self.normalise(part)))
        return len(plain) - 1 + sum(self.words.count(word) for word in words if word)

    def text(self, text: bytes) -> int:
        return sum(map(self.__getitem__, text.split()))


@lru_cache(maxsize=2)
def compile_counter(definition: str) -> TokenCounter:
    """The counter of a tokenizer definition; a worker compiles it once for all its tasks."""
    return TokenCounter(definition)


class ChunkMap(NamedTuple):
    """What a chunk does to the state: see the module's description."""

    closed: bool  # whether it holds white space
    head: bytes
    count: int
    tail: bytes

    @classmethod
    def of(cls, chunk: bytes, counter: TokenCounter) -> ChunkMap:
        pieces = chunk.split()
        if not pieces:
            return cls(bool(chunk), b"", 0, b"")
        head = b"" if chunk[:1].isspace() else pieces.pop(0)
        if not pieces and not chunk[-1:].isspace():
            return cls(False, head, 0, b"") if head == chunk else cls(True, head, 0, b"")
        tail = b"" if chunk[-1:].isspace() else pieces.pop()
        return cls(True, head, sum(map(counter.__getitem__, pieces)), tail)

    def then(self, after: ChunkMap, counter: TokenCounter) -> ChunkMap:
        if not self.closed:
            return after._replace(head=self.head + after.head)
        if not after.closed:
            return self._replace(tail=self.tail + after.head)
        joined = self.tail + after.head
        return ChunkMap(True, self.head, self.count + after.count + (counter[joined] if joined else 0), after.tail)


def combine(maps: list[ChunkMap], counter: TokenCounter) -> int:
    """Tokens of a whole text from the maps of its chunks, composed in pairs."""
    while len(maps) > 1:
        maps = [reduce(lambda a, b: a.then(b, counter), maps[i : i + 2]) for i in range(0, len(maps), 2)]
    return sum(counter[piece] for piece in (maps[0].head, maps[0].tail) if piece) + maps[0].count


def count_tokens(docs: DataFrame, definition: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every text.

    ``definition`` is the JSON text of a byte-pair tokenizer with white-space
    separated words; begin and end tokens are not added. A null text counts as
    empty. Repeated rows are counted one by one, an empty table gives an empty
    result and extra columns are ignored.
    """
    short, long = split_long_texts(docs, chunk_chars)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = compile_counter(definition)
        for batch in batches:
            texts = [x.as_py() for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, texts), pa.int64()), pa.array(map(counter.text, texts), pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    def maps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = compile_counter(definition)
        for batch in batches:
            found = [ChunkMap.of(x.as_py(), counter) for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), batch.column(1), pa.array([len(x) for x in batch.column(2).to_pylist()], pa.int64()),
                    pa.array([m.closed for m in found], pa.bool_()), pa.array([m.head for m in found], pa.binary()),
                    pa.array([m.count for m in found], pa.int64()), pa.array([m.tail for m in found], pa.binary()),
                ],
                names=["row", "number", "n_bytes", "closed", "head", "count", "tail"],
            )

    def compose(table: pa.Table) -> pa.Table:
        counter, rows = compile_counter(definition), sorted(table.to_pylist(), key=lambda r: r["number"])
        total = combine([ChunkMap(r["closed"], r["head"], r["count"], r["tail"]) for r in rows], counter)
        return pa.table({"row": [rows[0]["row"]], "n_bytes": [sum(r["n_bytes"] for r in rows)], "n_tokens": [total]})

    chunks = deal_chunks(long, chunk_chars).select("row", "number", F.col("chunk").cast("binary"))
    mapped = chunks.mapInArrow(
        maps, "row long, number long, n_bytes long, closed boolean, head binary, count long, tail binary"
    )
    composed = mapped.groupBy("row").applyInArrow(compose, "row long, n_bytes long, n_tokens long")
    ids = docs.schema["doc_id"].dataType.simpleString()
    counted = short.select("doc_id", F.col("text").cast("binary")).mapInArrow(whole, f"doc_id {ids}, n_bytes long, n_tokens long")
    return counted.union(long.select("row", "doc_id").join(composed, "row").select("doc_id", "n_bytes", "n_tokens"))
