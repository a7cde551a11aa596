"""Byte-level byte-pair encoding of texts of any length, and decoding.

A long text is cut into overlapping chunks that are pre-tokenised in parallel. A
chunk that starts inside a piece may cut it wrongly at first, but pieces depend only
on what follows their start: from the first boundary that two neighbours both find
in their overlap, they agree. Those boundaries cut the text into stretches that are
encoded independently; where neighbours never agree, their stretches stay joined.
Decoding concatenates the raw bytes of the tokens.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart.llm.text import CHUNK_CHARS, deal_chunks, split_long_texts

# The split pattern of the public byte-level vocabularies with 50,256 tokens.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
OVERLAP_CHARS = 1_024
# A piece this close to a chunk's end might have gone on with more text in sight.
UNSURE_CHARS = 4


@lru_cache(maxsize=2)
def load_encoding(rank_lines: bytes, pattern: str) -> tiktoken.Encoding:
    """The encoding of a rank file's content; a worker builds it once for all its tasks."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def _encode(rank_lines: bytes, pattern: str, decode: bool):
    """Replace the last column, texts, by their token ids, and by what these decode to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(rank_lines, pattern)
        for batch in batches:
            ids = [encoding.encode_to_numpy(text.as_py()) for text in batch.columns[-1]]
            ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            flat = np.concatenate([np.zeros(0, np.uint32), *ids]).astype(np.int32)
            found = {"ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))}
            if decode:
                found["decoded"] = _decoded(found["ids"], load_tokens(rank_lines, pattern))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *found.values()], names=[*batch.schema.names[:-1], *found])

    return run


@lru_cache(maxsize=2)
def load_tokens(rank_lines: bytes, pattern: str) -> dict[int, bytes]:
    """The bytes of every token id."""
    encoding = load_encoding(rank_lines, pattern)
    return {encoding.encode_single_token(token): token for token in encoding.token_byte_values()}


def _decoded(ids: pa.ListArray, tokens: dict[int, bytes]) -> pa.Array:
    """The joined bytes of each list's tokens."""
    flat, ends = ids.flatten().to_numpy(), np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
    parts = np.split(flat, ends[:-1]) if len(ends) else []
    return pa.array([b"".join(map(tokens.__getitem__, part.tolist())) for part in parts], pa.binary())


def boundaries(chunk: str, start: int, last: bool, pattern: str) -> tuple[list[int], list[int]]:
    """Piece starts that a chunk finds in its overlaps with the chunks before and after it."""
    split = regex.compile(pattern)
    before = [start + m.start() for m in split.finditer(chunk, 0, 2 * OVERLAP_CHARS)][:-1] if start else []
    before = [at for at in before if at <= start + 2 * OVERLAP_CHARS - UNSURE_CHARS]
    if last:
        return before, []
    tail = max(0, len(chunk) - 2 * OVERLAP_CHARS)
    after = [start + m.start() for m in split.finditer(chunk)]
    return before, [at for at in after if start + tail <= at <= start + len(chunk) - UNSURE_CHARS]


def _cuts(long: DataFrame, pattern: str, chunk_chars: int) -> DataFrame:
    """(row, cuts): for each long text the places where it can be cut between pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                before, after = boundaries(row["chunk"], row["start"], row["last"], pattern)
                sides = [(row["number"] - 1, True, before), (row["number"], False, after)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["row"]] * 2, pa.int64()), pa.array([s[0] for s in sides], pa.int64()),
                        pa.array([s[1] for s in sides], pa.bool_()), pa.array([s[2] for s in sides], pa.list_(pa.int64())),
                    ],
                    names=["row", "seam", "late", "starts"],
                )

    found = deal_chunks(long, chunk_chars, OVERLAP_CHARS).mapInArrow(run, "row long, seam long, late boolean, starts array<long>")
    seams = found.groupBy("row", "seam").agg(
        F.array_min(F.array_intersect(F.max(F.when(F.col("late"), F.col("starts"))), F.max(F.when(~F.col("late"), F.col("starts"))))).alias("cut")
    )
    return seams.groupBy("row").agg(F.sort_array(F.collect_set("cut")).alias("cuts"))


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, cuts, text in zip(*(c.to_pylist() for c in batch.columns)):
            for start, end in zip([0, *cuts], [*cuts, len(text)]):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row]), pa.array([start], pa.int64()), pa.array([text[start:end]])], names=["row", "start", "text"]
                )


def encode_texts(
    docs: DataFrame, rank_lines: bytes, pattern: str = SPLIT_PATTERN, chunk_chars: int = CHUNK_CHARS, decode: bool = False
) -> DataFrame:
    """doc_id and ids (array of token ids) of every text, without special tokens.

    With ``decode`` also ``decoded``, the bytes of the tokens joined again. Both are made in one
    step, so that a task keeps one copy of the vocabulary.

    ``rank_lines`` is the content of a rank file: base64 token and rank on each line.
    A null or empty text has no tokens. Repeated rows are encoded one by one, an
    empty table gives an empty result and extra columns are ignored.
    """
    short, long = split_long_texts(docs, chunk_chars)
    run, kind = _encode(rank_lines, pattern, decode), docs.schema["doc_id"].dataType.simpleString()
    found = "ids array<int>, decoded binary" if decode else "ids array<int>"
    cut = long.join(_cuts(long, pattern, chunk_chars), "row").select("row", "cuts", "text")
    pieces = cut.mapInArrow(_stretches, "row long, start long, text string").repartition("row", "start")
    encoded = pieces.mapInArrow(run, f"row long, start long, {found}")
    parts = F.sort_array(F.collect_list(F.struct(*encoded.columns[1:]))).alias("parts")
    # Texts are cut between characters, so every part decodes to whole ones.
    texts = [F.array_join(F.col("parts.decoded").cast("array<string>"), "").cast("binary").alias("decoded")] if decode else []
    joined = encoded.groupBy("row").agg(parts).select("row", F.flatten("parts.ids").alias("ids"), *texts)
    whole = long.select("row", "doc_id").join(joined, "row").drop("row")
    return short.mapInArrow(run, f"doc_id {kind}, {found}").union(whole)


def decode_ids(encoded: DataFrame, rank_lines: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``decoded``, the concatenated bytes of the tokens, to rows whose last column is ``ids``; null ids decode to nothing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = load_tokens(rank_lines, pattern)
        for batch in batches:
            decoded = _decoded(batch.columns[-1], tokens)
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], names=[*batch.schema.names, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return encoded.mapInArrow(run, f"{schema}, decoded binary")
