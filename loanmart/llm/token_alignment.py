"""Which tokens of one tokenizer cover the same bytes as those of another.

Both tokenizers cut a text's bytes into tokens. The incidence of tokens and bytes is
kept as sparse matrices in compressed rows; the product of one with the other transposed
holds a link for every two tokens that share a byte. Where tokens of both end at the same
byte, a group ends; the product of groups and tokens tells which tokens share a group.

Tokens never reach over a single space between two other characters, so texts are cut
there, and each distinct unit of a block of documents is tokenized and aligned once.
How often two ids are linked in the whole corpus is summed over the blocks in Spark and
brought back to each block, where it is added up along its documents.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart.llm.byte_bpe import SPLIT_PATTERN
from loanmart.llm.text import materialise

BLOCK_UNITS = 500_000  # units of text from which a block of documents is complete
UNITS_AT_ONCE = 20_000  # distinct units that are aligned together
_CUTS = re.compile(r"(?<=\S) (?=\S)")


class Csr(NamedTuple):
    """A sparse matrix of whole numbers; row i lies from starts[i] to starts[i + 1]."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The row of every entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def incidence(ends: np.ndarray) -> Csr:
    """Rows that cover neighbouring ranges of bytes, given where each range ends."""
    n = int(ends[-1]) if len(ends) else 0
    return Csr(np.append(0, ends), np.arange(n), np.ones(n, np.int64))


def transpose(matrix: Csr, width: int) -> Csr:
    """The matrix with its ``width`` columns as rows."""
    order = np.argsort(matrix.columns, kind="stable")
    starts = np.append(0, np.cumsum(np.bincount(matrix.columns, minlength=width)))
    return Csr(starts, matrix.rows[order], matrix.values[order])


def multiply(left: Csr, right: Csr, width: int) -> Csr:
    """left times right, which has ``width`` columns, row by row.

    Every entry of a row on the left calls up a row on the right, scaled by it; entries
    that meet in the same column of the result are added.
    """
    sizes = np.diff(right.starts)[left.columns]
    before = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum()) + np.repeat(right.starts[left.columns] - before, sizes)
    cells, places = np.unique(np.repeat(left.rows, sizes) * width + right.columns[at], return_inverse=True)
    values = np.bincount(places, np.repeat(left.values, sizes) * right.values[at]).astype(np.int64)
    return Csr(np.searchsorted(cells, np.arange(len(left.starts)) * width), cells % width, values)


def _byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable ones as they are, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteLevelTokens:
    """A byte-level BPE vocabulary in the JSON form, whose ids follow the order of its merges."""

    def __init__(self, vocabulary: str) -> None:
        model, letters = json.loads(vocabulary), _byte_letters()
        special = {token["content"] for token in model["added_tokens"] if token["special"]}
        ids = {t: i for t, i in model["model"]["vocab"].items() if t not in special}
        ranks = {bytes(letters[c] for c in token): i for token, i in ids.items()}
        self.bytes = {i: token for token, i in ranks.items()}
        self.sizes = np.array([len(self.bytes.get(i, b"")) for i in range(max(self.bytes) + 1)])
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, units: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + unit) for unit in units]


class PieceTokens:
    """A sentencepiece model with byte fallback, which puts a space before the text itself."""

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        as_byte = re.compile(r"<0x([0-9A-F]{2})>")
        self.bytes = [
            bytes.fromhex(found[1]) if (found := as_byte.fullmatch(piece)) else piece.replace("▁", " ").encode() for piece in pieces
        ]
        self.sizes = np.array([len(token) for token in self.bytes])

    def encode(self, units: list[str]) -> list[list[int]]:
        return self.model.encode(units, num_threads=1)


@lru_cache(maxsize=1)
def load_tokenizers(vocabulary: str, model: bytes) -> tuple[ByteLevelTokens, PieceTokens]:
    """Both tokenizers; a worker builds them once for all its tasks."""
    return ByteLevelTokens(vocabulary), PieceTokens(model)


class _Numbers(dict):
    def __missing__(self, unit: str) -> int:
        self[unit] = number = len(self)
        return number


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of neighbouring stretches of values, given their ends; empty ones give 0."""
    return np.diff(np.append(0, np.cumsum(values))[np.append(0, ends)])


def align_units(units: list[str], first: ByteLevelTokens, second: PieceTokens) -> tuple[np.ndarray, ...]:
    """Links and groups of the tokens of each unit of text.

    Returns, for every link in the order of the text, its unit, its packed ids and which of the two
    tokens end with it (1 the first, 2 the second, 3 both and with them a group); then
    the MEASURES with one value for each unit, and whether its tokens give its bytes back.
    """
    both = [tokenizer.encode(units) for tokenizer in (first, second)]
    written = [f" {unit}".encode() for unit in units]
    fits = [
        b"".join(map(first.bytes.__getitem__, a)) == text == b"".join(map(second.bytes.__getitem__, b))
        for a, b, text in zip(*both, written)
    ]
    if not all(fits):
        both = [[part if fit else [] for part, fit in zip(ids, fits)] for ids in both]
    flat = [np.fromiter(chain.from_iterable(ids), np.int64) for ids in both]
    ends = [np.cumsum(sizes[ids]) for sizes, ids in zip((first.sizes, second.sizes), flat)]
    n_bytes = int(ends[0][-1]) if len(ends[0]) else 0
    of_byte = [transpose(incidence(e), n_bytes) for e in ends]
    links = multiply(incidence(ends[0]), of_byte[1], max(1, len(flat[1])))
    n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(units)) for ids in both)
    unit_of_token = np.repeat(np.arange(len(units)), n_a)
    unit_of_link = unit_of_token[links.rows]

    groups = incidence(np.intersect1d(*ends, assume_unique=True))
    members = [multiply(groups, side, max(1, len(ids))) for side, ids in zip(of_byte, flat)]
    n_groups = np.bincount(unit_of_token[members[0].columns[members[0].starts[:-1]]], minlength=len(units))
    shared = np.diff(members[0].starts) * np.diff(members[1].starts)
    measures = np.array([n_a, n_b, n_groups, np.bincount(unit_of_link, minlength=len(units)), _sums(shared, np.cumsum(n_groups))])
    ending = [np.append(np.diff(side) != 0, np.ones(min(1, len(side)), bool)) for side in (links.rows, links.columns)]
    pairs = flat[0][links.rows] << 32 | flat[1][links.columns]
    return unit_of_link, pairs, (ending[0] + 2 * ending[1]).astype(np.uint8), measures, np.array(fits, bool)


def written_groups(pairs: np.ndarray, ending: np.ndarray) -> list[str]:
    """``a1,a2|b1`` for each group of the links, in their order."""
    group = np.cumsum(ending == 3) - (ending == 3)
    names, bounds = [], []
    for side, ids in ((1, pairs >> 32), (2, pairs & (2**32 - 1))):
        last = ending & side > 0
        names.append(list(map(str, ids[last].tolist())))
        bounds.append(np.append(0, np.cumsum(np.bincount(group[last]))).tolist())
    return [
        f"{','.join(names[0][a:b])}|{','.join(names[1][c:d])}"
        for a, b, c, d in zip(bounds[0], bounds[0][1:], bounds[1], bounds[1][1:])
    ]


MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_shared")


def _align_block(ids: list, texts: list[str], tokenizers: tuple[ByteLevelTokens, PieceTokens], id_type: pa.DataType) -> pa.RecordBatch:
    """One row for a block: how often each id pair is linked, and, packed, its documents as unit numbers with the units' links."""
    numbers = _Numbers()
    used = [np.fromiter(map(numbers.__getitem__, _CUTS.split(text)), np.int32) if text else np.zeros(0, np.int32) for text in texts]
    units = list(numbers)
    del numbers
    parts = [align_units(units[at : at + UNITS_AT_ONCE], *tokenizers) for at in range(0, max(1, len(units)), UNITS_AT_ONCE)]
    unit_of_link = np.concatenate([part[0] + i * UNITS_AT_ONCE for i, part in enumerate(parts)])
    pairs, pair = np.unique(np.concatenate([part[1] for part in parts]), return_inverse=True)
    ending, fits = (np.concatenate([part[i] for part in parts]) for i in (2, 4))
    used = [numbers if fits[numbers].all() else numbers[:0] for numbers in used]
    flat = np.concatenate([np.zeros(0, np.int32), *used])
    n = np.bincount(pair, np.bincount(flat, minlength=len(fits))[unit_of_link], len(pairs)).astype(np.int64)
    columns = {
        "doc_ids": pa.array(ids, id_type),
        "sizes": pa.array([len(numbers) for numbers in used], pa.int64()),
        "units": pa.array(flat),
        "measures": pa.array(np.concatenate([part[3] for part in parts], axis=1).reshape(-1)),
        "links": pa.array(pair.astype(np.int32)),
        "ending": pa.array(ending),
    }
    block = pa.RecordBatch.from_pydict({name: pa.ListArray.from_arrays([0, len(values)], values) for name, values in columns.items()})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, block.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(block)
    packed = pa.array([sink.getvalue().to_pybytes()])
    return pa.RecordBatch.from_pydict({"packed": packed, "pairs": pa.array([pairs]), "pair_links": pa.array([n])})


def _finish_block(block: pa.Table, known: pa.Table) -> pa.Table:
    """The documents of a block, given the corpus-wide links of its id pairs."""
    stored = pa.ipc.open_stream(block["packed"][0].as_buffer()).read_next_batch()
    part = {name: column.flatten() for name, column in zip(stored.schema.names, stored.columns)}
    ends, units, links = np.cumsum(part["sizes"].to_numpy()), part["units"].to_numpy(), part["links"].to_numpy()
    measures = part["measures"].to_numpy().reshape(len(MEASURES), -1)
    order = np.argsort(known["pos"].to_numpy())
    pairs, count, best = (known[name].to_numpy()[order] for name in ("pair", "count", "is_best"))
    link_ends = np.cumsum(measures[MEASURES.index("n_links")])
    of_units = [*measures, _sums(best[links], link_ends), _sums(count[links], link_ends)]
    columns = {"doc_id": part["doc_ids"]}
    columns |= {name: pa.array(_sums(values[units], ends)) for name, values in zip((*MEASURES, "n_best", "count_sum"), of_units)}
    written = iter(written_groups(pairs[links], part["ending"].to_numpy()))
    groups = [";".join(islice(written, n)) for n in measures[MEASURES.index("n_groups")].tolist()]
    starts = [0, *ends.tolist()]
    columns["groups"] = pa.array((";".join(map(groups.__getitem__, units[a:b].tolist())) for a, b in zip(starts, starts[1:])), pa.string())
    return pa.table(columns)


def align_tokenizers(docs: DataFrame, vocabulary: str, model: bytes, block_units: int = BLOCK_UNITS) -> DataFrame:
    """Links and groups between two tokenizers' tokens of every text.

    ``vocabulary`` is a byte-level BPE vocabulary in its JSON form (A) and ``model`` a
    sentencepiece model (B). Returns doc_id, the numbers of tokens (n_a, n_b), groups,
    links and pairs of tokens in the same group (n_shared), n_best (links whose id pair
    is linked most often of all pairs with that B id, ties included), count_sum (over
    the links, how often their id pair is linked in all texts) and the groups as text:
    ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts whose tokens don't give their bytes back, have no
    tokens. Repeated rows count as often as they occur, an empty table gives an empty
    result and extra columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = load_tokenizers(vocabulary, model)
        ids, texts, size = [], [], 0
        for batch in batches:
            id_type = batch.schema.field(0).type
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids.append(doc_id.as_py())
                texts.append(text.as_py() or "")
                size += texts[-1].count(" ") + 1
                if size >= block_units:
                    yield _align_block(ids, texts, tokenizers, id_type)
                    ids, texts, size = [], [], 0
        if ids:
            yield _align_block(ids, texts, tokenizers, id_type)

    found = docs.select("doc_id", "text").mapInArrow(
        align,
        "packed binary, pairs array<long>, pair_links array<long>",
    )
    blocks = materialise(found.withColumn("block", F.monotonically_increasing_id()), "aligned-blocks")
    linked = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "pair_links"))).select(
        "block", "pos", F.col("col.pairs").alias("pair"), F.col("col.pair_links").alias("n")
    )
    counts = linked.groupBy("pair").agg(F.sum("n").alias("count")).withColumn("second", F.col("pair").bitwiseAND(2**32 - 1))
    most = counts.groupBy("second").agg(F.max("count").alias("most"))  # at most one row for each id of B
    judged = counts.join(F.broadcast(most), "second").select("pair", "count", (F.col("count") == F.col("most")).cast("long").alias("is_best"))
    known = linked.join(judged, "pair").select(F.col("block").alias("of_block"), "pos", "pair", "count", "is_best")
    numbers = ", ".join(f"{name} long" for name in (*MEASURES, "n_best", "count_sum"))
    return blocks.select("block", "packed").groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(_finish_block, f"doc_id {kind}, {numbers}, groups string")
