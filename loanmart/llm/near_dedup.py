"""Near-duplicate documents by b-bit MinHash.

A document is the set of its distinct word shingles. From 96 minima of that set,
bands of four make the keys under which similar documents meet; of every minimum
only the low bits are retained, packed into a short signature. Documents that
share a band are compared by counting equal signature fields, corrected for fields
that agree by chance, and what may be similar enough is confirmed on the full sets.

Equal texts are folded into one first. Within a group, a document that is reached
needn't be compared with the rest of what it is connected to, so groups of
thousands of copies produce one link per document instead of all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart.llm.graph import connected_components, link_groups, star_links
from loanmart.llm.text import materialise, utf8

BANDS, ROWS = 24, 4  # at similarity 0.8, a pair shares no band with probability 3e-6
BITS = 4  # retained of each minimum
# An estimate from 96 fields has a standard error of 0.042 at similarity 0.8; pairs
# are confirmed on the full sets from 4.5 standard errors below the threshold on.
SLACK = 0.19
SIGNATURES_PER_UNIT = 20_000
SHINGLES_PER_UNIT = 4_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_RNG = np.random.default_rng(20_240_501)
_FLIPS = _RNG.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)
_FACTORS = _RNG.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_FIELD_LOW = np.uint64(0x1111111111111111)

FEATURE_SCHEMA = "doc_id long, digest binary, n_shingles long, band_keys array<long>, signature binary"


class _WordHashes(dict):
    """64-bit hashes of words, remembered; emptied when it gets large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 100_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_hashes(text: bytes, size: int, hashes: dict) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's shingles of ``size`` words.

    With fewer words the whole sequence is one shingle; without words there is none.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(values))
    mixed = np.full(len(values) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = mixed * _MIX + values[i : len(values) - size + 1 + i]
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the 96 hash functions."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FLIPS), np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(short), 4096):  # pieces that stay in the processor's cache
        part = (short[None, at : at + 4096] ^ _FLIPS[:, None]) * _FACTORS[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of four minima, different between bands."""
    keys = np.arange(BANDS, dtype=np.uint64) + np.uint64(1)
    for column in least.astype(np.uint64).reshape(BANDS, ROWS).T:
        keys = (keys ^ column) * _MIX
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def pack(least: np.ndarray) -> bytes:
    """The low bits of the minima, 16 fields to a 64-bit word."""
    fields = (least & np.uint32(2**BITS - 1)).astype(np.uint64).reshape(-1, 64 // BITS)
    return (fields << np.arange(0, 64, BITS, dtype=np.uint64)).sum(axis=1, dtype=np.uint64).tobytes()


def estimate(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of one packed signature to others: equal fields, less those equal by chance."""
    differ = one ^ others
    differ |= differ >> np.uint64(2)
    differ |= differ >> np.uint64(1)
    equal = 1 - np.bitwise_count(differ & _FIELD_LOW).sum(axis=1, dtype=np.int64) / (BANDS * ROWS)
    chance = 2.0**-BITS
    return (equal - chance) / (1 - chance)


def _features(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            rows = {"digest": [], "n_shingles": [], "band_keys": [], "signature": []}
            for text in batch.column(1):
                shingles = shingle_hashes(text.as_py(), size, hashes)
                least = minima(shingles)
                rows["digest"].append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                rows["n_shingles"].append(len(shingles))
                rows["band_keys"].append(band_keys(least))
                rows["signature"].append(pack(least))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(rows["digest"], pa.binary()),
                    pa.array(rows["n_shingles"], pa.int64()),
                    pa.array(rows["band_keys"], pa.list_(pa.int64())),
                    pa.array(rows["signature"], pa.binary()),
                ],
                names=["doc_id", "digest", "n_shingles", "band_keys", "signature"],
            )

    return run


def _link_signatures(threshold: float):
    def link(ids: np.ndarray, data: list[bytes]) -> list[tuple[int, int]]:
        packed = np.frombuffer(b"".join(data), np.uint64).reshape(len(ids), -1)
        return star_links(ids, lambda i, rest: estimate(packed[i], packed[rest]) >= threshold - SLACK)

    return link


def _link_texts(size: int, percent: int):
    hashes = _WordHashes()

    def link(ids: np.ndarray, data: list[bytes]) -> list[tuple[int, int]]:
        sets = [shingle_hashes(text, size, hashes) for text in data]
        if len(sets) == 2:
            both = len(np.intersect1d(*sets, assume_unique=True))
            near = 100 * both >= percent * (len(sets[0]) + len(sets[1]) - both)
            return [(int(ids[1]), int(ids[0]))] if near and ids[0] != ids[1] else []
        values, flat = np.unique(np.concatenate(sets), return_inverse=True)
        ends = np.cumsum([len(s) for s in sets])
        own = [flat[e - len(s) : e] for s, e in zip(sets, ends)]
        lengths, marks = np.array([len(s) for s in sets]), np.zeros(len(values), bool)
        joined = {"of": None}

        def compare(i: int, rest: np.ndarray) -> np.ndarray:
            if joined["of"] is not rest:  # it shrinks only when a member is reached
                joined.update(of=rest, flat=np.concatenate([own[x] for x in rest]))
                joined["starts"] = np.concatenate([[0], np.cumsum(lengths[rest])[:-1]])
            marks[own[i]] = True
            both = np.add.reduceat(marks[joined["flat"]], joined["starts"], dtype=np.int64)
            marks[own[i]] = False
            return 100 * both >= percent * (lengths[i] + lengths[rest] - both)

        return star_links(ids, compare)

    return link


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Per document doc_id, n_shingles, component_id and kept.

    Two documents are linked when they share at least ``percent`` of their joint
    shingles; ``component_id`` is the smallest doc_id reachable over links, itself
    included, and one document of each component is kept. A document without words
    is linked with nothing. Rows repeated with the same doc_id are one document; a row
    without doc_id joins the component of its exact copies (null if it has none) and
    is kept only then. An empty table gives an empty result; extra columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8().alias("text"))
    features = materialise(texts.mapInArrow(_features(shingle_words), FEATURE_SCHEMA), "minhash")
    first = features.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("text_id"))
    first = materialise(first, "distinct-texts")
    distinct = features.join(first.select(F.col("text_id").alias("doc_id"), "digest"), ["doc_id", "digest"])

    # Documents that share a band key, with their signatures.
    keys = distinct.select(F.col("doc_id").alias("id"), F.explode("band_keys").alias("group"))
    shared = keys.groupBy("group").agg(F.count(F.lit(1)).alias("weight")).where("weight > 1")
    signatures = distinct.select(F.col("doc_id").alias("id"), F.col("signature").alias("data"))
    met = keys.join(shared, "group").join(signatures, "id")
    maybe = connected_components(link_groups(met, SIGNATURES_PER_UNIT, _link_signatures(percent / 100)))

    # Confirm on the full sets, each text going once to its candidate group.
    sizes = distinct.select(F.col("doc_id").alias("id"), "n_shingles")
    members = materialise(maybe.join(sizes, "id").withColumnRenamed("component", "group"), "candidates")
    weights = members.groupBy("group").agg(F.sum("n_shingles").alias("weight"))
    # The candidates grow with the corpus, so they are never broadcast: texts are sorted and merged at any size.
    whole = members.join(weights, "group").join(texts.withColumnRenamed("doc_id", "id").hint("merge"), "id")
    found = connected_components(
        link_groups(whole.withColumnRenamed("text", "data"), SHINGLES_PER_UNIT, _link_texts(shingle_words, percent))
    )

    groups = first.join(found.withColumnRenamed("id", "text_id"), "text_id", "left").select(
        "digest", F.coalesce("component", "text_id").alias("component_id")
    )
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return (
        features.select("doc_id", "digest", "n_shingles").join(groups, "digest", "left")
        .withColumn("component_id", own)
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )
