"""Exact deduplication against a minimal perfect hash of the digests already seen.

The texts of earlier deliveries are kept as an index: their distinct SHA-256
digests are dealt into buckets, and each bucket gets a minimal perfect hash
whose slots hold the full digest, the document that stays for it (the locator)
and how many rows had it. A new delivery is reduced to its distinct digests,
each looked up once: where the slot's digest agrees byte for byte, the text is a
repeat; the other digests are new and group among themselves.

Two texts are equal when they are identical after every run of ASCII white space
is replaced by one space; a null text counts as empty.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanmart.llm.text import SPACE_CLASS, materialise

# Digests per bucket: about 2.5 MB of index, so a bucket always fits into a task.
BUCKET_DIGESTS = 50_000
# Bits per remaining key on each level of the hash; more bits, fewer levels.
LEVEL_LOAD = 2

INDEX_SCHEMA = "bucket long, level_sizes binary, level_bits binary, digests binary, keep_ids binary, counts binary"
FOUND_SCHEMA = "digest binary, keep_id long, group_size long"


def text_digest(text: Column) -> Column:
    """SHA-256 (32 bytes) of the text with white-space runs replaced by one space."""
    normal = F.regexp_replace(F.coalesce(text, F.lit("")), f"[{SPACE_CLASS}]+", " ")
    return F.unhex(F.sha2(normal, 256))


def _positions(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """Each digest's position on a level; digests are random, so two of their words suffice."""
    odd = np.uint64(2 * level + 1)
    mixed = (words[:, 0] ^ (words[:, 1] * odd)) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


def build_perfect_hash(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A minimal perfect hash over distinct digests, given as an (n, 4) uint64 array.

    On every level the remaining digests are thrown at a bit array; those alone
    at their position stay there, the others go on to the next level. A digest's
    slot is the number of set bits before its own. Returns the level sizes, the
    bits of all levels in a row and the slot of each digest.
    """
    left = np.arange(len(words))
    sizes, levels, home = [], [], np.zeros(len(words), np.int64)
    while len(left):
        size = LEVEL_LOAD * len(left) + 1
        at = _positions(words[left], len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        settled = alone[at]
        home[left[settled]] = sum(sizes) + at[settled]
        sizes.append(size)
        levels.append(alone)
        left = left[~settled]
    bits = np.concatenate(levels) if levels else np.zeros(0, bool)
    return np.array(sizes, np.int64), bits, (np.cumsum(bits) - 1)[home]


def find_slots(words: np.ndarray, sizes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """The slot that each digest hashes to, or -1; only the slot's digest tells a member."""
    slots = np.full(len(words), -1, np.int64)
    ranks, open_, start = np.cumsum(bits) - 1, np.arange(len(words)), 0
    for level, size in enumerate(sizes):
        at = start + _positions(words[open_], level, int(size))
        hit = bits[at]
        slots[open_[hit]] = ranks[at[hit]]
        open_, start = open_[~hit], start + int(size)
    return slots


def _words(digests: pa.ChunkedArray) -> np.ndarray:
    joined = b"".join(digests.to_pylist())
    return np.frombuffer(joined, np.uint64).reshape(-1, 4)


def _index_bucket(key: tuple, table: pa.Table) -> pa.Table:
    words = _words(table["digest"])
    sizes, bits, slots = build_perfect_hash(words)
    order = np.argsort(slots)
    row = {
        "bucket": [key[0].as_py()],
        "level_sizes": [sizes.tobytes()],
        "level_bits": [np.packbits(bits).tobytes()],
        "digests": [words[order].tobytes()],
        "keep_ids": [table["keep_id"].to_numpy()[order].astype(np.int64).tobytes()],
        "counts": [table["group_size"].to_numpy()[order].astype(np.int64).tobytes()],
    }
    return pa.table(row, schema=pa.schema([("bucket", pa.int64())] + [(k, pa.binary()) for k in list(row)[1:]]))


def _look_up(key: tuple, new: pa.Table, index: pa.Table) -> pa.Table:
    """Resolve a bucket's new digests; members take the slot's locator, the others keep their own."""
    words = _words(new["digest"])
    keep, count = new["keep_id"].to_numpy().copy(), new["group_size"].to_numpy().copy()
    old = {"digest": [], "keep_id": [], "group_size": []}
    if index.num_rows:
        slot = {k: index[k][0].as_py() for k in index.column_names if k != "bucket"}
        sizes = np.frombuffer(slot["level_sizes"], np.int64)
        bits = np.unpackbits(np.frombuffer(slot["level_bits"], np.uint8), count=int(sizes.sum())).astype(bool)
        held = np.frombuffer(slot["digests"], np.uint64).reshape(-1, 4)
        keep_ids, counts = (np.frombuffer(slot[k], np.int64) for k in ("keep_ids", "counts"))
        slots = find_slots(words, sizes, bits)
        member = slots >= 0
        member[member] = (held[slots[member]] == words[member]).all(axis=1)
        at = slots[member]
        keep[member] = np.minimum(keep[member], keep_ids[at])
        count[member] += counts[at]
        rest = np.ones(len(held), bool)
        rest[at] = False
        old = {"digest": [x.tobytes() for x in held[rest]], "keep_id": keep_ids[rest], "group_size": counts[rest]}
    return pa.table(
        {
            "digest": pa.array(new["digest"].to_pylist() + list(old["digest"]), pa.binary()),
            "keep_id": pa.array(np.concatenate([keep, old["keep_id"]]).astype(np.int64)),
            "group_size": pa.array(np.concatenate([count, old["group_size"]]).astype(np.int64)),
        }
    )


def digest_groups(rows: DataFrame, buckets: int) -> DataFrame:
    """Distinct digests of (doc_id, digest) rows with the smallest doc_id, the row count and a bucket.

    The counts are summed before the shuffle, so a text that fills a third of
    the table costs one row per task.
    """
    groups = rows.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return groups.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)))


def build_index(groups: DataFrame) -> DataFrame:
    """One row per bucket: the perfect hash with its slots. Can be written and used by later deliveries."""
    return groups.groupBy("bucket").applyInArrow(_index_bucket, INDEX_SCHEMA)


def look_up(groups: DataFrame, index: DataFrame) -> DataFrame:
    """All digests of the index and of ``groups`` with the document that stays and the rows of both."""
    return groups.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInArrow(_look_up, FOUND_SCHEMA)


def exact_dedup(docs: DataFrame) -> DataFrame:
    """Which rows of ``docs`` repeat a text: doc_id, digest, keep_id, group_size, kept.

    The table is taken as two deliveries: rows up to the middle of the range of
    doc_id are the history that the index holds, the later ones are looked up in it.
    Of equal texts the row with the smallest doc_id stays. Rows repeated with the
    same doc_id get the same verdict; a row without doc_id counts as the last one
    of its text, and is kept only if no row of the text has an id. An empty table
    gives an empty result; extra columns are ignored.
    """
    rows = materialise(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest(F.col("text")).alias("digest")),
        "text-digests",
    )
    last = F.lit(np.iinfo(np.int64).max)
    ids = rows.select(F.coalesce("doc_id", last).alias("doc_id"), "digest")
    n, low, high = rows.agg(F.count(F.lit(1)), F.min("doc_id"), F.max("doc_id")).first()
    middle = 0 if low is None else low + (high - low) // 2
    buckets = max(1, -(-n // BUCKET_DIGESTS))
    index = build_index(digest_groups(ids.where(F.col("doc_id") <= middle), buckets))
    found = look_up(digest_groups(ids.where(F.col("doc_id") > middle), buckets), index)
    found = found.withColumn("keep_id", F.nullif("keep_id", last))
    return rows.join(found, "digest").select(
        "doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    )
