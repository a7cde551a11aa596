"""Language-model scores from a log-frequency Bloom filter of n-gram counts.

Words and word pairs are counted over all training texts. Their counts, rounded down
to powers of two, go into Bloom filters: one group of bits for every level up to the
count's own, so the highest level whose bits are all set gives the count back. The
filters are sent to the tasks, which read the probabilities of a text's words through
repeated membership probes and smooth them with those of the single words.

The filters grow with what was counted: every pair is stored, those seen once too. A task
holds a bounded part of the pairs' filter at a time. While the texts are read, the first
part answers for its pairs; the others are written out by part, and each part is then
sent in turn to answer its own, so every pair is looked up once however many parts there are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanmart.llm.text import materialise, utf8

FILTER_MB = 128  # of the pairs' filter that a task holds at a time
PROBES = 8  # bits for a level of an n-gram; with 12 bits of room each, 0.3 % of other levels seem set
BITS_PER_LEVEL = 12
SEGMENT_BYTES = 1 << 16  # a filter's segments are ranges of hashes; a power of two
PAIRS_PER_PART = 2_000_000
LEAST_PARTS = 64
SMOOTHING = 0.1  # added to every word count
PAIR_SHARE = 0.1  # of a probability that comes from the pair with the token before
# Words with at least this share of all tokens are known to every task: at most a million words.
FREQUENT_SHARE = 1e-6
END = b"\n"  # the token after the last word; no word holds white space
REMEMBERED = 100_000
TOKENS_AT_ONCE = 100_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


class _Numbers(dict):
    """Numbers words as they come, the end first, with their hashes and known counts as arrays."""

    def __init__(self, known: dict[bytes, int]) -> None:
        super().__init__()
        self.known = known
        self.hashes, self.counts = np.zeros(REMEMBERED + TOKENS_AT_ONCE, np.uint64), np.zeros(REMEMBERED + TOKENS_AT_ONCE, np.int64)
        self._restart()

    def _restart(self) -> None:
        self.clear()
        self.words: list[bytes] = []
        self[END]

    def __missing__(self, word: bytes) -> int:
        number = len(self.words)
        if number == len(self.hashes):  # a single text with very many words
            self.hashes, self.counts = np.append(self.hashes, self.hashes * 0), np.append(self.counts, self.counts * 0)
        self.words.append(word)
        self.hashes[number], self.counts[number] = xxhash.xxh3_64_intdigest(word), self.known.get(word, 0)
        self[word] = number
        return number

    def of(self, block: list[list[bytes]]) -> np.ndarray:
        if len(self) > REMEMBERED:
            self._restart()
        return np.fromiter((self[w] for text in block for w in text), np.int64, sum(map(len, block)))


def tokens(text: bytes) -> list[bytes]:
    """The text's words with A-Z in lower case, then one end."""
    return [*text.lower().split(), END]


def pair_hashes(words: np.ndarray) -> np.ndarray:
    """A hash of every token but the first together with the one before it."""
    mixed = ((words[:-1] * _MIX) ^ (words[1:] + np.uint64(1))) * _MIX
    return (mixed ^ (mixed >> np.uint64(32))) * _MIX


def _places(hashes: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """First bit and stride of one level of n-grams; its bits lie at multiples of the stride."""
    base = (hashes ^ np.uint64((level + 1) * 0xD6E8FEB86659FD93 % 2**64)) * _MIX
    base ^= base >> np.uint64(29)
    return base >> np.uint64(8), (base >> np.uint64(33)) | np.uint64(1)


def _segment(hashes: np.ndarray, n_segments: int) -> np.ndarray:
    """The segment of each n-gram, in the order of the hashes."""
    return ((hashes >> np.uint64(32)) * np.uint64(n_segments)) >> np.uint64(32)


class CountFilter:
    """Gives rounded counts back from segments of a filter, (segments, bytes), from the ``first`` of ``n_segments`` on."""

    def __init__(self, segments: np.ndarray, n_segments: int, first: int = 0) -> None:
        self.segments, self.n_segments, self.first = segments, n_segments, first

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        """The largest stored power of two that each n-gram's count reaches, or 0; all must belong to these segments."""
        hashes, places = np.unique(hashes, return_inverse=True)  # frequent n-grams take the most probes
        found, open_, level = np.zeros(len(hashes)), np.arange(len(hashes)), 0
        size = self.segments.shape[1]
        last, flat = np.uint64(8 * size - 1), self.segments.reshape(-1)
        starts = (_segment(hashes, self.n_segments) - np.uint64(self.first)) * np.uint64(size)
        while len(open_):
            at, stride = _places(hashes[open_], level)
            start = starts[open_]
            for _ in range(PROBES):  # most absent n-grams are out after a probe or two
                bit = at & last
                held = (flat[start + (bit >> np.uint64(3))] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
                open_, at, stride, start = open_[held], at[held] + stride[held], stride[held], start[held]
            found[open_] = 2.0**level
            level += 1
        return found[places]


def _in_blocks(texts: pa.Array) -> Iterator[tuple[int, list[list[bytes]]]]:
    """A batch's texts as tokens, a bounded number at a time, each block with its first position."""
    block, first, n = [], 0, 0
    for at, text in enumerate(texts):
        block.append(tokens(text.as_py()))
        n += len(block[-1])
        if n >= TOKENS_AT_ONCE:
            yield first, block
            block, first, n = [], at + 1, 0
    if block:
        yield first, block


def _block_pairs(block: list[list[bytes]], hashes: dict) -> np.ndarray:
    """Hashes of each of a block's tokens together with the one before; texts start after an end."""
    words = np.fromiter((hashes[w] for text in block for w in text), np.uint64, sum(map(len, block)))
    return pair_hashes(np.concatenate([np.array([hashes[END]], np.uint64), words]))


def count_words(train: DataFrame) -> DataFrame:
    """(word, count) over all tokens of the training texts, summed within tasks first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(tokens(text.as_py()))
                if len(counts) > REMEMBERED:
                    yield _word_rows(counts)
                    counts = Counter()
        yield _word_rows(counts)

    return train.select(utf8()).mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("count"))


def _word_rows(counts: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"]
    )


_LEVELS = "hashes binary, levels binary, entries long"


def _level_rows(hashes: np.ndarray, counts: np.ndarray) -> dict[str, list]:
    """N-grams in the order of their hashes with the levels of their counts, packed, and the entries they need."""
    levels = np.log2(counts).astype(np.uint8)
    return {"hashes": [hashes.tobytes()], "levels": [levels.tobytes()], "entries": [int(levels.sum(dtype=np.int64)) + len(levels)]}


def _word_levels(rare: DataFrame) -> DataFrame:
    """Levels of half of each word's count: a word that isn't stored was seen once at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = np.fromiter((xxhash.xxh3_64_intdigest(w.as_py()) for w in batch.column(0)), np.uint64, len(batch))
            order = np.argsort(hashes)
            yield pa.RecordBatch.from_pydict(_level_rows(hashes[order], batch.column(1).to_numpy()[order] // 2))

    return rare.where("count > 1").select("word", "count").mapInArrow(run, _LEVELS)


def _pair_levels(train: DataFrame, parts: int) -> DataFrame:
    """Levels of all word pairs, counted in parts; a part is a range of hashes.

    A task sends each part one packed list of distinct hashes and counts per batch.
    """
    shift = np.uint64(64 - (parts.bit_length() - 1))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = _Hashes()
        for batch in batches:
            found = [_block_pairs(block, memory) for _, block in _in_blocks(batch.column(0))]
            values, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            part, starts = np.unique(values >> shift, return_index=True)
            ends = np.append(starts[1:], len(values))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(part.astype(np.int64)),
                    pa.array([values[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                    pa.array([n[a:b].astype(np.uint32).tobytes() for a, b in zip(starts, ends)], pa.binary()),
                ],
                names=["part", "hashes", "counts"],
            )

    def merge(table: pa.Table) -> pa.Table:
        hashes = np.frombuffer(b"".join(table["hashes"].to_pylist()), np.uint64)
        counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.uint32)
        order = np.argsort(hashes)
        hashes, counts = hashes[order], counts[order]
        starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        return pa.table(_level_rows(hashes[starts], np.add.reduceat(counts, starts, dtype=np.int64)))

    lists = train.select(utf8()).mapInArrow(split, "part long, hashes binary, counts binary")
    return lists.groupBy("part").applyInArrow(merge, _LEVELS)


def _fill_segments(levels: DataFrame, per_group: int | None = None) -> tuple[DataFrame, int]:
    """(segment, bits, group) of a filter with room for all levels, and the number of its segments."""
    entries = levels.agg(F.sum("entries")).first()[0] or 0
    n_segments = max(1, -(-entries * BITS_PER_LEVEL // (8 * SEGMENT_BYTES)))
    size = SEGMENT_BYTES

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes, levels in zip(batch.column(0), batch.column(1)):
                hashes, levels = np.frombuffer(hashes.as_py(), np.uint64), np.frombuffer(levels.as_py(), np.uint8)
                segment, starts = np.unique(_segment(hashes, n_segments), return_index=True)
                cuts = list(zip(starts, np.append(starts[1:], len(hashes))))
                packed = [pa.array([x[a:b].tobytes() for a, b in cuts], pa.binary()) for x in (hashes, levels)]
                yield pa.RecordBatch.from_arrays([pa.array(segment.astype(np.int64)), *packed], names=["segment", "hashes", "levels"])

    def fill(table: pa.Table) -> pa.Table:
        hashes = np.frombuffer(b"".join(table["hashes"].to_pylist()), np.uint64)
        levels = np.frombuffer(b"".join(table["levels"].to_pylist()), np.uint8)
        bits = np.zeros(size * 8, bool)
        for level in range(int(levels.max(initial=0)) + 1):
            at, stride = _places(hashes[levels >= level], level)
            for probe in range(PROBES):
                bits[(at + np.uint64(probe) * stride) & np.uint64(len(bits) - 1)] = True
        return pa.table({"segment": [table["segment"][0].as_py()], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    lists = levels.select("hashes", "levels").mapInArrow(split, "segment long, hashes binary, levels binary")
    filled = lists.groupBy("segment").applyInArrow(fill, "segment long, bits binary")
    return filled.withColumn("group", F.floor(F.col("segment") / (per_group or n_segments)).cast("int")), n_segments


def _collect_segments(filled: DataFrame, first: int, end: int) -> np.ndarray:
    segments = np.zeros((end - first, SEGMENT_BYTES), np.uint8)
    for row in filled.select("segment", "bits").toLocalIterator():
        segments[row["segment"] - first] = np.frombuffer(row["bits"], np.uint8)
    return segments


def _gains(found: np.ndarray, before: np.ndarray, most: np.ndarray, scale: float) -> np.ndarray:
    """What pairs add to the log10 probabilities of their second tokens, given the counts of both tokens."""
    return np.log10(1 - PAIR_SHARE + PAIR_SHARE * np.minimum(found, before) / before * scale / (most + SMOOTHING))


# A pair that a later part of the filter answers for, with the counts of its tokens.
_ASKED = np.dtype([("pair", np.uint64), ("before", np.float32), ("most", np.float32)])


def _answer(part: Broadcast, n_segments: int, first: int, scale: float):
    """The gains of (doc_id, row, asked) rows from one part of the pairs' filter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = CountFilter(part.value, n_segments, first)
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                packed = batch.column(2).to_pylist()
                asked = np.frombuffer(b"".join(packed), _ASKED)
                gains = _gains(pairs.counts(asked["pair"]), asked["before"].astype(float), asked["most"].astype(float), scale)
                ends = np.cumsum([len(p) // _ASKED.itemsize for p in packed])
                sums = np.add.reduceat(gains, np.append(0, ends[:-1]))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sums)], names=["doc_id", "row", "gain"])

    return run


def score_texts(docs: DataFrame, is_training: Column, filter_mb: float = FILTER_MB) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of every text.

    The model learns from the rows where ``is_training`` holds. ``base_score`` is the
    log10 probability of the text under smoothed counts of single tokens, exact for
    every word; ``score`` mixes in what the token before tells about each token.
    n_known counts tokens seen in training. A null or empty text is its end token
    alone. Repeated rows are scored one by one; an empty table gives an empty
    result; with nothing to learn from, every token has the same probability.
    ``filter_mb`` bounds the part of the pairs' filter that a task holds at a time.
    """
    context = docs.sparkSession.sparkContext
    train = docs.where(is_training)
    words = materialise(count_words(train), "word-counts")
    total, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    scale = total + SMOOTHING * (distinct + 1)
    frequent = words.where(F.col("count") >= max(2.0, FREQUENT_SHARE * total))
    common = context.broadcast({bytes(r["word"]): r["count"] for r in frequent.toLocalIterator()})
    # Written first: two Python steps in one stage would start a second worker per task, and every worker loads the filters later.
    levels = materialise(_word_levels(words.where(F.col("count") < FREQUENT_SHARE * total)), "word-levels")
    filled, n_words = _fill_segments(levels)
    word_segments = context.broadcast(_collect_segments(filled, 0, n_words))
    per_group = max(1, int(filter_mb * 2**20) // SEGMENT_BYTES)
    levels = materialise(_pair_levels(train, max(LEAST_PARTS, 1 << (total // PAIRS_PER_PART).bit_length())), "pair-levels")
    filled, n_pairs = _fill_segments(levels, per_group)
    filled, groups = materialise(filled, "pair-filter", "group"), -(-n_pairs // per_group)

    def send(group: int) -> Broadcast:
        first = group * per_group
        return context.broadcast(_collect_segments(filled.where(F.col("group") == group), first, min(first + per_group, n_pairs)))

    pair_segments = send(0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row with what frequent words and pairs give to a text, one for each of its rare words, and the pairs left to later groups."""
        rare_words, first_pairs = CountFilter(word_segments.value, n_words), CountFilter(pair_segments.value, n_pairs)
        memory = _Numbers(common.value)
        for batch in batches:
            types = (batch.schema.field(0).type, pa.int64(), pa.binary(), pa.int64(), pa.float64(), pa.int64(), pa.float64(), pa.int32(), pa.binary())
            rows = batch.column(1).to_numpy()
            for first, block in _in_blocks(batch.column(2)):
                numbers = memory.of(block)
                hashes, counts = memory.hashes[numbers], memory.counts[numbers]
                pairs = pair_hashes(np.concatenate([[memory.hashes[0]], hashes]))
                # At most this often: exact for frequent words, the next power of two for the others.
                most, rare = counts.astype(float), np.flatnonzero(counts == 0)
                most[rare] = np.maximum(4 * rare_words.counts(hashes[rare]), 1)
                before = np.append(float(max(memory.counts[0], 1)), most[:-1])
                group = _segment(pairs, n_pairs).astype(np.int64) // per_group
                now, gain = group == 0, np.zeros(len(pairs))
                gain[now] = _gains(first_pairs.counts(pairs[now]), before[now], most[now], scale)
                base = np.where(counts > 0, np.log10((counts + SMOOTHING) / scale), 0.0)
                lengths = np.array([len(text) for text in block])
                starts = np.cumsum(lengths) - lengths
                own = rows[first : first + len(block)]
                # No word starts with a space: these keys meet nothing and are spread evenly.
                whole = [batch.column(0).slice(first, len(block)), own, [b" %d" % r for r in own], lengths]
                whole += [np.add.reduceat(x, starts) for x in (base, (counts > 0).astype(np.int64), gain)]
                whole += [np.zeros(len(block), np.int32), pa.nulls(len(block), pa.binary())]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(whole, types)], names=names)
                texts = np.repeat(np.arange(len(block)), lengths)
                if groups > 1:
                    later = np.flatnonzero(group)
                    later = later[np.argsort(group[later], kind="stable")]
                    asked = np.empty(len(later), _ASKED)
                    asked["pair"], asked["before"], asked["most"] = pairs[later], before[later], most[later]
                    keys, cuts = np.unique(group[later] << 32 | texts[later], return_index=True)
                    text, ends = keys & 0xFFFFFFFF, np.append(cuts[1:], len(later))
                    some = [batch.column(0).take(pa.array(first + text)), pa.array(own[text]), *(pa.nulls(len(keys), t) for t in types[2:7])]
                    some += [pa.array((keys >> 32).astype(np.int32)), pa.array([asked[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary())]
                    yield pa.RecordBatch.from_arrays(some, names=names)
                keys, n = np.unique(texts[rare] << 32 | numbers[rare], return_counts=True)
                text, word = keys >> 32, [memory.words[i] for i in (keys & 0xFFFFFFFF).tolist()]
                some = [batch.column(0).take(pa.array(first + text)), pa.array(own[text]), pa.array(word, pa.binary()), pa.array(n)]
                some += [*(pa.nulls(len(n), t) for t in types[4:7]), pa.array(np.zeros(len(n), np.int32)), pa.nulls(len(n), pa.binary())]
                yield pa.RecordBatch.from_arrays(some, names=names)

    names = ["doc_id", "row", "word", "n", "base", "known", "gain", "group", "asked"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), utf8().alias("text"))
    parts = texts.mapInArrow(
        score, f"doc_id {kind}, row long, word binary, n long, base double, known long, gain double, group int, asked binary"
    )
    if groups > 1:
        written = materialise(parts, "text-parts", "group")
        parts = written.where("group = 0")
        for group in range(1, groups):
            part = send(group)
            asked = written.where(F.col("group") == group).select("doc_id", "row", "asked")
            answers = asked.mapInArrow(_answer(part, n_pairs, group * per_group, scale), f"doc_id {kind}, row long, gain double")
            key = F.concat(F.lit(" "), F.col("row").cast("string")).cast("binary")
            parts = parts.unionByName(materialise(answers, "pair-gains").withColumn("word", key), allowMissingColumns=True)
            part.destroy()
    parts = parts.drop("group", "asked")
    rare_base = F.col("n") * F.log10((F.coalesce("count", F.lit(0)) + SMOOTHING) / scale)
    sums = parts.join(words, "word", "left").groupBy("row", "doc_id").agg(
        F.sum(F.when(F.col("gain").isNotNull(), F.col("n"))).alias("n_tokens"),
        F.sum(F.coalesce("known", F.when(F.col("count") > 0, F.col("n")), F.lit(0))).alias("n_known"),
        F.sum(F.coalesce("base", rare_base)).alias("base_score"),
        F.sum("gain").alias("gain"),
    )
    return sums.select(
        "doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score",
        (F.col("base_score") + F.col("gain")).alias("score"),
    )
