"""Mix sources to target weights with a low-discrepancy schedule over token blocks.

Each source's documents are laid end to end in a shuffled order and cut into
blocks of equal token counts. The schedule walks the van der Corput sequence: its
points, mapped through the cumulative block counts of the sources, name the source
of each slot, so every stretch of the mix holds the sources in their shares. A
slot's rank within its source names the block it takes; ranks beyond the last
block start the source again, up to the allowed number of passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanmart.llm.text import SPACE_CLASS, materialise

# Tokens per block: a source's share is met to less than one token, as its last slot is cut short.
BLOCK_TOKENS = 4096
# Documents per stretch whose running token counts are formed in one task.
STRETCH_DOCS = 20_000


def word_count(text: Column) -> Column:
    """Words of the text, 0 for null: letters of its outline in which each word is one letter."""
    outline = F.regexp_replace(F.coalesce(text, F.lit("")), f"[^{SPACE_CLASS}]+", "w")
    return F.length(F.regexp_replace(outline, f"[{SPACE_CLASS}]+", "")).cast("long")


def source_targets(sizes: DataFrame, share: float, passes: int) -> DataFrame:
    """Tokens each source gives: ``share`` of all tokens by weight, at most ``passes`` times the source.

    ``sizes`` has source, weight and source_size. What a full source can't take goes
    to the others by weight until none is above its limit. Sources sorted by limit
    per weight fill up in that order, so one running sum finds the level at which
    the open ones meet the total.
    """
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    fill = F.col("limit") / F.col("weight")
    before = Window.partitionBy().orderBy(fill, "source").rowsBetween(Window.unboundedPreceding, -1)
    limits = sizes.withColumn("limit", F.col("source_size") * F.lit(float(passes)))
    levels = limits.select(
        "*",
        (F.sum("source_size").over(everything) * F.lit(share)).alias("total"),
        F.coalesce(F.sum("limit").over(before), F.lit(0.0)).alias("full"),
        (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))).alias("open_weight"),
    ).withColumn("level", (F.col("total") - F.col("full")) / F.col("open_weight"))
    # The first source whose limit lies above its level, and all after it, share at that level.
    first_open = F.min(F.when(fill >= F.col("level"), F.struct(fill.alias("fill"), "source", "level"))).over(everything)
    return levels.withColumn("at", first_open["level"]).select(
        "source", "weight", "source_size",
        F.coalesce(F.least(F.col("limit"), F.col("weight") * F.col("at")), F.col("limit")).alias("target"),
    )


def _laid_out(docs: DataFrame, seed: int) -> DataFrame:
    """Add each document's first token position within its shuffled source.

    A source is shuffled by a hash and cut into stretches of it, so that running
    sums need neither a whole source in one task nor a sort of all its rows.
    """
    stretches = max(1, -(-docs.count() // STRETCH_DOCS))
    shuffled = docs.withColumn("order", F.xxhash64("doc_id", F.lit(seed))).withColumn(
        "stretch", F.floor((F.col("order") / F.lit(2.0**64) + 0.5) * stretches)
    )
    ahead = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        shuffled.groupBy("source", "stretch").agg(F.sum("size").alias("tokens"))
        .select("source", "stretch", F.coalesce(F.sum("tokens").over(ahead), F.lit(0)).alias("stretch_start"))
    )
    within = Window.partitionBy("source", "stretch").orderBy("order", "doc_id", "size", "row").rowsBetween(
        Window.unboundedPreceding, -1
    )
    placed = shuffled.withColumn("offset", F.coalesce(F.sum("size").over(within), F.lit(0)))
    same = placed["source"].eqNullSafe(starts["source"]) & (placed["stretch"] == starts["stretch"])
    return placed.join(starts, same).select(
        placed["doc_id"], placed["source"], "size", "row", (F.col("stretch_start") + F.col("offset")).alias("start")
    )


def schedule(targets: DataFrame, block_tokens: int) -> DataFrame:
    """The slots of the mix: position, source, rank within the source and tokens to take.

    The first 2^k points of the van der Corput sequence are the multiples of 2^-k in
    bit-reversed order. A source owns as many neighbouring multiples as it needs
    slots, so it gets exactly those, spread evenly over the positions; the points
    left over at the end name no source and are skipped.
    """
    spark = targets.sparkSession
    order = Window.partitionBy().orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    needed = (
        targets.withColumn("slots", F.ceil(F.round("target") / block_tokens)).where("slots > 0")
        .withColumn("upto", F.sum("slots").over(order))
    )
    total = needed.agg(F.max("upto")).first()[0] or 0
    bits = max(1, int(total - 1).bit_length()) if total else 1
    # Points meet their source in cells of 1,024 points, so no source list is broadcast.
    cells = needed.select(
        "source", "target", (F.col("upto") - F.col("slots")).alias("first"), "upto",
        F.explode(F.sequence(F.floor((F.col("upto") - F.col("slots")) / 1024), F.floor((F.col("upto") - 1) / 1024))).alias("cell"),
    )
    points = spark.range(2**bits).select(
        F.col("id").alias("position"),
        F.conv(F.reverse(F.lpad(F.bin("id"), bits, "0")), 2, 10).cast("long").alias("point"),
    ).withColumn("cell", F.floor(F.col("point") / 1024))
    rank = F.col("point") - F.col("first")
    return points.join(cells, "cell").where("point >= first and point < upto").select(
        "position", "source", rank.alias("rank"),
        F.least(F.lit(block_tokens), F.round("target").cast("long") - rank * block_tokens).alias("tokens"),
    )


def mix_sources(
    docs: DataFrame,
    weights: list[float],
    share: float = 1.5,
    passes: int = 2,
    block_tokens: int = BLOCK_TOKENS,
    seed: int = 7,
) -> DataFrame:
    """How much of every document a mix takes: doc_id, source, size, source_size, target, taken, first_position.

    The sources, by code point and null last, weigh ``weights``, repeating. ``taken``
    counts tokens with repeats and ``first_position`` is the document's first slot in
    the mix (null if it isn't taken). Reruns agree: the shuffle depends only on
    doc_id and ``seed``. Texts that are null or empty have size 0 and are never
    taken; repeated rows count as documents of their own; an empty table gives an
    empty result.
    """
    rows = materialise(
        docs.select(F.col("doc_id"), F.col("source"), word_count(F.col("text")).alias("size"))
        .withColumn("row", F.monotonically_increasing_id()),
        "document-sizes",
    )
    by_name = Window.partitionBy().orderBy(F.col("source").asc_nulls_last())
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    sizes = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (number + 1).cast("int")))
    targets = materialise(source_targets(sizes, share, passes), "source-targets")

    # A pass over a source of s tokens is s long: slot ranks continue across passes.
    slots = schedule(targets, block_tokens).select("position", F.col("source").alias("slot_source"), "rank", "tokens")
    laid = _laid_out(rows, seed)
    same = laid["source"].eqNullSafe(targets["source"])
    placed = laid.join(targets.select("source", "source_size", "target"), same).drop(targets["source"])
    visits = placed.where("size > 0").select(
        "row", "source", "size", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))).alias("pass"), "start", "source_size"
    ).withColumn("from", F.col("start") + F.col("pass") * F.col("source_size")).withColumn("to", F.col("from") + F.col("size"))
    pieces = visits.select(
        "row", "source", "from", "to",
        F.explode(F.sequence(F.floor(F.col("from") / block_tokens), F.floor((F.col("to") - 1) / block_tokens))).alias("block"),
    )
    at = F.col("block") * block_tokens
    overlap = F.greatest(F.lit(0), F.least(F.col("to"), at + F.col("tokens")) - F.greatest(F.col("from"), at))
    taken = (
        pieces.join(slots, pieces["source"].eqNullSafe(slots["slot_source"]) & (F.col("block") == F.col("rank")))
        .withColumn("part", overlap).where("part > 0")
        .groupBy("row").agg(F.sum("part").alias("taken"), F.min("position").alias("first_position"))
    )
    return placed.join(taken, "row", "left").select(
        "doc_id", "source", "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_position",
    )
