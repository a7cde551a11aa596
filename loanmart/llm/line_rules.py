"""Quality rules with line frequencies across documents.

Boilerplate is what many documents of a host share. Every line is normalised and
hashed, and the documents that have it are counted per host. A line above the limit is
removed from all of the host's documents but that of the smallest doc_id, and a document that keeps
too few of its words is rejected. Short documents and those that repeat themselves fail
before. What is left is judged by all rules: its length, repeated passages and lines,
symbols and word lengths. So a menu that a host shares doesn't count against a page, nor
does it make up for a lack of text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanmart.llm.text import materialise
from loanmart.llm.text_stats import MEASURES, measure_lines

LEAST_WORDS = 10
MOST_REPEATED = 20  # percent of words in repeated passages
# A line is boilerplate in more than this share of a host's documents, and in more than this many.
LINE_SHARE, LINE_DOCUMENTS = 0.02, 20
# A line of at least this many words isn't written twice by chance: in more than this many documents it is boilerplate on any host.
LONG_LINE, LONG_LINE_DOCUMENTS = 10, 1000
LEAST_LEFT = 0.3  # share of words that must remain
MOST_SYMBOLS = 30  # per 100 words; lists with a mark before each item have less, menus and markup more
MOST_SAME_LINES = 30  # percent of lines that are equal to an earlier one
SHORTEST_WORDS, LONGEST_WORDS = 3, 10  # mean characters

_LOOSE = re.compile(r"[\W_]+")
_DIGITS = re.compile(r"\d+")
# Thai to Khmer, kana and Chinese characters: written without spaces, so runs of them aren't words.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")

# What is summed up per line of a text: its MEASURES and the number of lines that have a word.
SUMS = (*MEASURES, "n_lines")


def line_hash(line: str) -> int | None:
    """Hash of a line's letters in lower case, numbers alike; None if it has no letter or digit."""
    normal = _DIGITS.sub("0", _LOOSE.sub(" ", line.lower()).strip())
    return xxhash.xxh3_64_intdigest(normal.encode()) - 2**63 if normal else None


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SUMS of each text and of each of its distinct lines, and whether it has spaces between words."""
    for batch in batches:
        totals, spaced, hashes, parts = [], [], [], []
        for text in batch.columns[-1]:
            text = text.as_py()
            total, lines = [0] * len(SUMS), {}
            for line, adds in measure_lines(text):
                total = [a + b for a, b in zip(total, (*adds, 1))]
                if (key := line_hash(line)) is not None:
                    lines[key] = [a + b for a, b in zip(lines.get(key, [0] * len(SUMS)), (*adds, 1))]
            totals.append(total)
            spaced.append(text.isascii() or 2 * len(_UNSPACED.findall(text)) < total[MEASURES.index("word_chars")])
            hashes.append(list(lines))
            parts.append(list(lines.values()))
        longs = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [
                *batch.columns[:-1], *(pa.array([t[i] for t in totals], pa.int64()) for i in range(len(SUMS))),
                pa.array(spaced, pa.bool_()), pa.array(hashes, longs), pa.array(parts, pa.list_(longs)),
            ],
            names=[*batch.schema.names[:-1], *SUMS, "spaced", "lines", "line_sums"],
        )


def _fits(sums: dict[str, Column]) -> Column:
    """Whether a text with these SUMS passes every rule."""
    words = sums["n_words"]
    lengths = sums["word_chars"].between(SHORTEST_WORDS * words, LONGEST_WORDS * words)
    return (
        (words >= LEAST_WORDS) & (100 * sums["n_repeat_words"] <= MOST_REPEATED * words)
        & (100 * sums["n_symbols"] <= MOST_SYMBOLS * words) & (100 * sums["n_dup_lines"] <= MOST_SAME_LINES * sums["n_lines"])
        & (lengths | ~F.col("spaced"))
    )


def apply_line_rules(docs: DataFrame, host: str = "source", long_line_documents: int = LONG_LINE_DOCUMENTS) -> DataFrame:
    """doc_id, the measures of the text, base_failed, removed_words and kept.

    The measures are those of the whole text. What is left after the removal has those of
    the lines that stay, where passages repeated in the whole text count as repeated.

    ``host`` names the column whose documents share boilerplate; null is a host of its
    own. ``long_line_documents`` is how many documents may share a long line, however large
    their host. The result doesn't depend on how the rows are split. A null or empty text has no words and fails. Repeated rows count as
    documents of their own, an empty table gives an empty result, and extra columns
    are ignored.
    """
    texts = docs.select(
        "doc_id", F.col(host).cast("string").alias("host"), F.monotonically_increasing_id().alias("row"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    numbers = ", ".join(f"{m} long" for m in SUMS)
    measured = materialise(
        texts.mapInArrow(_measured, f"doc_id {kind}, host string, row long, {numbers}, spaced boolean, lines array<long>, line_sums array<array<long>>"),
        "measured-texts",
    )
    lines = measured.select("host", "doc_id", "row", F.explode(F.arrays_zip("lines", "line_sums")).alias("line")).select(
        F.coalesce(F.concat(F.lit("="), "host"), F.lit("")).alias("host"), "doc_id", "row",
        F.col("line.lines").alias("line"), *(F.col("line.line_sums")[i].alias(name) for i, name in enumerate(SUMS)),
    )
    sizes = measured.groupBy(F.coalesce(F.concat(F.lit("="), "host"), F.lit("")).alias("host")).agg(F.count(F.lit(1)).alias("documents"))
    common = (
        lines.groupBy("host", "line").agg(
            F.count(F.lit(1)).alias("n"), F.min("n_words").alias("words"), F.min(F.struct("doc_id", "row"))["row"].alias("first")
        )
        .where((F.col("n") > LINE_DOCUMENTS) | (F.col("n") > long_line_documents)).join(sizes, "host")
        .where(((F.col("n") > LINE_DOCUMENTS) & (F.col("n") > LINE_SHARE * F.col("documents")))
               | ((F.col("words") >= LONG_LINE) & (F.col("n") > long_line_documents)))
    )
    removed = (
        lines.drop("doc_id").join(common.select("host", "line", "first"), ["host", "line"]).where(F.col("row") != F.col("first"))
        .groupBy("row").agg(*(F.sum(name).alias(f"removed_{name}") for name in SUMS))
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    gone = {name: F.coalesce(f"removed_{name}", F.lit(0)) for name in SUMS}
    left = {name: F.col(name) - gone[name] for name in SUMS}
    return measured.join(removed, "row", "left").select(
        "doc_id", *MEASURES, failed.alias("base_failed"), gone["n_words"].alias("removed_words"),
        (~failed & (left["n_words"] >= LEAST_LEFT * F.col("n_words")) & _fits(left)).alias("kept"),
    )
