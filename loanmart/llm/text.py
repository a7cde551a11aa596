"""Helpers that the corpus operators share: word rules and intermediate tables."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanmart.session import workspace

# A word is a run of characters other than the six ASCII white-space characters.
# ``bytes.split()`` cuts UTF-8 at exactly these, and ``bytes.lower()`` lower-cases
# exactly A-Z, so tasks can work on the bytes without decoding them.
SPACE_CLASS = r"\x20\x09-\x0D"


def utf8(column: str = "text") -> Column:
    """The text as UTF-8 bytes; a null text counts as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def materialise(df: DataFrame, name: str, *by: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared working folder and read it back.

    Cuts the lineage: later steps restart from the written files when an
    executor is lost, and a result used twice is computed once. Rows are laid out by
    the columns ``by``, so that those of one value can be read alone.
    """
    path = workspace(df.sparkSession, name)
    df.write.partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sample_labels(labels: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` labels, those with the smallest hashes of doc_id, so the same ones on every run.

    Hashes beyond the share that is needed, with some room for chance, never leave their tasks.
    """
    share = min(1.0, (rows + 6 * rows**0.5) / max(1, labels.count()))
    few = labels.where(F.xxhash64("doc_id") <= F.lit(int(2**64 * share) - 2**63 - 1))
    return few.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)


# Characters from which a text is worked on in chunks by several tasks.
CHUNK_CHARS = 65_536


def split_long_texts(docs: DataFrame, chunk_chars: int = CHUNK_CHARS) -> tuple[DataFrame, DataFrame]:
    """(doc_id, text) rows up to one chunk long, and (row, doc_id, text) of the longer ones.

    Null texts count as empty. The long rows are written out so that their number
    ``row`` stays the same wherever they are read.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    long = texts.where(F.length("text") > chunk_chars).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return texts.where(F.length("text") <= chunk_chars), materialise(long, "long-texts")


def deal_chunks(long: DataFrame, chunk_chars: int = CHUNK_CHARS, overlap: int = 0) -> DataFrame:
    """Cut long texts into (row, number, start, last, chunk), dealt over all tasks.

    Every chunk reaches ``overlap`` characters into both neighbours.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                for number, at in enumerate(range(0, len(text), chunk_chars)):
                    start, end = max(0, at - overlap), at + chunk_chars + overlap
                    piece = {"row": row, "number": number, "start": start, "last": at + chunk_chars >= len(text)}
                    yield pa.RecordBatch.from_pylist([piece | {"chunk": text[start:end]}], _CHUNK_FIELDS)

    chunks = long.select("row", "text").mapInArrow(cut, "row long, number long, start long, last boolean, chunk string")
    return chunks.repartition("row", "number")


_CHUNK_FIELDS = pa.schema(
    [("row", pa.int64()), ("number", pa.int64()), ("start", pa.int64()), ("last", pa.bool_()), ("chunk", pa.string())]
)
