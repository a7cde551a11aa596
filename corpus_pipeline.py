"""Prepare a documents table for training a language model, stage by stage.

``run(spark, folder)`` applies the STAGES to ``documents.parquet`` of a delivery folder.
Every stage takes what its predecessor kept and is written out before the next one
starts, so a failed run can go on from the last finished stage. All but the last return
the columns of the documents table, extra ones included.

Decisions are applied to single rows, even where a doc_id is missing or repeated. An empty table stays empty in every stage.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanmart.llm.byte_bpe import encode_texts
from loanmart.llm.exact_dedup import exact_dedup
from loanmart.llm.near_dedup import near_duplicates
from loanmart.llm.queries import SOURCE_WEIGHTS, documents, tokenizer_file
from loanmart.llm.source_mixing import mix_sources
from loanmart.llm.text import materialise
from loanmart.llm.toxicity import fit_toxicity, score_toxicity


def _numbered(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(row, doc) with every document as one value, and the same rows for an operator: the row as doc_id, text and source.

    A row is named by its file and its place there, a name that outlives lost executors.
    Documents that aren't read from files are written first.
    """
    try:
        place = docs.metadataColumn("_metadata")
        rows = docs.select(F.xxhash64(place["file_path"], place["row_index"]).alias("row"), F.struct("*").alias("doc"))
    except AnalysisException:
        return _numbered(materialise(docs, "documents"))
    return rows, rows.select(F.col("row").alias("doc_id"), "doc.text", "doc.source")


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose row isn't in ``dropped``, which grows with the corpus and is never broadcast."""
    return rows.join(dropped.select(F.col("doc_id").alias("row")).hint("merge"), "row", "left_anti").select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, learnt from all labelled documents, doesn't reject."""
    model = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = score_toxicity(docs.select(F.struct("*").alias("doc_id"), "text"), model)
    return scored.where("predicted = 0").select("doc_id.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each text."""
    rows, texts = _numbered(docs)
    return _without(rows, exact_dedup(texts).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    rows, texts = _numbered(docs)
    return _without(rows, near_duplicates(texts).where("not kept"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them, up to twice; one that is cut counts if half of it is taken.

    Documents without words take no room in the mix and leave here.
    """
    rows, texts = _numbered(docs)
    times = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int").alias("times")
    taken = mix_sources(texts, SOURCE_WEIGHTS).where("size > 0").select(F.col("doc_id").alias("row"), times)
    chosen = rows.join(taken.where("times > 0").hint("merge"), "row")
    return chosen.select("doc", F.explode(F.sequence(F.lit(1), "times"))).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, token ids and the text decoded from them again."""
    decoded = encode_texts(docs, tokenizer_file("byte_bpe_50k.tiktoken"), decode=True)
    return decoded.select("doc_id", "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("source mixing", mix),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The encoded corpus: what is left of the folder's documents after all stages."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
