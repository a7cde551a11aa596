"""Ready-made corpus jobs: each takes (spark, folder) and returns one row per document.

The folder holds ``documents.parquet`` and, for the jobs that learn from labels,
``labels.parquet``. Tokenizer files are read from the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanmart.llm.byte_bpe import encode_texts
from loanmart.llm.exact_dedup import exact_dedup
from loanmart.llm.language_model import score_texts
from loanmart.llm.line_rules import apply_line_rules
from loanmart.llm.near_dedup import near_duplicates
from loanmart.llm.quality_classifier import score_quality
from loanmart.llm.secret_scan import find_secrets
from loanmart.llm.source_mixing import mix_sources
from loanmart.llm.token_alignment import align_tokenizers
from loanmart.llm.token_counts import count_tokens
from loanmart.llm.toxicity import fit_toxicity, score_toxicity
from loanmart.llm.vector_search import nearest_vectors

CONTEXT_TOKENS = 2048
SOURCE_WEIGHTS = [3, 1, 2]


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups by four-word shingles at a similarity of 0.8."""
    return near_duplicates(documents(spark, folder), shingle_words=4, percent=80)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and whether it overflows a context of 2,048 tokens."""
    counts = count_tokens(documents(spark, folder), tokenizer_file("word_bpe_49k.json").decode())
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    decoded = encode_texts(documents(spark, folder), tokenizer_file("byte_bpe_50k.tiktoken"), decode=True)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Exact-duplicate groups; equal texts keep the document with the smallest id."""
    found = exact_dedup(documents(spark, folder))
    return found.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document gives to a mix of 150% of the corpus, its sources weighing 3, 1, 2 in turn."""
    return mix_sources(documents(spark, folder), SOURCE_WEIGHTS, share=1.5, passes=2)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    return score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out))).withColumn("held_out", held_out)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model of nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    docs = documents(spark, folder)
    return score_texts(docs, ~held_out).withColumn("held_out", held_out)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets, with counts and a digest of the known forms."""
    found = find_secrets(documents(spark, folder))
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id", of("assign"), of("access"), of("hex"), of("entropy"),
        F.sha2(written(known), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measures of every document and whether it stays once its host's boilerplate is removed."""
    return apply_line_rules(documents(spark, folder), host="source")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return score_quality(documents(spark, folder), labels.where(~held_out)).withColumn("held_out", held_out)


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary overlap in every document."""
    aligned = align_tokenizers(documents(spark, folder), tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches, among all embeddings, of every fiftieth one."""
    return nearest_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0, k=5)
