"""Document quality from the text and from the site it comes from.

A logistic model of surface measures judges each text by itself. Sites add what is
known about their other documents: labelled ones are summed per host and per path, and
a hierarchy of Beta priors draws a host's rate towards the global one and a path's
towards its host's, the more the fewer labels it has. How strongly is learnt from the
labels too: the less sites differ, the more a prior is worth. Text and site combine as log-odds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanmart.llm.text import materialise, sample_labels
from loanmart.llm.text_stats import measure

SAMPLE_ROWS = 50_000  # labelled rows that the text model is fitted on, at most
# Bounds of what a prior is worth in labels: how many a site needs to count as much as the level above it.
LEAST_PRIOR, MOST_PRIOR = 1.0, 1_000.0
RIDGE = 0.01


def text_features(text: str) -> list[float]:
    """A constant and surface measures of a text as shares of its words or characters."""
    n_words, chars, symbols, dup_lines, repeats = measure(text)
    words, length = max(1, n_words), max(1, chars)
    letters = sum(map(str.isalpha, text)) / length
    capitals = sum(map(str.isupper, text)) / length
    return [
        1.0, np.log1p(n_words), chars / words / 10, symbols / length, np.sqrt(symbols / words), dup_lines / (text.count("\n") + 1),
        repeats / words, letters, capitals, len(set(text.split())) / words, text.count(".") / words, text.count("!") / words,
        float(n_words < 20),
    ]


def _fit(x: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Ridge logistic regression by Newton steps."""
    beta = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + RIDGE * np.eye(len(beta))
        step = np.linalg.solve(curve, x.T @ (good - p) - RIDGE * beta)
        beta += step * min(1.0, 3.0 / max(1e-9, np.abs(step).max()))
    return beta


def _with_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = [text_features(t.as_py()) for t in batch.columns[-1]]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(features, pa.list_(pa.float64()))], names=[*batch.schema.names[:-1], "features"]
        )


def _logit(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def prior_strength(sites: DataFrame, expected: Column) -> float:
    """How many labels the rates expected of the sites are worth, by the method of moments.

    ``sites`` has n labels a site with good ones among them. If sites only differed by chance,
    the squares of good - n * expected would add up to the sum of n * spread, where spread is expected *
    (1 - expected); what they exceed it by tells how much the sites themselves vary.
    """
    n, spread = F.col("n"), expected * (1 - expected)
    squares, chance, room = sites.agg(
        F.sum((F.col("good") - n * expected) ** 2), F.sum(n * spread), F.sum(n * (n - 1) * spread)
    ).first()
    excess = (squares or 0.0) - (chance or 0.0)
    return MOST_PRIOR if excess <= 0 else float(np.clip((room or 0.0) / excess - 1, LEAST_PRIOR, MOST_PRIOR))


def score_quality(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang") -> DataFrame:
    """doc_id, text_score, site_rate, score (0 to 1) and kept (score of 0.5 or more) of every document.

    ``labels`` has doc_id and quality (0 or 1; rows with null are left out) and should
    hold only what may be learnt from. ``host`` and ``path`` name the columns of the
    site; null is a site of its own. A null text counts as empty, repeated rows are
    scored one by one, an empty table gives an empty result, extra columns are
    ignored, and without labels of both kinds every score is 0.5.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    site = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit(""))
    texts = docs.select("doc_id", site(host).alias("host"), site(path).alias("path"), F.coalesce("text", F.lit("")).alias("text"))
    rows = materialise(texts.mapInArrow(_with_features, f"doc_id {kind}, host string, path string, features array<double>"), "text-features")
    known = rows.join(labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("good")), "doc_id")
    sample = sample_labels(known, SAMPLE_ROWS).select("features", "good").toPandas()
    good = sample["good"].to_numpy(float)
    if not 0 < good.sum() < len(good):
        half = F.lit(0.5)
        return rows.select("doc_id", half.alias("text_score"), half.alias("site_rate"), half.alias("score"), F.lit(True).alias("kept"))
    beta = _fit(np.array(sample["features"].tolist()), good)

    # Sums per path; hosts are the sums of their paths.
    paths = materialise(known.groupBy("host", "path").agg(F.sum("good").alias("good"), F.count(F.lit(1)).alias("n")), "site-labels")
    all_good, all_n = paths.agg(F.sum("good"), F.sum("n")).first()
    overall = float(np.clip(all_good / all_n, 1e-3, 1 - 1e-3))
    hosts = paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    strength = prior_strength(hosts, F.lit(overall))
    hosts = hosts.select("host", ((F.col("good") + strength * overall) / (F.col("n") + strength)).alias("host_rate"))
    within = paths.join(hosts, "host")
    strength = prior_strength(within, F.col("host_rate"))
    path_rates = within.select("host", "path", ((F.col("good") + strength * F.col("host_rate")) / (F.col("n") + strength)).alias("path_rate"))
    rate = F.coalesce("path_rate", "host_rate", F.lit(overall))
    text_odds = F.aggregate(
        F.zip_with("features", F.array(*[F.lit(float(b)) for b in beta]), lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b
    )
    chance = lambda odds: 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), odds))))
    scored = (
        rows.join(hosts, "host", "left").join(path_rates, ["host", "path"], "left")
        .select("doc_id", text_odds.alias("odds"), rate.alias("site_rate"))
    )
    score = chance(F.col("odds") + _logit(F.col("site_rate")) - _logit(F.lit(overall)))
    return scored.select("doc_id", chance(F.col("odds")).alias("text_score"), "site_rate", score.alias("score"), (score >= 0.5).alias("kept"))
