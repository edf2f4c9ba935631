"""Document quality by regularised quadratic discriminant analysis.

Each class of labelled documents is a Gaussian over transformed statistics of
their texts. Its covariance is shrunk towards the pooled one and towards a
sphere. A document's score is the probability of the good class, from the two
log densities: Mahalanobis distances by way of Cholesky factors that are
computed once, when the model is fitted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstream.llm import text_statistics as stats
from ledgerstream.llm.staging import staged

FEATURES = ["log_words", "log_word_length", "log_line_words", "distinct_words", "symbols", "capitals", "exclamations", "digits"]


def document_features(docs: DataFrame) -> DataFrame:
    """doc_id and one double for each of ``FEATURES``; null and empty texts count as having no words."""
    def share(part: Column) -> Column:
        # Added characters, here and in the word length, keep the chance values of short texts near the usual.
        return F.sqrt(part / (F.col("chars") + 40))

    text, words = F.col("text"), F.col("words")
    counted = docs.select("doc_id", "text", stats.words(text).alias("words")).select(
        "doc_id", F.size(words).alias("n"), stats.word_characters(words).alias("chars"), F.size(F.array_distinct(words)).alias("distinct"),
        stats.matches(text, "\n+").alias("breaks"), stats.matches(text, stats.SYMBOLS).alias("marks"),
        stats.matches(text, r"\p{Lu}+").alias("upper"), stats.matches(text, "!+").alias("calls"), stats.matches(text, "[0-9]+").alias("figures"))
    n = F.greatest("n", F.lit(1))
    return counted.select(
        "doc_id", F.log1p("n").alias("log_words"), F.log((F.col("chars") + 60) / (n + 10)).alias("log_word_length"),
        F.log1p(n / (F.col("breaks") + 1)).alias("log_line_words"), (F.log1p("distinct") - F.log1p("n")).alias("distinct_words"),
        share(F.col("marks")).alias("symbols"), share(F.col("upper")).alias("capitals"), share(F.col("calls")).alias("exclamations"),
        share(F.col("figures")).alias("digits"))


@dataclass(frozen=True)
class Gaussian:
    """One class: its log share of the labelled rows, its mean and the inverse Cholesky factor of its covariance."""

    log_share: float
    mean: np.ndarray
    inverse_factor: np.ndarray

    def log_density(self, features: list[Column]) -> Column:
        """Up to a constant that all classes share."""
        centred = [x - float(m) for x, m in zip(features, self.mean, strict=True)]
        distance = F.lit(0.0)
        for i, row in enumerate(self.inverse_factor):
            part = sum((float(w) * c for w, c in zip(row[: i + 1], centred, strict=False)), F.lit(0.0))
            distance = distance + part * part
        return F.lit(self.log_share + float(np.log(np.diag(self.inverse_factor)).sum())) - distance / 2


def fit(labelled: DataFrame, towards_pooled: float = 0.1, towards_sphere: float = 0.02) -> dict[int, Gaussian]:
    """Class models from all rows of ``labelled(quality, <features>)``; one aggregate gathers their sums and products."""
    d = len(FEATURES)
    products = [F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])) for i in range(d) for j in range(i + 1)]
    sums = labelled.where("quality in (0, 1)").groupBy("quality").agg(F.count("*"), *map(F.sum, FEATURES), *products).collect()
    scatter, size, mean = {}, {}, {}
    for quality, n, *rest in sums:
        moment = np.zeros((d, d))
        moment[np.tril_indices(d)] = rest[d:]
        moment = moment + np.tril(moment, -1).T
        size[quality], mean[quality] = n, np.array(rest[:d]) / n
        scatter[quality] = moment - n * np.outer(mean[quality], mean[quality])
    if len(size) < 2:
        return {}
    total = sum(size.values())
    pooled = sum(scatter.values()) / total
    scale = np.sqrt(np.diag(pooled) + 1e-6)
    models = {}
    for quality, n in size.items():
        own = ((1 - towards_pooled) * scatter[quality] / n + towards_pooled * pooled) / np.outer(scale, scale)
        own = (1 - towards_sphere) * own + towards_sphere * (np.trace(own) / d + 1e-6) * np.eye(d)
        models[quality] = Gaussian(float(np.log(n / total)), mean[quality], np.linalg.inv(np.linalg.cholesky(own)) / scale)
    return models


def score(features: DataFrame, models: dict[int, Gaussian]) -> Column:
    """Probability of the good class; 0.5 if the labels lacked a class."""
    if not models:
        return F.lit(0.5)
    columns = [features[f] for f in FEATURES]
    return 1 / (1 + F.exp(F.least(models[0].log_density(columns) - models[1].log_density(columns), F.lit(700.0))))


def score_documents(docs: DataFrame, labels: DataFrame, held_out: Column, cutoff: float = 0.3) -> DataFrame:
    """doc_id, held_out, score and predicted for every row of ``docs(doc_id, text)``.

    The models learn from the rows of ``labels(doc_id, quality)`` whose
    document is not held out. ``held_out`` is an expression over doc_id.
    """
    features = staged(document_features(docs).withColumn("held_out", F.coalesce(held_out, F.lit(False))), "document_features")
    known = labels.select("doc_id", "quality").where("doc_id is not null")
    models = fit(features.where("not held_out").join(known, "doc_id"))
    return (features.select("doc_id", "held_out", score(features, models).alias("score"))
            .withColumn("predicted", (F.col("score") >= cutoff).cast("int")))


def scored_documents(spark, sf_dir: str) -> DataFrame:
    """Quality scores of all documents in the folder ``sf_dir``; a fifth of the ids is held out."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    return score_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"), fold == 0)
