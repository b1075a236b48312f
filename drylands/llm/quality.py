"""Classify documents by quality: evidence in the text, weighed with what is known of its host and path.

A logistic regression on the form of a text gives each document's evidence.
The mean quality of hosts, and of paths on them, is estimated from that
evidence by empirical Bayes: a site with few documents is drawn towards the
level above it, as far as sites differ at all.  Both combine to a posterior.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drylands.llm.common import bounded_sample, broadcast_if_small, in_small_batches, materialise, read_table

#: Labelled documents that the classifier is fitted on at most, about.
SAMPLE = 20_000
#: A document is kept if its posterior of good quality reaches this.
KEEP = 0.5


def features(text: str | None) -> list[float]:
    """How a text is written, whatever its language: ten shares and logarithms.  Null is read as empty."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    n, count = max(1, len(data)), max(1, len(words))
    hist = np.bincount(np.frombuffer(data, np.uint8), minlength=128)
    upper, lower, digits = hist[65:91].sum(), hist[97:123].sum(), hist[48:58].sum()
    marks = hist[33:48].sum() + hist[58:65].sum() + hist[91:97].sum() + hist[123:127].sum()
    lines = [line for line in data.split(b"\n") if line]
    again = sum(map(bytes.__eq__, words[1:], words))
    return [float(np.log1p(len(words))), float(upper / max(1, upper + lower)), float(digits / n), float(marks / n),
            float(hist[124] / count), again / count, len(set(words)) / count ** 0.8,
            1 - len(set(lines)) / max(1, len(lines)), n / count / 10,
            float((hist[33] + hist[35] + hist[36] + hist[37] + hist[38] + hist[42]) / count)]


@dataclass
class Classifier:
    """Logistic regression on standardised features and their squares."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    base_rate: float

    def design(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -6, 6)
        return np.hstack((np.ones((len(z), 1)), z, z * z / 6))

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.design(x) @ self.weights, -12, 12)))


def fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> Classifier:
    """Newton steps on the penalised likelihood; without examples every text gets the same odds."""
    if not len(y):
        return Classifier(np.zeros(10), np.ones(10), np.zeros(21), 0.5)
    model = Classifier(x.mean(0), x.std(0) + 1e-6, np.zeros(2 * x.shape[1] + 1), float(np.clip(y.mean(), 0.01, 0.99)))
    design, penalty = model.design(x), ridge * np.eye(2 * x.shape[1] + 1)
    for _ in range(15):
        p = 1 / (1 + np.exp(-np.clip(design @ model.weights, -12, 12)))
        gradient = design.T @ (y - p) - penalty @ model.weights
        curve = (design * (p * (1 - p) + 1e-6)[:, None]).T @ design + penalty
        model.weights = model.weights + np.linalg.solve(curve, gradient)
    return model


def train_on(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", sample: int = SAMPLE) -> Classifier:
    """Fit on about ``sample`` labelled documents; ``labels`` has the key and ``quality``, 1 or 0."""
    described = F.pandas_udf(lambda t: t.map(features), "array<double>")
    labels = bounded_sample(labels.where("quality is not null").select(key, "quality"), key, sample)
    rows = in_small_batches(docs).select(key, text).join(broadcast_if_small(labels), key).select(described(text).alias("x"), "quality").collect()
    return fit(np.array([r.x for r in rows]).reshape(-1, 10), np.array([r.quality for r in rows], float))


def evidence(text: Column, model: Classifier) -> Column:
    """The classifier's probability that a text is good."""
    @F.pandas_udf("double")
    def judged(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype=float)
        return pd.Series(model.probability(np.array([features(t) for t in texts])))

    return judged(text)


def site_levels(judged: DataFrame) -> DataFrame:
    """Rows (host, path, host_sum, host_n, path_sum, path_n, level, hold) from (host, path, p).

    ``level`` is the mean of all documents; ``hold`` is how many documents the
    level above a site counts for, from how much hosts differ.  Only sums per
    path are shuffled.
    """
    paths = judged.groupBy("host", "path").agg(F.sum("p").alias("path_sum"), F.count("*").alias("path_n"))
    paths = materialise(paths, "paths")
    hosts = paths.groupBy("host").agg(F.sum("path_sum").alias("host_sum"), F.sum("path_n").alias("host_n"))
    overall = paths.agg(F.sum("path_sum"), F.sum("path_n")).first()
    level = float(np.clip((overall[0] or 0.5) / (overall[1] or 1), 0.001, 0.999))
    rate = F.col("host_sum") / F.col("host_n")
    spread = hosts.agg(F.sum(F.col("host_n") * (rate - level) ** 2) / F.sum("host_n")).first()[0] or 0.0
    hold = float(np.clip(level * (1 - level) / max(spread, 1e-9) - 1, 1, 10_000))
    named = hosts.withColumnRenamed("host", "h")
    return paths.join(named, F.col("host").eqNullSafe(F.col("h"))).drop("h").withColumns(
        {"level": F.lit(level), "hold": F.lit(hold)})


def posterior(p: Column, base_rate: float) -> Column:
    """Evidence of a document joined with its site's levels, the document itself left out of them."""
    host = (F.col("host_sum") - p + F.col("hold") * F.col("level")) / (F.col("host_n") - 1 + F.col("hold"))
    site = (F.col("path_sum") - p + F.col("hold") * host) / (F.col("path_n") - 1 + F.col("hold"))
    site = F.least(F.greatest(site, F.lit(0.001)), F.lit(0.999))
    odds = p / (1 - p) * (1 - base_rate) / base_rate * site / (1 - site)
    return odds / (1 + odds)


def judge_quality(docs: DataFrame, model: Classifier, key: str = "doc_id", text: str = "text", host: str = "source",
                  path: str = "lang") -> DataFrame:
    """Rows (key, evidence, quality, keep), one per input row.

    Null and empty texts are judged as texts without words.  Null hosts and
    paths are sites of their own.  Repeated rows are judged alike; an empty
    table gives an empty one.  Other columns are not read, whatever their names.
    """
    judged = materialise(in_small_batches(docs).select(F.col(key).alias("id"), F.col(host).alias("host"), F.col(path).alias("path"),
                                     evidence(F.col(text), model).alias("p")), "judged")
    sites = broadcast_if_small(materialise(site_levels(judged), "sites")).withColumnsRenamed({"host": "h", "path": "q"})
    return judged.join(sites, F.col("host").eqNullSafe(F.col("h")) & F.col("path").eqNullSafe(F.col("q"))).select(
        F.col("id").alias(key), F.col("p").alias("evidence"), posterior(F.col("p"), model.base_rate).alias("quality"),
        (posterior(F.col("p"), model.base_rate) >= KEEP).alias("keep"))


def good_documents(docs: DataFrame, model: Classifier, text: str = "text", host: str = "source",
                   path: str = "lang") -> DataFrame:
    """The rows of ``docs`` that are kept, with their columns as they are."""
    rows = in_small_batches(docs).select(F.struct(*docs.columns).alias("row")).select(
        "row", F.col("row")[host].alias("host"), F.col("row")[path].alias("path"),
        evidence(F.col("row")[text], model).alias("p"))
    sites = broadcast_if_small(materialise(site_levels(rows.drop("row")), "sites")).withColumnsRenamed(
        {"host": "h", "path": "q"})
    kept = rows.join(sites, F.col("host").eqNullSafe(F.col("h")) & F.col("path").eqNullSafe(F.col("q"))).where(
        posterior(F.col("p"), model.base_rate) >= KEEP)
    return kept.select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def quality_report(spark, data_dir: str) -> DataFrame:
    """Evidence, posterior quality and verdict for every document."""
    docs = read_table(spark, data_dir, "documents")
    return judge_quality(docs, train_on(docs, read_table(spark, data_dir, "labels")))
