"""Find toxic documents with a linear classifier over character n-grams.

Features are the distinct n-grams of a text, hashed into a fixed table and
scaled by their naive Bayes log-count ratio between toxic and clean texts;
logistic regression then weighs the scaled features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import returning_memory, use_short_batches
from tessera.llm.storage import stored

_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the hashed n-grams; a text's score is the logistic function of their sum."""

    weights: np.ndarray
    intercept: float
    sizes: tuple[int, ...]
    bits: int

    def score(self, text: str | None) -> float:
        grams = ngram_slots(text, self.sizes, self.bits)
        return float(1 / (1 + np.exp(-np.clip(self.intercept + self.weights[grams].sum(dtype=np.float64), -30, 30))))


def ngram_slots(text: str | None, sizes: tuple[int, ...], bits: int) -> np.ndarray:
    """Distinct table slots of the byte n-grams of a text, ASCII letters in lower case, its ends and lines set off by blanks."""
    data = np.frombuffer(f" {text or ''} ".encode().lower().replace(b"\n", b" "), np.uint8).astype(np.uint64)
    found = []
    for size in sizes:
        if len(data) >= size:
            gram = np.zeros(len(data) - size + 1, np.uint64)
            for i in range(size):
                gram = gram << np.uint64(8) | data[i : len(data) - size + 1 + i]
            found.append((gram * _MIX + np.uint64(size)) * _MIX >> np.uint64(64 - bits))
    return np.unique(np.concatenate(found)).astype(np.uint32) if found else np.zeros(0, np.uint32)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 2500,
    sizes: tuple[int, ...] = (6, 8),
    bits: int = 21,
    features: int = 20_000,
    penalty: float = 0.3,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train on the texts of at most ``max_rows`` labelled documents of each class.

    Spark counts the n-grams of that sample and picks the ``features`` most
    telling ones; only these reach the driver, where the regression is fitted.
    Rows without a label are left out. With fewer than two classes every text
    gets the share of toxic rows as its score.
    """

    @F.pandas_udf("array<int>")
    def slots(texts: pd.Series) -> pd.Series:
        return pd.Series([ngram_slots(text, sizes, bits).astype(np.int32) for text in texts], dtype=object)

    use_short_batches(docs.sparkSession)
    sample = sample_labels(labels, max_rows, id_column, label_column)
    texts = docs.select(F.col(id_column), F.col(text_column).alias("text")).join(F.broadcast(sample), id_column)
    grams = stored(texts.select("toxic", slots("text").alias("slots")), "toxicity-ngrams")
    of_class = {row.toxic: row["count"] for row in grams.groupBy("toxic").count().collect()}
    toxic, clean = of_class.get(1, 0), of_class.get(0, 0)
    if not toxic or not clean:
        share = (toxic + 1e-3) / (toxic + clean + 2e-3)
        return ToxicityModel(np.zeros(1 << bits, np.float32), float(np.log(share / (1 - share))), sizes, bits)

    counts = grams.select("toxic", F.explode("slots").alias("slot")).groupBy("slot").agg(F.count("*").alias("n"), F.sum("toxic").alias("t"))
    ratio = F.log((F.col("t") + 1) / (toxic + 2)) - F.log((F.col("n") - F.col("t") + 1) / (clean + 2))
    telling = counts.select("slot", ratio.alias("ratio"), (F.abs(ratio) * F.sqrt("n")).alias("weight")).orderBy(F.desc("weight"), "slot").limit(features)
    chosen, scale = (np.array(x) for x in zip(*sorted((row.slot, row.ratio) for row in telling.collect())))
    wanted = chosen.astype(np.int32)

    @F.pandas_udf("array<int>")
    def places(found: pd.Series) -> pd.Series:
        return pd.Series([np.flatnonzero(np.isin(wanted, x, assume_unique=True)).astype(np.int32) for x in found], dtype=object)

    rows = grams.select("toxic", places("slots").alias("places")).toPandas()
    label = rows["toxic"].to_numpy(np.float64)
    row, column = np.repeat(np.arange(len(rows)), rows["places"].map(len)), np.concatenate(rows["places"].to_list()).astype(np.int64)
    weight, intercept = _fit_logistic(row, column, scale, label, penalty)
    weights = np.zeros(1 << bits, np.float32)
    weights[chosen] = scale * weight
    return ToxicityModel(weights, intercept, sizes, bits)


def _fit_logistic(
    row: np.ndarray, column: np.ndarray, scale: np.ndarray, label: np.ndarray, penalty: float, rounds: int = 12
) -> tuple[np.ndarray, float]:
    """Weights and intercept of a ridge-penalised logistic regression, by Newton steps with conjugate gradients.

    Both classes count alike in total, however rare one is.
    """
    share = np.where(label > 0, (len(label) - label.sum()) / label.sum(), 1.0)
    size, value = len(scale), scale[column]
    into_rows = lambda w: np.bincount(row, value * w[column], len(label)) + w[-1]
    into_weights = lambda r: np.append(np.bincount(column, value * r[row], size), r.sum())
    ridge = np.append(np.full(size, penalty), 1e-6)
    weight = np.zeros(size + 1)
    loss = lambda w: (share * np.logaddexp(0, (1 - 2 * label) * into_rows(w))).sum() + (ridge * w * w).sum() / 2
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(into_rows(weight), -30, 30)))
        left = -into_weights(share * (chance - label)) - ridge * weight
        curve = share * chance * (1 - chance)
        step, ahead, size_left = np.zeros(size + 1), left.copy(), left @ left
        enough = 1e-4 * size_left
        for _ in range(25):
            bent = into_weights(curve * into_rows(ahead)) + ridge * ahead
            along = size_left / (ahead @ bent)
            step += along * ahead
            left = left - along * bent
            size_left, before = left @ left, size_left
            if size_left <= enough:
                break
            ahead = left + size_left / before * ahead
        now = loss(weight)
        while loss(weight + step) > now and np.abs(step).max() > 1e-6:
            step /= 2
        weight += step
        if np.abs(step).max() < 1e-3:
            break
    return weight[:-1], float(weight[-1])


def sample_labels(labels: DataFrame, max_rows: int = 2500, id_column: str = "doc_id", label_column: str = "toxic") -> DataFrame:
    """At most ``max_rows`` labelled ids of each class, spread evenly by a hash of the id."""
    rows = labels.select(F.col(id_column), F.col(label_column).cast("int").alias("toxic")).dropDuplicates([id_column]).where(F.col(id_column).isNotNull())
    pick = lambda label: rows.where(F.col("toxic") == label).orderBy(F.xxhash64(id_column), id_column).limit(max_rows)
    return pick(0).unionByName(pick(1))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text", output: str = "score") -> DataFrame:
    """``docs`` with the toxicity score of every whole text, 0 to 1; null texts count as empty."""
    use_short_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in returning_memory(batches):
            yield pa.array((shared.value.score(text.as_py()) for text in texts), pa.float64())

    return docs.withColumn(output, score(F.col(text_column)))
