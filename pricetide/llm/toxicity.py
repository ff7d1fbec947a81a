"""Toxicity scores from character n-grams weighted by naive Bayes.

Each n-gram that a text holds counts once, scaled by the log-ratio of its frequencies in toxic and
in clean texts; a logistic regression over the scaled features gives the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm.linear import (
    SparseRows,
    balanced,
    fit_linear,
    gram_buckets,
    labelled_sample,
    logistic_slope,
)

SIZES = (4, 5)
BITS = 20


def text_features(text: bytes) -> np.ndarray:
    """The distinct hashed n-grams of a text."""
    return np.unique(np.concatenate([gram_buckets(text, n, BITS) for n in SIZES]))


@dataclass
class ToxicityModel:
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scorer(self):
        table = np.zeros(1 << BITS, np.float32)
        table[self.features] = self.weights

        def score(text: bytes | None) -> float:
            held = [gram_buckets(text or b"", n, BITS) for n in SIZES]
            held = np.unique(np.concatenate([h[table[h] != 0] for h in held]))
            margin = float(np.sum(table[held], dtype=np.float64)) + self.bias
            return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))

        return score


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    text_col: str = "text",
    label_col: str = "toxic",
    id_col: str = "doc_id",
    per_label: int = 2000,
    min_texts: int = 5,
    min_evidence: float = 2.0,
) -> ToxicityModel:
    """Train on at most ``per_label`` whole texts of each label (1 toxic, 0 clean).

    Every n-gram takes part that ``min_texts`` or more of these texts hold and whose log-ratio, times
    the root of their number, is ``min_evidence`` or more: below that it may be chance. Labels other than 0 and 1 and rows without id or text teach
    nothing. With no text of one label the model scores every text 0.5, or 0 if none is toxic.
    """
    known = docs.where(F.col(text_col).isNotNull())
    marked = labels.where(F.col(label_col).isin(0, 1))
    chosen = labelled_sample(marked, id_col, label_col, per_label)

    @F.pandas_udf("array<int>")
    def grams(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: text_features(text).astype(np.int32))

    rows = (
        known.select(F.col(id_col).alias("sample_id"), F.col(text_col).cast("binary").alias("raw"))
        .join(F.broadcast(chosen), "sample_id")
        .select("sample_label", grams("raw").alias("grams"))
        .checkpoint()
    )
    texts = {int(r.sample_label): r["count"] for r in rows.groupBy("sample_label").count().collect()}
    if not texts.get(1) or not texts.get(0):
        empty = np.empty(0, np.int64)
        return ToxicityModel(empty, empty.astype(np.float32), 0.0 if texts.get(1) else -30.0)
    toxic, clean = (
        (F.count_if(F.col("sample_label") == label) + 1) / F.lit(texts[label] + 2.0)
        for label in (1, 0)
    )
    best = (
        rows.select("sample_label", F.explode("grams").alias("gram"))
        .groupBy("gram")
        .agg(F.count("*").alias("texts"), F.log(toxic / clean).alias("ratio"))
        .where((F.col("texts") >= min_texts) & (F.abs("ratio") * F.sqrt("texts") >= min_evidence))
        .orderBy("gram")
        .toArrow()
        .to_pandas()
    )
    ratio = np.zeros(1 << BITS)
    ratio[best.gram] = best.ratio

    @F.pandas_udf("array<int>")
    def selected(held: pd.Series) -> pd.Series:
        return held.map(lambda found: found[ratio32[found] != 0])

    ratio32 = ratio.astype(np.float32)
    sample = rows.select("sample_label", selected("grams").alias("held")).toArrow().to_pandas()
    place = np.zeros(1 << BITS, np.int64)
    place[best.gram] = np.arange(len(best))
    features = [place[held] for held in sample.held]
    x = SparseRows(features, [best.ratio.to_numpy()[f] for f in features], len(best))
    y = np.where(sample.sample_label == 1, 1.0, -1.0)
    weights, bias = fit_linear(x, y, balanced(y), logistic_slope, 1e-3, steps=120)
    return ToxicityModel(best.gram.to_numpy(), (weights * best.ratio).to_numpy(np.float32), bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (0 to 1, higher: likelier toxic) and ``predicted`` (1 from ``threshold`` on).

    Null texts count as empty ones; those get the score that the model gives to no evidence.
    Columns of these two names are replaced; all others stay as they are.
    """
    @F.pandas_udf("double")
    def predict(texts: pd.Series) -> pd.Series:
        return texts.map(model.scorer()).astype("float64")

    scored = docs.withColumn("score", predict(F.col(text_col).cast("binary")))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
