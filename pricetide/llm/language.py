"""Language identification: the language family first, then the languages within it.

A linear SVM for each family picks the family of a text; one-versus-one linear SVMs then let the
closely related languages of that family vote. Features are the shares of hashed character
trigrams, so a text of any length is read whole and costs the same per character.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm.linear import (
    SparseRows,
    balanced,
    fit_linear,
    gram_buckets,
    hinge_slope,
    labelled_sample,
)

#: Families of common language tags; any other tag is a family of its own.
FAMILIES = {
    "en": "germanic", "de": "germanic", "nl": "germanic", "sv": "germanic", "da": "germanic",
    "no": "germanic", "fr": "romance", "es": "romance", "it": "romance", "pt": "romance",
    "ro": "romance", "ca": "romance", "ru": "slavic", "uk": "slavic", "pl": "slavic",
    "cs": "slavic", "sk": "slavic", "bg": "slavic", "fi": "uralic", "et": "uralic", "hu": "uralic",
}

UNDETERMINED = "und"
BITS = 12


@dataclass
class LanguageModel:
    """Weights of all SVMs, one row each: first the families', then the language pairs'."""

    families: list[str]
    languages: dict[str, list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, text: bytes) -> tuple[str, float]:
        """The likeliest language and how sure each of the two steps was of it (0 to 1)."""
        if not self.families:
            return UNDETERMINED, 0.0
        grams = np.bincount(gram_buckets(text, 3, BITS), minlength=1 << BITS)
        margin = self.weights @ (grams / grams.sum()).astype(np.float32) + self.bias
        sure = 1 / (1 + np.exp(-4 * np.clip(margin, -8, 8)))
        best = int(np.argmax(margin[: len(self.families)])) if len(self.families) > 1 else 0
        score = float(sure[best]) if len(self.families) > 1 else 1.0
        members = self.languages[self.families[best]]
        if len(members) == 1:
            return members[0], score
        votes = dict.fromkeys(members, 0.0)
        first = len(self.families) if len(self.families) > 1 else 0
        for k, (one, other) in enumerate(self.pairs, first):
            if one in votes:
                votes[one] += sure[k]
                votes[other] += 1 - sure[k]
        winner = max(members, key=lambda name: votes[name])
        return winner, score * float(votes[winner]) / (len(members) - 1)


def fit_languages(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    id_col: str = "doc_id",
    families: dict[str, str] = FAMILIES,
    per_language: int = 200,
) -> LanguageModel:
    """Train on at most ``per_language`` whole texts of each language in ``lang_col``.

    Rows without id, language or text teach nothing, and of rows that repeat an id and language only
    one text does; without any labelled row the model knows no
    language and answers ``und``.
    """
    known = docs.where(F.col(text_col).isNotNull())
    chosen = labelled_sample(known, id_col, lang_col, per_language)

    @F.pandas_udf("array<float>")
    def trigram_shares(texts: pd.Series) -> pd.Series:
        def shares(text: bytes) -> np.ndarray:
            grams = gram_buckets(text, 3, BITS)
            return (np.bincount(grams, minlength=1 << BITS) / max(1, len(grams))).astype("f4")

        return texts.map(shares)

    rows = (
        known.select(
            F.col(id_col).alias("sample_id"), F.col(lang_col).alias("sample_label"), F.col(text_col).cast("binary").alias("raw")
        )
        .join(F.broadcast(chosen), ["sample_id", "sample_label"])
        .groupBy("sample_id", "sample_label")
        .agg(F.min("raw").alias("raw"))
        .select("sample_label", trigram_shares("raw").alias("shares"))
    )
    sample = rows.toArrow().to_pandas()
    features = [np.flatnonzero(shares) for shares in sample.shares]
    values = [shares[held] for shares, held in zip(sample.shares, features, strict=True)]
    labels = sample.sample_label.to_numpy(object)
    return train(features, values, labels, families)


def train(features, values, labels: np.ndarray, families: dict[str, str]) -> LanguageModel:
    found = sorted(set(labels))
    languages: dict[str, list[str]] = {}
    for name in found:
        languages.setdefault(families.get(name, name), []).append(name)
    names = sorted(languages)
    group = np.array([families.get(x, x) for x in labels], object)
    tasks = [(np.arange(len(labels)), group == name) for name in names] if len(names) > 1 else []
    pairs = [pair for name in names for pair in combinations(languages[name], 2)]
    for one, other in pairs:
        rows = np.flatnonzero((labels == one) | (labels == other))
        tasks.append((rows, labels[rows] == one))
    weights, bias = np.zeros((len(tasks), 1 << BITS), np.float32), np.zeros(len(tasks))
    for k, (rows, positive) in enumerate(tasks):
        y = np.where(positive, 1.0, -1.0)
        x = SparseRows([features[i] for i in rows], [values[i] for i in rows], 1 << BITS)
        weights[k], bias[k] = fit_linear(x, y, balanced(y), hinge_slope, 1e-5, 80)
    return LanguageModel(names, languages, pairs, weights, bias)


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, from its whole text.

    A text that is null or has no letter is ``und`` with score 0. Equal texts get equal answers.
    Columns of these two names are replaced; all others stay as they are.
    """
    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = [(UNDETERMINED, 0.0) if t is None else model.predict(t) for t in texts]
        return pd.DataFrame(found, columns=["lang", "score"])

    readable = F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col).cast("binary"))
    found = docs.withColumn("lang_pred", predict(readable))
    return found.withColumns({"score": F.col("lang_pred.score"), "lang_pred": F.col("lang_pred.lang")})
