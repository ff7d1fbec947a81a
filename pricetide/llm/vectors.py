"""Helpers for tables of embedding vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> F.Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    )
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def sampled(vectors: DataFrame, id_col: str, vector_col: str, most: int) -> np.ndarray:
    """At most ``most`` vectors, the same whenever the table is the same."""
    rows = vectors.orderBy(F.xxhash64(id_col), id_col).limit(most).select(vector_col)
    found = rows.toArrow().to_pandas()[vector_col]
    return matrix(found) if len(found) else np.empty((0, 0))
