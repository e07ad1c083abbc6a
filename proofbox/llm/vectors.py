"""Vectors with whole-number components, whose inner products and distances are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components are multiplied by this and rounded down.
SCALE = 64
#: Larger components would take squared distances beyond 64 bits.
LIMIT = 1 << 26


def whole_vectors(df: DataFrame, vec_id: str, vector: str, length: int | None = None) -> DataFrame:
    """(vec_id, vector) with components floor(SCALE * x).

    Left out are null vectors, those with a component that is null, not finite or of LIMIT or more
    once scaled, and, where ``length`` is given, those of another length.
    """
    values = F.transform(F.col(f"`{vector}`"), lambda x: SCALE * x.cast("double"))
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < LIMIT))  # not-a-number is above all numbers
    if length is not None:
        usable = (F.size("vector") == length) & usable
    return (df.select(F.col(f"`{vec_id}`").cast("long").alias("vec_id"), values.alias("vector")).where(usable)
            .select("vec_id", F.transform("vector", lambda x: F.floor(x).cast("int")).alias("vector")))


def matrix(vectors: pa.ListArray, length: int) -> np.ndarray:
    """One row for each vector; all have ``length`` components."""
    return vectors.flatten().to_numpy().reshape(-1, length).astype(np.int64)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact inner product of each row of ``a`` with each row of ``b``."""
    if not a.size or not b.size:
        return np.zeros((len(a), len(b)), np.int64)
    if a.shape[1] * int(np.abs(a).max()) * int(np.abs(b).max()) < 1 << 53:  # doubles are exact up to there
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T
