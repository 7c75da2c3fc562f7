"""Embedding vectors as whole numbers, so that distances and means are exact on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 256
LARGEST_LONG = 2**63 - 1
LARGEST = 2**26  # components are held within this, so that squared distances of 256 components fit in a long


def usable(vector: str) -> Column:
    """Whether a vector is there and every component is a finite number."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce(finite, F.lit(False))


def capped_sum(column: str) -> Column:
    """The sum of whole numbers, or the largest long where it is beyond that."""
    return F.least(F.sum(F.col(column).cast("decimal(38,0)")), F.lit(LARGEST_LONG).cast("decimal(38,0)")).cast("long")


def whole_numbers(vectors: pa.Array | list, length: int) -> np.ndarray:
    """Usable vectors of ``length`` components as rows of floor(256 * x)."""
    if isinstance(vectors, pa.Array):
        vectors = vectors.flatten().to_numpy(zero_copy_only=False)
    scaled = np.floor(SCALE * np.asarray(vectors, np.float64))
    return np.clip(scaled, -LARGEST, LARGEST).astype(np.int64).reshape(-1, length)
