"""Embedding tables as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(key: str, vector: str, *tables: DataFrame) -> list[DataFrame]:
    """Per table its rows (id, vector of doubles) whose vector has only finite components.

    All vectors come out as long as the longest: a shorter one counts as ending in
    zeros, which changes neither lengths nor products.  Rows without a key are left out.
    """
    found = [t.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(
        "id is not null and vector is not null and size(vector) > 0 and "
        "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))") for t in tables]
    longest = max(t.agg(F.max(F.size("vector"))).first()[0] or 0 for t in found)
    return [t.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("vector"))))
            for t in found]


def matrix(column: pa.Array) -> np.ndarray:
    """A list column, none of it null, as rows of one matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)
