"""Shared helpers for the embedding operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size, xxhash64


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return the maximum finite, non-zero `embedding` and its `dimensions` for each non-null `vec_id`.

    Float embeddings keep their type to halve the shuffle size; other numeric types are cast to double.
    """
    element_type = (
        "FLOAT" if dict(df.dtypes)["embedding"] == "array<float>" else "DOUBLE"
    )
    vectors = df.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"CAST(embedding AS ARRAY<{element_type}>) AS embedding",
    ).filter(
        """vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
    )
    deduplicated = vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    return deduplicated.withColumn("dimensions", size("embedding"))


def sample_by_id(vectors: DataFrame, total_count: int, sample_size: int) -> DataFrame:
    """Sample approximately `sample_size` of the `total_count` vectors by hashing `vec_id`."""
    return vectors.filter(
        xxhash64("vec_id") / 2.0**64 + 0.5 <= sample_size / max(total_count, 1)
    )


def to_matrix(embeddings: pa.Array) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    return (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )


def by_dimensions(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    """Split a batch into one batch per distinct `dimensions` value."""
    lengths = batch["dimensions"].to_numpy()
    return [batch.filter(lengths == length) for length in np.unique(lengths)]
