"""Embedding validation and conversion helpers shared by the vector search operators."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall


def filter_finite_embeddings(embeddings_df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding``, dropping rows where either is null or a component is null or non-finite."""
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    return embeddings_df.filter(col("vec_id").isNotNull() & is_finite).select(
        col("vec_id").cast("long"), "embedding"
    )


def to_padded_matrix(
    list_array: pa.Array | pa.ChunkedArray, min_width: int = 0
) -> np.ndarray:
    """Convert an Arrow list array to a zero-padded matrix with one row per list."""
    lengths = pc.list_value_length(list_array).to_numpy()
    values = pc.list_flatten(list_array).to_numpy()
    matrix = np.zeros((len(list_array), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
