"""Sparse vectors stored as two arrays per row: integer indices (`axes`) and their `values`."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import collect_list, sort_array, struct


def collect_vector(axis: Column, value: Column) -> list[Column]:
    """Return aggregates for `axes` (ascending) and `values`. The caller must bound the number of axes per group."""
    entries = sort_array(
        collect_list(struct(axis.alias("axes"), value.alias("values")))
    )
    return [entries[name].alias(name) for name in ("axes", "values")]


def as_matrix(
    vectors: pa.RecordBatch | pa.Table, axes: np.ndarray, absent: float = 0.0
) -> np.ndarray:
    """Build a dense matrix with one row per vector and one column for each of the sorted `axes`."""
    row_indices = np.repeat(
        np.arange(vectors.num_rows), pc.list_value_length(vectors["axes"])
    )
    matrix = np.full((vectors.num_rows, len(axes)), absent)
    matrix[row_indices, np.searchsorted(axes, pc.list_flatten(vectors["axes"]))] = (
        pc.list_flatten(vectors["values"])
    )
    return matrix
