"""Store model weights as a ``(tensor_name, shape, weights)`` table with one row per tensor."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.errors import InputError
from postlytics.sources.storage import write_bytes_atomically
from postlytics.sources.tables import read_parquet, require_columns

Tensors = dict[str, np.ndarray]

# Every scoring or training task holds the full model in memory.
MAX_MODEL_VALUES = 2**27

_COLUMNS = ["tensor_name", "shape", "weights"]


def require_broadcastable(n_values: int) -> None:
    """Raise ``InputError`` if the model is too large to collect and broadcast."""
    if n_values > MAX_MODEL_VALUES:
        raise InputError(f"a model of {n_values} values is too large to hold in a task")


def collect_tensors(df: DataFrame) -> Tensors:
    """Collect a weights table as tensors, after checking that they fit in task memory."""
    require_broadcastable(
        require_columns(df, _COLUMNS).agg(F.sum(F.size("weights"))).first()[0] or 0
    )
    names, shapes, weights = df.select(*_COLUMNS).toArrow().columns
    return {
        name.as_py(): values.values.to_numpy().reshape(shape.as_py())
        for name, shape, values in zip(names, shapes, weights, strict=True)
    }


def read_tensors(spark: SparkSession, path: str) -> Tensors:
    """Read tensors from the Parquet weights table at ``path``."""
    return collect_tensors(read_parquet(spark, path))


def write_tensors(spark: SparkSession, tensors: Tensors, path: str) -> None:
    """Atomically write tensors to a single new Parquet file without starting a Spark job."""
    buffer = pa.BufferOutputStream()
    pq.write_table(
        tensors_to_table(tensors), buffer, compression="none", use_dictionary=False
    )
    write_bytes_atomically(spark, path, buffer.getvalue().to_pybytes())


def tensors_to_table(tensors: Tensors) -> pa.Table:
    """Convert tensors to an Arrow weights table with one row per tensor."""
    columns = [
        pa.array(list(tensors)),
        pa.array([tensor.shape for tensor in tensors.values()], pa.list_(pa.int32())),
        pa.ListArray.from_arrays(
            np.cumsum([0, *(tensor.size for tensor in tensors.values())]),
            np.concatenate([tensor.ravel() for tensor in tensors.values()]),
        ),
    ]
    return pa.table(columns, _COLUMNS)


def as_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert Arrow lists of length ``width`` to a NumPy matrix with one row per list."""
    return vectors.flatten().to_numpy().reshape(len(vectors), width)


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a NumPy matrix to an Arrow list array with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(np.arange(n_rows + 1) * width, matrix.ravel())
