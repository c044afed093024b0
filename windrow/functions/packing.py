"""Binary serialization of vectors in batch files: contiguous big-endian IEEE 754 doubles with no header."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, concat, octet_length, when

VALUE_BYTES = 8
_PACKED_VALUE = np.dtype(">f8")


def pack(vector: Column | str) -> Column:
    """The bytes of a vector. Every NaN is written as 7FF8000000000000; null stays null."""
    return arrow_udf(_pack, "binary")(vector)


def unpack(packed: Column | str) -> Column:
    """Deserialize bytes to a vector. Return null if the input is null or its length is not a multiple of 8."""
    return arrow_udf(_unpack, "array<double>")(
        when(octet_length(packed) % VALUE_BYTES == 0, concat(packed))
    )


def _offsets(lengths: pa.Array) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths.fill_null(0))])


def _pack(vectors: pa.Array) -> pa.Array:
    values = np.asarray(vectors.flatten())
    data = np.where(np.isnan(values), np.nan, values).astype(_PACKED_VALUE)
    offsets = _offsets(vectors.value_lengths()) * VALUE_BYTES
    packed = pa.Array.from_buffers(
        pa.large_binary(),
        len(vectors),
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
    return pc.if_else(vectors.is_valid(), packed.cast(pa.binary()), None)


def _unpack(packed: pa.Array) -> pa.Array:
    values = np.frombuffer(
        b"".join(np.asarray(packed.drop_null())), _PACKED_VALUE
    ).astype(np.float64)
    offsets = pa.array(_offsets(pc.binary_length(packed)) // VALUE_BYTES, pa.int32())
    return pa.ListArray.from_arrays(offsets, values, mask=packed.is_null())
