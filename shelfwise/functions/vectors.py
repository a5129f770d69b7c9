"""Bridge between array columns and MLlib vectors, without Python UDFs.

Features travel as plain ``indices``/``values`` arrays, which Catalyst handles
natively and which export as text easily. Estimators from ``pyspark.ml`` need
``VectorUDT``; the conversion goes through ``to_json``/``from_json`` on the JVM.
"""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

_VECTOR_HOLDER = StructType([StructField("v", VectorUDT())])


def sparse_vector(size: int | Column, indices: Column, values: Column) -> Column:
    """A sparse ``VectorUDT`` column; ``indices`` must be 0-based, ascending and distinct."""
    size_col = size if isinstance(size, Column) else F.lit(size)
    raw = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        size_col.cast("int").alias("size"),
        indices.cast("array<int>").alias("indices"),
        values.cast("array<double>").alias("values"),
    )
    return F.from_json(F.to_json(F.struct(raw.alias("v"))), _VECTOR_HOLDER).getField("v")


def vector_arrays(vector: Column) -> Column:
    """The ``struct<type, size, indices, values>`` behind a vector column."""
    return F.unwrap_udt(vector)
