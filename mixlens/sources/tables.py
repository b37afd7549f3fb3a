"""Readers for the stored tables, always with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from mixlens.schemas import TABLES


class SchemaMismatch(ValueError):
    """A stored file does not carry the columns and types the library declares."""


def _strip_nullability(dtype: DataType) -> DataType:
    if isinstance(dtype, StructType):
        return StructType(
            [f.__class__(f.name, _strip_nullability(f.dataType), True) for f in dtype.fields]
        )
    if isinstance(dtype, ArrayType):
        return ArrayType(_strip_nullability(dtype.elementType), True)
    return dtype


def check_schema(found: StructType, declared: StructType, where: str) -> None:
    """Fail unless every declared column exists in ``found`` with the same type."""
    have = {f.name: _strip_nullability(f.dataType) for f in found.fields}
    for field in declared.fields:
        want = _strip_nullability(field.dataType)
        if field.name not in have:
            raise SchemaMismatch(f"{where}: column {field.name!r} is missing")
        if have[field.name] != want:
            raise SchemaMismatch(
                f"{where}: column {field.name!r} is {have[field.name].simpleString()}, "
                f"declared {want.simpleString()}"
            )


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``.

    The file footers are checked against the declared schema first (a metadata
    read, no data), so a mismatching column fails here rather than turning into
    NULLs or a late cast error inside a task.
    """
    check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return read_parquet(spark, table_path(root, name), TABLES[name])
