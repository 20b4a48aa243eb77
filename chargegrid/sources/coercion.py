"""Coerce loosely typed DataFrames to a declared schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    StringType,
    StructField,
    StructType,
)

from chargegrid.functions.numeric import nan_to_null
from chargegrid.functions.parsing import parse_as


def coerce_table(
    df: DataFrame, schema: StructType, required: Sequence[str] = ()
) -> DataFrame:
    """Select and cast exactly the schema's columns, dropping rows with a null in any ``required`` column.

    Missing columns, values that cannot be cast and NaN all become null.
    """
    source_fields = {field.name.lower(): field for field in df.schema}
    columns = [
        _coerce_column(source_fields.get(field.name.lower()), field.dataType).alias(
            field.name
        )
        for field in schema
    ]
    typed_df = df.select(columns)
    return typed_df.dropna(subset=list(required)) if required else typed_df


def _coerce_column(source_field: StructField | None, target_type: DataType) -> Column:
    if source_field is None:
        return lit(None).cast(target_type)
    if isinstance(source_field.dataType, StringType):
        return parse_as(source_field.name, target_type)
    is_floating = isinstance(source_field.dataType, (DoubleType, FloatType))
    return (
        nan_to_null(source_field.name) if is_floating else col(source_field.name)
    ).try_cast(target_type)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema, built so that the optimiser can prune it from joins."""
    return (
        spark.range(1)
        .limit(0)
        .select([lit(None).cast(field.dataType).alias(field.name) for field in schema])
    )
