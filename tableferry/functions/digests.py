"""Hashing and checksum helpers that capture every difference between values that a copy must preserve."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    map_entries,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from tableferry.functions.quoting import quote_name
from tableferry.functions.schemas import contains_type


def compute_column_checksum(field: StructField) -> Column:
    """Return an order-independent aggregate checksum of a column's values, including duplicates."""
    value = col(quote_name(field.name))
    hashable = (
        value.cast("string")
        if contains_type(field.dataType, VariantType)
        else encode_for_hashing(value, field.dataType)
    )
    return F.sum(xxhash64(hashable).cast("decimal(28, 0)"))


def encode_for_hashing(value: Column, data_type: DataType) -> Column:
    """Encode nulls and array lengths explicitly.

    Spark's hash functions skip nulls, so (1, null) would otherwise collide with (null, 1).
    """
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        entry_hashes = transform(
            map_entries(value),
            lambda item: xxhash64(encode_for_hashing(item, entry_type)),
        )
        return encode_for_hashing(sort_array(entry_hashes), ArrayType(LongType()))
    if isinstance(data_type, ArrayType):
        parts = [
            array_size(value),
            transform(
                value, lambda item: encode_for_hashing(item, data_type.elementType)
            ),
        ]
    elif isinstance(data_type, StructType):
        parts = [
            encode_for_hashing(value.getField(field.name), field.dataType)
            for field in data_type
        ]
    else:
        parts = [value]
    return struct(value.isNull(), *parts)
