"""Schema detection, REQUIRED constraints and schema compatibility checks.

Throughout the library a field is REQUIRED when its ``nullable`` is false. A field's path joins the names
from the top level down with dots. Arrays add nothing to a path; maps add ``key`` or ``value``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    ByteType,
    CharType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StringType,
    StructField,
    StructType,
    VarcharType,
)

from tableferry.errors import Refused
from tableferry.functions.quoting import quote_name

BOUNDED_STRING_TYPES = (CharType, VarcharType)
_STRING_TYPES = (StringType, *BOUNDED_STRING_TYPES)

# Lossless widening conversions among integer and floating-point types.
_NUMERIC_WIDENINGS = {
    ByteType: (ShortType, IntegerType, LongType, FloatType, DoubleType),
    ShortType: (IntegerType, LongType, FloatType, DoubleType),
    IntegerType: (LongType, DoubleType),
    FloatType: (DoubleType,),
}
# Decimal digits of each integer type's largest value.
_INTEGER_DIGITS = {ByteType: 3, ShortType: 5, IntegerType: 10, LongType: 19}


class SchemaMismatch(NamedTuple):
    field_path: str
    problem: str


def join_field_path(parent_path: str, name: str) -> str:
    name = quote_name(name) if "." in name else name
    return f"{parent_path}.{name}" if parent_path else name


def normalize_type(data_type: DataType) -> DataType:
    """Recursively strip REQUIRED constraints, length limits and metadata, keeping names, order and types."""
    return _strip_type_attributes(data_type, as_string=BOUNDED_STRING_TYPES)


def strip_collations(data_type: DataType) -> DataType:
    """Normalize the type and remove collations so that strings compare byte for byte."""
    return _strip_type_attributes(data_type, as_string=_STRING_TYPES)


def _strip_type_attributes(
    data_type: DataType, as_string: tuple[type, ...]
) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(
                    field.name, _strip_type_attributes(field.dataType, as_string)
                )
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_strip_type_attributes(data_type.elementType, as_string))
    if isinstance(data_type, MapType):
        return MapType(
            _strip_type_attributes(data_type.keyType, as_string),
            _strip_type_attributes(data_type.valueType, as_string),
        )
    return StringType() if isinstance(data_type, as_string) else data_type


def walk_fields(
    data_type: DataType, path: str = ""
) -> Iterator[tuple[str, StructField]]:
    """Recursively yield ``(path, field)`` for every field, parents before their children."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield join_field_path(path, field.name), field
            yield from walk_fields(field.dataType, join_field_path(path, field.name))
    elif isinstance(data_type, ArrayType):
        yield from walk_fields(data_type.elementType, path)
    elif isinstance(data_type, MapType):
        yield from walk_fields(data_type.keyType, f"{path}.key")
        yield from walk_fields(data_type.valueType, f"{path}.value")


def contains_type(data_type: DataType, scalar_type: type) -> bool:
    """Return whether ``scalar_type`` occurs at any nesting level."""
    if isinstance(data_type, StructType):
        return any(contains_type(field.dataType, scalar_type) for field in data_type)
    if isinstance(data_type, ArrayType):
        return contains_type(data_type.elementType, scalar_type)
    if isinstance(data_type, MapType):
        return contains_type(data_type.keyType, scalar_type) or contains_type(
            data_type.valueType, scalar_type
        )
    return isinstance(data_type, scalar_type)


def map_fields(
    data_type: DataType,
    transform: Callable[[str, StructField], StructField | None],
    path: str = "",
) -> DataType:
    """Recursively apply ``transform(path, field)`` to every field. A result of None drops the field."""
    if isinstance(data_type, StructType):
        fields = []
        for field in data_type:
            field_path = join_field_path(path, field.name)
            field_type = map_fields(field.dataType, transform, field_path)
            fields.append(
                transform(
                    field_path,
                    StructField(field.name, field_type, field.nullable, field.metadata),
                )
            )
        return StructType([field for field in fields if field is not None])
    if isinstance(data_type, ArrayType):
        return ArrayType(
            map_fields(data_type.elementType, transform, path), data_type.containsNull
        )
    if isinstance(data_type, MapType):
        key_type = map_fields(data_type.keyType, transform, f"{path}.key")
        value_type = map_fields(data_type.valueType, transform, f"{path}.value")
        return MapType(key_type, value_type, data_type.valueContainsNull)
    return data_type


def get_required_paths(schema: StructType) -> list[str]:
    return [path for path, field in walk_fields(schema) if not field.nullable]


def mark_required(schema: StructType, paths: Iterable[str]) -> StructType:
    """Return the schema with the fields at ``paths`` marked REQUIRED. Paths are case-insensitive."""
    required_paths = {path.lower() for path in paths}

    def set_nullability(path: str, field: StructField) -> StructField:
        nullable = field.nullable and path.lower() not in required_paths
        return StructField(field.name, field.dataType, nullable, field.metadata)

    return map_fields(schema, set_nullability)


def match_fields_by_name(
    source: StructType, target: StructType
) -> list[tuple[StructField | None, StructField]]:
    """Pair each target field with its source field by name, case-insensitively, preferring an exact match."""
    by_name = {field.name: field for field in source}
    by_lowercase_name = {field.name.lower(): field for field in source}
    return [
        (by_name.get(field.name) or by_lowercase_name.get(field.name.lower()), field)
        for field in target
    ]


def can_widen(source: DataType, target: DataType) -> bool:
    """Return whether the scalar source type can be losslessly widened to the target type."""
    if source == target or isinstance(source, NullType):
        return True
    if isinstance(source, _STRING_TYPES):
        return isinstance(target, _STRING_TYPES)
    if isinstance(target, DecimalType):
        integer_digits = target.precision - target.scale
        if isinstance(source, DecimalType):
            return (
                source.scale <= target.scale
                and source.precision - source.scale <= integer_digits
            )
        return (
            type(source) in _INTEGER_DIGITS
            and _INTEGER_DIGITS[type(source)] <= integer_digits
        )
    return isinstance(target, _NUMERIC_WIDENINGS.get(type(source), ()))


def find_common_type(
    left: DataType,
    right: DataType,
    normalize_name: Callable[[str], str],
    path: str = "",
) -> DataType:
    """Return a type that both inputs widen to losslessly, merging struct fields by normalized name."""
    if isinstance(left, StructType) and isinstance(right, StructType):
        fields = {normalize_name(field.name): field for field in left}
        for field in right:
            existing_field = fields.get(normalize_name(field.name), field)
            merged_type = find_common_type(
                existing_field.dataType,
                field.dataType,
                normalize_name,
                join_field_path(path, existing_field.name),
            )
            fields[normalize_name(field.name)] = StructField(
                existing_field.name, merged_type
            )
        return StructType(list(fields.values()))
    if isinstance(left, ArrayType) and isinstance(right, ArrayType):
        return ArrayType(
            find_common_type(left.elementType, right.elementType, normalize_name, path)
        )
    if isinstance(left, MapType) and isinstance(right, MapType):
        key_type = find_common_type(
            left.keyType, right.keyType, normalize_name, f"{path}.key"
        )
        return MapType(
            key_type,
            find_common_type(
                left.valueType, right.valueType, normalize_name, f"{path}.value"
            ),
        )
    widest_decimal = DecimalType(
        38, max(getattr(data_type, "scale", 0) for data_type in (left, right))
    )
    for candidate in (left, right, DoubleType(), widest_decimal):
        # Spark's Parquet reader widens integers to doubles but not to floats.
        if (
            can_widen(left, candidate)
            and can_widen(right, candidate)
            and (left == right or candidate != FloatType())
        ):
            return candidate
    detail = f"no type holds both the {left.simpleString()} and the {right.simpleString()} values of {path}"
    raise Refused("conflicting_files", detail, field_path=path)


def find_schema_mismatches(
    source: DataType, target: DataType, path: str = ""
) -> Iterator[SchemaMismatch]:
    """Yield every mismatch that could prevent a lossless load into the target, based on types alone."""
    if isinstance(source, StructType) and isinstance(target, StructType):
        field_pairs = match_fields_by_name(source, target)
        matched_names = {
            source_field.name for source_field, _ in field_pairs if source_field
        }
        for field in source:
            if field.name not in matched_names:
                yield SchemaMismatch(
                    join_field_path(path, field.name),
                    "is not in the target and would be lost",
                )
        for source_field, field in field_pairs:
            if source_field:
                yield from find_schema_mismatches(
                    source_field.dataType,
                    field.dataType,
                    join_field_path(path, source_field.name),
                )
            elif not field.nullable:
                yield SchemaMismatch(
                    join_field_path(path, field.name),
                    "is REQUIRED but not in the source",
                )
    elif isinstance(source, ArrayType) and isinstance(target, ArrayType):
        yield from find_schema_mismatches(source.elementType, target.elementType, path)
    elif isinstance(source, MapType) and isinstance(target, MapType):
        yield from find_schema_mismatches(source.keyType, target.keyType, f"{path}.key")
        yield from find_schema_mismatches(
            source.valueType, target.valueType, f"{path}.value"
        )
    elif not can_widen(source, target):
        yield SchemaMismatch(
            path,
            f"cannot go from {source.simpleString()} to {target.simpleString()} without loss",
        )


def check_compatible(source: StructType, target: StructType, table: str) -> None:
    """Raise ``Refused`` unless the schemas are compatible, allowing lossless widening and added nullable fields."""
    mismatches = list(find_schema_mismatches(source, target))
    if mismatches:
        problems = "; ".join(
            f"{mismatch.field_path} {mismatch.problem}" for mismatch in mismatches
        )
        raise Refused(
            "incompatible_schema",
            f"cannot load {table}: {problems}",
            field_path=mismatches[0].field_path,
        )
