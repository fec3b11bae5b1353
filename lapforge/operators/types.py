"""Resolve a common supertype for several data types and cast columns to it. These casts never fail."""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    struct,
    to_json,
    transform,
    transform_keys,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DayTimeIntervalType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Decimal precision required to represent each integer type.
_INTEGER_PRECISION = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}
_MAX_DECIMAL_PRECISION = 38
NESTED_TYPES = (ArrayType, MapType, StructType)


def common_type(types: Iterable[DataType]) -> DataType:
    """Return the narrowest common supertype of ``types``, regardless of their order.

    Integers are widened, or promoted to decimal or double when mixed with those types. Dates mixed with timestamps are
    promoted to timestamps. Arrays, maps and structs are merged recursively, matching struct fields by name. Any other
    mismatch falls back to string.
    """
    types = list(
        {dtype.simpleString(): dtype for dtype in types if dtype != NullType()}.values()
    )

    def all_instances_of(*classes: type) -> bool:
        return all(isinstance(dtype, classes) for dtype in types)

    if len(types) <= 1:
        return types[0] if types else NullType()
    if all_instances_of(StructType):
        return common_schema(types)
    if all_instances_of(ArrayType):
        return ArrayType(common_type(dtype.elementType for dtype in types))
    if all_instances_of(MapType):
        return MapType(
            _common_map_key_type([dtype.keyType for dtype in types]),
            common_type(dtype.valueType for dtype in types),
        )
    if all_instances_of(NumericType):
        return _common_numeric_type(types)
    if all_instances_of(DayTimeIntervalType):
        return DayTimeIntervalType()
    for timestamp_type in (TimestampNTZType, TimestampType):
        if all_instances_of(DateType, timestamp_type):
            return timestamp_type()
    return StringType()


def common_schema(schemas: Iterable[StructType]) -> StructType:
    """Merge schemas using each field's ``common_type``. Matching ignores case; first-seen order and casing are kept."""
    fields_by_name = defaultdict(list)
    for schema in schemas:
        for field in schema:
            fields_by_name[field.name.lower()].append(field)
    fields = [
        StructField(group[0].name, common_type(field.dataType for field in group))
        for group in fields_by_name.values()
    ]
    return StructType(fields)


def cast_to_common_type(value: Column, source: DataType, target: DataType) -> Column:
    """Cast ``value`` to a ``target`` resolved by ``common_type``. Nested types cast to string become JSON."""
    if source.simpleString() == target.simpleString():
        return value
    if not isinstance(source, NESTED_TYPES):
        return value.cast(target)
    if isinstance(target, StringType):
        return to_json(value)
    if isinstance(source, ArrayType):
        return transform(
            value,
            lambda item: cast_to_common_type(
                item, source.elementType, target.elementType
            ),
        )
    if isinstance(source, MapType):
        with_cast_keys = transform_keys(
            value,
            lambda key, _: cast_to_common_type(key, source.keyType, target.keyType),
        )
        return transform_values(
            with_cast_keys,
            lambda _, item: cast_to_common_type(
                item, source.valueType, target.valueType
            ),
        )
    source_fields = {
        field.name.lower(): (value[field.name], field.dataType) for field in source
    }
    null_field = lit(None), NullType()
    fields = (
        cast_to_common_type(
            *source_fields.get(field.name.lower(), null_field), field.dataType
        ).alias(field.name)
        for field in target
    )
    return when(value.isNotNull(), struct(*fields))


def _common_numeric_type(types: list[DataType]) -> DataType:
    if all(dtype in _INTEGER_PRECISION for dtype in types):
        return max(types, key=_INTEGER_PRECISION.get)
    if any(isinstance(dtype, (FloatType, DoubleType)) for dtype in types):
        return DoubleType()
    decimals = [
        DecimalType(_INTEGER_PRECISION[dtype]) if dtype in _INTEGER_PRECISION else dtype
        for dtype in types
    ]
    scale = max(dtype.scale for dtype in decimals)
    precision = max(dtype.precision - dtype.scale for dtype in decimals) + scale
    return (
        DecimalType(precision, scale)
        if precision <= _MAX_DECIMAL_PRECISION
        else StringType()
    )


def _common_map_key_type(types: list[DataType]) -> DataType:
    """Return the common key type, using string where promotion to double could round distinct keys to duplicates."""
    key_type = common_type(types)
    return (
        StringType() if key_type == DoubleType() and len(set(types)) > 1 else key_type
    )
