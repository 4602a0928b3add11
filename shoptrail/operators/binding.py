"""Conform a DataFrame to a target schema by field name, at any nesting depth, and check compatibility beforehand.

Field paths are written like ``order_id``, ``site.city`` or ``items[].price``. Unlike ``DataFrame.to``, name
matching is case-sensitive, so ``Age`` and ``age`` are different fields.
"""

from collections.abc import Callable, Collection, Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    timestamp_seconds,
    transform,
    unix_date,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from shoptrail.functions.times import DAY, format_utc, floor_timestamp, utc_date

SAME = "same"
UP_CAST = "up_cast"
NARROWING = "narrowing"
MISSING = "missing"

# Number of magnitude bits each type can represent exactly.
_PRECISION_BITS = {
    ByteType: 7,
    ShortType: 15,
    IntegerType: 31,
    LongType: 63,
    FloatType: 24,
    DoubleType: 53,
}
_TIMESTAMP_TYPES = TimestampType | TimestampNTZType
_SCALAR_TYPES = NumericType | BooleanType | StringType | DateType | _TIMESTAMP_TYPES

# Aggregates all of a leaf field's values in a row, given a per-value map function and a merge function.
FoldFunction = Callable[
    [Callable[[Column], Column], Callable[[Column, Column], Column]], Column
]


class LeafField(NamedTuple):
    """A target field that is neither a struct nor an array. ``found`` is its source type, or None if missing."""

    path: str
    declared: DataType
    found: DataType | None
    fold: FoldFunction

    @property
    def verdict(self) -> str:
        """The field's compatibility status, based only on its source and target types."""
        if self.found is None:
            return MISSING
        if self.found.simpleString() == self.declared.simpleString():
            return SAME
        return UP_CAST if is_lossless_cast(self.declared, self.found) else NARROWING

    def is_among(self, paths: Collection[str]) -> bool:
        """Return whether this field or any of its ancestors is listed in ``paths``."""
        return any(
            self.path == path or self.path.startswith((f"{path}.", f"{path}[]"))
            for path in paths
        )


def conform_to_schema(
    df: DataFrame,
    schema_ddl: str,
    optional: Collection[str] = (),
    allow_narrowing: bool = False,
) -> DataFrame:
    """Select only the fields in ``schema_ddl`` and cast them to their declared types.

    Raises ``ValueError`` before reading any data, listing every field that is missing or needs a narrowing cast.
    A missing field is filled with null if its path, or an ancestor's path, is in ``optional``. Set
    ``allow_narrowing`` to permit narrowing casts.
    """
    target_schema = StructType.fromDDL(schema_ddl)
    errors = []
    for leaf in iter_leaf_fields(F.struct("*"), df.schema, target_schema):
        if leaf.verdict == MISSING and not leaf.is_among(optional):
            errors.append(f"{leaf.path} is missing")
        elif leaf.verdict == NARROWING and not allow_narrowing:
            errors.append(
                f"{leaf.path} would narrow {leaf.found.simpleString()} to {leaf.declared.simpleString()}"
            )
    if errors:
        raise ValueError(f"the table doesn't fit the record: {'; '.join(errors)}")
    conformed = map_leaf_fields(
        col("row"),
        df.schema,
        target_schema,
        lambda _, value, source, target: _cast(value, source, target),
    )
    return (
        _wrap_in_struct(df).select(conformed.alias("row")).select(inline(array("row")))
    )


def report_schema_compatibility(df: DataFrame, schema_ddl: str) -> DataFrame:
    """Report compatibility for each leaf field of ``schema_ddl``, in one pass that reads only the declared fields.

    ``verdict`` is ``same``, ``up_cast``, ``narrowing`` or ``missing``. ``value_count`` counts the non-null values
    at ``field_path`` across all rows and array elements, and ``lossy_count`` those that casting would change.
    """
    entries = []
    for leaf in iter_leaf_fields(col("row"), df.schema, StructType.fromDDL(schema_ddl)):
        counts = {"value_count": lit(0), "lossy_count": lit(0)}
        if leaf.verdict != MISSING:
            counts["value_count"] = _count_matching(leaf, isnotnull)
        if leaf.verdict == NARROWING:
            counts["lossy_count"] = _count_matching(
                leaf, lambda value: value.isNotNull() & ~_is_lossless_cast(value, leaf)
            )
        totals = [
            coalesce(F.sum(count), lit(0)).alias(name) for name, count in counts.items()
        ]
        entries.append(
            F.struct(
                lit(leaf.path).alias("field_path"),
                lit(leaf.verdict).alias("verdict"),
                *totals,
            )
        )
    return (
        _wrap_in_struct(df)
        .agg(array(*entries).alias("entries"))
        .select(inline("entries"))
    )


def is_lossless_cast(target: DataType, source: DataType) -> bool:
    """Return whether the ``target`` type can represent every value of the ``source`` type exactly."""
    if target == source or isinstance(source, NullType):
        return True
    if isinstance(target, StringType):
        return isinstance(source, _SCALAR_TYPES)
    if isinstance(source, DateType):
        return isinstance(target, _TIMESTAMP_TYPES)
    target_bits = _PRECISION_BITS.get(type(target), 0)
    source_bits = _PRECISION_BITS.get(type(source))
    if isinstance(source, IntegralType) and isinstance(target, DecimalType):
        return 10 ** (target.precision - target.scale) > 2**source_bits
    if isinstance(source, DecimalType) and isinstance(target, DecimalType):
        return (
            target.scale >= source.scale
            and target.precision - target.scale >= source.precision - source.scale
        )
    if isinstance(source, DecimalType):
        return source.scale == 0 and 2**target_bits >= 10**source.precision
    if isinstance(source, IntegralType):
        return target_bits >= source_bits
    return isinstance(source, FloatType) and isinstance(target, DoubleType)


def iter_leaf_fields(
    value: Column, source: StructType, target: StructType
) -> Iterator[LeafField]:
    """Iterate over the leaf fields of ``target``, resolved against ``value``, a struct of type ``source``."""
    return _walk_leaf_fields("", source, target, lambda map_fn, merge_fn: map_fn(value))


def map_leaf_fields(
    value: Column,
    source: DataType | None,
    target: DataType,
    convert: Callable[..., Column],
    path: str = "",
) -> Column:
    """Reshape ``value`` to ``target``, computing each leaf as ``convert(path, value, source type, target type)``."""
    if isinstance(source, StructType) and isinstance(target, StructType):
        fields = [
            map_leaf_fields(
                _get_field(value, source, name),
                _get_field_type(source, name),
                field.dataType,
                convert,
                _child_path(path, name),
            )
            for name, field in zip(target.names, target.fields)
        ]
        return when(
            value.isNotNull(),
            F.struct(*(field.alias(name) for name, field in zip(target.names, fields))),
        )
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        element_types = source.elementType, target.elementType
        return transform(
            value,
            lambda element: map_leaf_fields(
                element, *element_types, convert, f"{path}[]"
            ),
        )
    if source is None or isinstance(target, StructType | ArrayType):
        return lit(None).cast(target)
    return convert(path, value, source, target)


def _walk_leaf_fields(
    path: str, source: DataType | None, target: DataType, fold: FoldFunction
) -> Iterator[LeafField]:
    def make_field_fold(name: str) -> FoldFunction:
        return lambda map_fn, merge_fn: fold(
            lambda struct: map_fn(_get_field(struct, source, name)), merge_fn
        )

    def fold_elements(map_fn: Callable, merge_fn: Callable) -> Column:
        zero = lit(0).cast("bigint")
        return fold(
            lambda items: coalesce(
                aggregate(transform(items, map_fn), zero, merge_fn), zero
            ),
            merge_fn,
        )

    if isinstance(target, StructType):
        for name, field in zip(target.names, target.fields):
            yield from _walk_leaf_fields(
                _child_path(path, name),
                _get_field_type(source, name),
                field.dataType,
                make_field_fold(name),
            )
    elif isinstance(target, ArrayType):
        element_type = source.elementType if isinstance(source, ArrayType) else None
        yield from _walk_leaf_fields(
            f"{path}[]", element_type, target.elementType, fold_elements
        )
    else:
        yield LeafField(path, target, source, fold)


def _child_path(path: str, name: str) -> str:
    return f"{path}.{name}" if path else name


def _get_field_type(parent: DataType | None, name: str) -> DataType | None:
    return (
        parent[name].dataType
        if isinstance(parent, StructType) and name in parent.names
        else None
    )


def _wrap_in_struct(df: DataFrame) -> DataFrame:
    return df.select(F.struct("*").alias("row"))


def _get_field(struct: Column, struct_type: StructType, name: str) -> Column:
    if name not in struct_type.names:
        return lit(None)
    if sum(other.lower() == name.lower() for other in struct_type.names) == 1:
        return struct[name]
    # Names that differ only in case are ambiguous to Spark, so access the field by position.
    positional_type = StructType(
        [StructField(f"_{i}", field.dataType) for i, field in enumerate(struct_type)]
    )
    return struct.cast(positional_type)[f"_{struct_type.names.index(name)}"]


def _cast(value: Column, source: DataType, target: DataType) -> Column:
    if isinstance(source, TimestampType) and isinstance(target, DateType):
        return utc_date(value)
    if isinstance(source, DateType) and isinstance(target, TimestampType):
        return timestamp_seconds(unix_date(value).cast("bigint") * DAY)
    if isinstance(source, TimestampType) and isinstance(target, StringType):
        return when(
            value.isNotNull(), format_utc(value, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
        )
    return value.cast(target)


def _count_matching(leaf: LeafField, condition: Callable[[Column], Column]) -> Column:
    return leaf.fold(
        lambda value: condition(value).cast("bigint"), lambda acc, x: acc + x
    )


def _is_lossless_cast(value: Column, leaf: LeafField) -> Column:
    """Check whether a value is unchanged by a round-trip cast through the leaf's declared type."""
    source, target = leaf.found, leaf.declared
    if isinstance(source, TimestampType) and isinstance(target, DateType):
        return floor_timestamp(value, DAY) == value
    is_numeric = isinstance(source, NumericType) and isinstance(
        target, NumericType | BooleanType
    )
    is_temporal = isinstance(source, _TIMESTAMP_TYPES) and isinstance(
        target, _TIMESTAMP_TYPES | DateType
    )
    if (
        is_numeric
        or is_temporal
        or (isinstance(source, StringType) and isinstance(target, _SCALAR_TYPES))
    ):
        return value.try_cast(target).try_cast(source).eqNullSafe(value)
    return lit(False)
