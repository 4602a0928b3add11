"""Reading JSON lines under types found from the data, and binding them to a declared record.

Types are inferred only for the paths that the record names. Other keys cost nothing, however many there are.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    inline,
    lit,
    schema_of_variant,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from shoptrail.functions.logic import any_of, let
from shoptrail.functions.strict_json import parse_any_object, parse_object
from shoptrail.operators.binding import Leaf, conform, holds_all, leaves, map_leaves
from shoptrail.operators.evaluation import with_columns_once
from shoptrail.sources.bad_lines import DROP, BadLines
from shoptrail.storage import materialize

# The kinds of JSON value, one bit each, and the types that they are read as.
NULL, INT, BIGINT, DOUBLE, BOOLEAN, STRING, NESTED = (1 << bit for bit in range(7))
_NUMBERS = INT | BIGINT | DOUBLE
_TYPES = {
    INT: IntegerType(),
    BIGINT: LongType(),
    DOUBLE: DoubleType(),
    BOOLEAN: BooleanType(),
    STRING: StringType(),
    NESTED: VariantType(),
}


def with_written_fields(lines: DataFrame, record: str) -> DataFrame:
    """Add ``written``, the record's fields as untyped variants, and a ``reason`` for a line of another shape."""
    line = col("line")
    shape = _with_leaf_types(StructType.fromDDL(record), lambda path: VariantType())
    complaint = when(parse_any_object(line).isNull(), "bad_json").otherwise("bad_value")
    earlier = col("reason") if "reason" in lines.columns else lit(None)
    parsed = with_columns_once(lines, written=parse_object(line, shape.toDDL()))
    return parsed.withColumn(
        "reason", coalesce(earlier, when(col("written").isNull(), complaint))
    )


def bind_written(
    parsed: DataFrame,
    record: str,
    optional: Collection[str] = (),
    bad_lines: BadLines = DROP,
) -> DataFrame:
    """Infer the types of what :func:`with_written_fields` found in the good lines, and bind them to the ``record``.

    A field's numbers get the narrowest of int, bigint and double that holds them all. Binding fails if a field
    that isn't ``optional`` is in no line, or if its declared type holds none of the kinds of value that it has.
    Where it holds only some, lines with the others go to ``bad_lines`` with the reason ``bad_value``.
    """
    stored = materialize(
        parsed.select("written", "reason") if bad_lines == DROP else parsed
    )
    written = col("written")
    shape = stored.schema["written"].dataType
    declared = StructType.fromDDL(record)
    fields = list(leaves(written, shape, declared))
    kinds_in_row = [
        field.fold(kind_of, lambda one, other: one.bitwiseOR(other)) for field in fields
    ]
    seen = stored.filter(col("reason").isNull()).agg(*map(bit_or, kinds_in_row)).first()
    choices = {
        field.path: _choose(field, kinds, optional)
        for field, kinds in zip(fields, seen)
    }

    misfits = any_of(
        kinds.bitwiseAND(~choices[field.path][1]) != 0
        for field, kinds in zip(fields, kinds_in_row)
    )
    good = bad_lines.apply(
        stored.withColumn("reason", coalesce("reason", when(misfits, "bad_value")))
    )
    inferred = _with_leaf_types(declared, lambda path: choices[path][0]) or StructType()
    typed = map_leaves(
        written,
        shape,
        inferred,
        lambda path, value, _, data_type: value.try_cast(data_type),
    )
    return conform(good.select(inline(array(typed))), record, optional)


def kind_of(value: Column) -> Column:
    """The bit for a variant's kind; 0 for an absent one."""

    def by_name(name: Column) -> Column:
        return (
            when(name.isNull(), 0)
            .when(name == "STRING", STRING)
            .when(
                name == "BIGINT",
                when(value.try_cast("int").isNull(), BIGINT).otherwise(INT),
            )
            .when(name == "VOID", NULL)
            .when(name == "BOOLEAN", BOOLEAN)
            .when(name.startswith("DECIMAL") | (name == "DOUBLE"), DOUBLE)
            .otherwise(NESTED)
        )

    return let(schema_of_variant(value), by_name).cast("bigint")


def _choose(
    field: Leaf, kinds: int | None, optional: Collection[str]
) -> tuple[DataType | None, int]:
    """The type to read a field as, none if it is missing, and the kinds of value that are accepted for it.

    ``kinds`` is ``None`` if there is no good line, and then nothing is known to be missing.
    """
    if kinds in (None, 0, NULL):
        return (
            None if kinds == 0 and not field.is_among(optional) else field.declared
        ), NULL
    families = [
        kinds & family
        for family in (_NUMBERS, BOOLEAN, STRING, NESTED)
        if kinds & family
    ]
    types = {family: _TYPES[1 << family.bit_length() - 1] for family in families}
    fitting = [
        family for family in families if holds_all(field.declared, types[family])
    ] or families[:1]
    return types[fitting[0]] if len(fitting) == 1 else field.declared, NULL + sum(
        fitting
    )


def _with_leaf_types(
    declared: DataType, type_at: Callable[[str], DataType | None], path: str = ""
) -> DataType | None:
    """The declared shape with other types at its leaves. Leaves without one go, and so does what that leaves empty."""
    if isinstance(declared, StructType):
        prefix = f"{path}." if path else ""
        types = {
            field.name: _with_leaf_types(field.dataType, type_at, prefix + field.name)
            for field in declared
        }
        return (
            StructType(
                [StructField(name, found) for name, found in types.items() if found]
            )
            or None
        )
    if isinstance(declared, ArrayType):
        element = _with_leaf_types(declared.elementType, type_at, f"{path}[]")
        return element and ArrayType(element)
    return type_at(path)
