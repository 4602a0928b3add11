"""Strict parsing of JSON objects.

By default, Spark's JSON parsers ignore trailing content after the first value and coerce any value in a string
field to a string. These expressions accept only a single complete object whose fields match their declared types.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    exists,
    from_json,
    get,
    lit,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from shoptrail.functions.logic import any_of, let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}
# Matches an array, object, boolean or number that Spark has coerced to a string.
_NON_STRING_JSON_PATTERN = (
    r'\A(?:[\[{]|(?:true|false|"-?Infinity"|-?[\d.]++(?:[eE][+-]?\d++)?)\z)'
)


def parse_object(text: Column, fields_ddl: str) -> Column:
    """Parse JSON into a struct, or return null unless it is a single complete object matching ``fields_ddl``.

    A field matches if it is missing, null or of the declared type. Integers are valid doubles, and any value is a
    valid ``variant``. Undeclared fields are ignored.
    """
    schema = StructType.fromDDL(fields_ddl)

    def extract_valid_record(parsed: Column) -> Column:
        record = get(parsed["parts"], 0)
        checksum = get(parsed["parts"], 1)["seal"]
        is_well_formed = parsed["damage"].isNull() & (checksum == _checksum(text))
        has_valid_types = when(
            _may_be_coerced(record, schema), _has_uncoerced_strings(text, schema)
        ).otherwise(True)
        return when(is_well_formed & has_valid_types, record)

    wrapper_schema = f"parts array<struct<{fields_ddl}, seal string>>, damage string"
    return let(
        from_json(_wrap_with_checksum(text), wrapper_schema, _STRICT_JSON_OPTIONS),
        extract_valid_record,
    )


def parse_any_object(text: Column) -> Column:
    """Parse JSON into a variant, or return null unless it is a single complete object with no duplicate keys."""

    def extract_valid_record(parsed: Column) -> Column:
        is_well_formed = try_variant_get(
            parsed, "$.parts[1].seal", "string"
        ) == _checksum(text)
        return when(is_well_formed, try_variant_get(parsed, "$.parts[0]", "variant"))

    return when(
        text.rlike(r"\A\s*\{"),
        let(try_parse_json(_wrap_with_checksum(text)), extract_valid_record),
    )


def _checksum(text: Column) -> Column:
    return F.hex(xxhash64(text))


def _wrap_with_checksum(text: Column) -> Column:
    """Embed ``text`` as the first element of a JSON array whose second element holds its checksum.

    The checksum parses as the second element only if the text is exactly one JSON value.
    """
    return concat(
        lit('{"parts":['), text, lit(',{"seal":"'), _checksum(text), lit('"}]}')
    )


def _may_be_coerced(value: Column, data_type: DataType) -> Column:
    """Check whether any string in a parsed value looks like another JSON type, which is rare for real strings."""
    if isinstance(data_type, StructType):
        return any_of(
            _may_be_coerced(value[field.name], field.dataType) for field in data_type
        )
    if isinstance(data_type, ArrayType):
        return exists(
            value, lambda element: _may_be_coerced(element, data_type.elementType)
        )
    return (
        value.rlike(_NON_STRING_JSON_PATTERN)
        if isinstance(data_type, StringType)
        else lit(False)
    )


def _has_uncoerced_strings(text: Column, schema: StructType) -> Column:
    """Check that string fields are unchanged when parsed as variants, which preserve the original JSON type."""
    as_strings, as_variants = (
        to_json(from_json(text, read_schema), _KEEP_NULLS_OPTIONS)
        for read_schema in (schema, _strings_as_variants(schema))
    )
    return as_strings == as_variants


def _strings_as_variants(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _strings_as_variants(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_strings_as_variants(data_type.elementType))
    return VariantType() if isinstance(data_type, StringType) else data_type
