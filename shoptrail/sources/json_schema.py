"""Infer the schema of JSON lines from a full scan of the data, without sampling."""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    get,
    lit,
    schema_of_variant,
    size,
    sort_array,
    when,
)

from shoptrail.functions.strict_json import parse_any_object
from shoptrail.storage import materialize

_TYPE_NAMES = {
    dict: "struct",
    list: "array",
    bool: "boolean",
    str: "string",
    int: "bigint",
    float: "double",
}
_FIELD_OBSERVATION_TYPE = pa.struct(
    {"field_path": pa.string(), "kind": pa.string(), "ancestors": pa.list_(pa.string())}
)


def infer_field_types(lines: DataFrame) -> DataFrame:
    """Return every ``field_path`` in the JSON objects, such as ``items[].price``, with its inferred ``data_type``.

    A path with only nulls or with conflicting types falls back to ``string``, and its nested paths are excluded.
    The result is a DataFrame, so there is no limit on the number of paths. Lines are grouped by schema in the JVM,
    and Python traverses only one line per distinct schema.
    """
    line = col("line")
    schema_key = coalesce(schema_of_variant(parse_any_object(line)), line)
    examples = (
        lines.filter(line.rlike(r"\A\s*\{"))
        .groupBy(schema_key.alias("shape"))
        .agg(F.min(line))
        .drop("shape")
    )
    raw_observations = examples.mapInArrow(
        _extract_field_observations,
        "field_path string, kind string, ancestors array<string>",
    )
    observations = materialize(raw_observations.distinct())
    string_paths = (
        _resolve_path_types(observations)
        .filter(col("data_type") == "string")
        .select(col("field_path").alias("above"))
    )
    excluded_df = observations.select(
        "ancestors", explode("ancestors").alias("above")
    ).join(string_paths, "above", "left_semi")
    return _resolve_path_types(observations.join(excluded_df, "ancestors", "left_anti"))


def _resolve_path_types(observations: DataFrame) -> DataFrame:
    kinds = sort_array(collect_set("kind"))
    is_numeric = kinds == lit(["bigint", "double"])
    data_type = (
        when(size(kinds) == 1, get(kinds, 0))
        .when(is_numeric, "double")
        .otherwise("string")
    )
    return observations.groupBy("field_path").agg(data_type.alias("data_type"))


def _extract_field_observations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        observations = {
            observation
            for line in batch.column(0).to_pylist()
            for observation in _walk_json(line)
        }
        yield pa.RecordBatch.from_struct_array(
            pa.array(list(observations), type=_FIELD_OBSERVATION_TYPE)
        )


def _reject_non_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _walk_json(line: str) -> Iterator[tuple[str, str | None, tuple[str, ...]]]:
    """Yield the path, kind and ancestors of every value in a JSON object. An empty array is treated as ``[null]``."""
    try:
        root = json.loads(line, parse_constant=_reject_non_json_constant)
    except (ValueError, RecursionError):
        return
    stack = [(key, value, ()) for key, value in root.items()]
    while stack:
        path, value, ancestors = stack.pop()
        path = path.encode(errors="replace").decode()
        yield path, _TYPE_NAMES.get(type(value)), ancestors
        if isinstance(value, dict):
            stack += [
                (f"{path}.{key}", child, (*ancestors, path))
                for key, child in value.items()
            ]
        elif isinstance(value, list):
            stack += [
                (f"{path}[]", child, (*ancestors, path)) for child in value or [None]
            ]
