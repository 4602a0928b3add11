"""Flatten nested structs and explode arrays of structs."""

from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode
from pyspark.sql.types import StructType

from shoptrail.functions.records import quoted


def _leaf_paths(schema: StructType) -> Iterator[tuple[str, ...]]:
    for field in schema.fields:
        if isinstance(field.dataType, StructType):
            yield from (
                (field.name, *subpath) for subpath in _leaf_paths(field.dataType)
            )
        else:
            yield (field.name,)


def flatten_structs(df: DataFrame, separator: str = ".") -> DataFrame:
    """Flatten structs into one column per leaf field, named by its path. Arrays and maps are left intact."""
    paths = list(_leaf_paths(df.schema))
    names = [separator.join(path) for path in paths]
    duplicate_names = sorted(
        name for name, count in Counter(names).items() if count > 1
    )
    if duplicate_names:
        raise ValueError(
            f"several paths flatten to {duplicate_names}; choose another separator than {separator!r}"
        )
    return df.select(*(".".join(map(quoted, path)) for path in paths)).toDF(*names)


def explode_and_flatten(
    df: DataFrame, array_col: str, names: Sequence[str]
) -> DataFrame:
    """Explode an array of structs into flat rows, renaming the leaf fields by position from ``names``."""
    flattened = flatten_structs(df.select(explode(array_col)))
    if len(names) != len(flattened.columns):
        raise ValueError(
            f"{array_col} has {len(flattened.columns)} fields, but {len(names)} names were given"
        )
    return flattened.toDF(*names)
