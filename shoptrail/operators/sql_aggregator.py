"""User-defined aggregates built from SQL expressions.

They run as native Spark partial aggregates, so they scale to any key cardinality and work alongside built-in
aggregates, in ``HAVING`` and in grouping sets. Use ``aggregator.Aggregator`` for buffers that SQL can't express.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from shoptrail.functions.records import quoted


class BufferField(NamedTuple):
    """A field of an aggregation buffer.

    Attributes:
        start: SQL expression for the initial value. Must be an identity element for ``merge``.
        add: SQL expression that updates the value for one row. May reference the buffer fields and the inputs.
        merge: The built-in aggregate that merges this field across buffers, such as ``sum`` or ``min``.
    """

    name: str
    data_type: str
    start: str
    add: str
    merge: str


@dataclass(frozen=True)
class SqlAggregator:
    """An aggregate defined by a DDL ``inputs`` schema, ``buffer`` fields and a ``finish`` SQL expression over them."""

    inputs: str
    buffer: Sequence[BufferField]
    finish: str

    def apply(
        self, df: DataFrame, input_columns: Sequence[str], keys: Sequence[str] = ()
    ) -> DataFrame:
        """Aggregate ``input_columns`` by ``keys`` into a ``result`` column. Without keys, return exactly one row."""
        arguments = zip(input_columns, StructType.fromDDL(self.inputs), strict=True)
        key_aliases = [f"_key_{index}" for index in range(len(keys))]
        initialized = df.select(
            *(col(quoted(key)).alias(alias) for key, alias in zip(keys, key_aliases)),
            *(
                col(quoted(column)).cast(field.dataType).alias(field.name)
                for column, field in arguments
            ),
            *(
                expr(_initial_value_sql(field)).alias(field.name)
                for field in self.buffer
            ),
        )
        merged = initialized.groupBy(*key_aliases).agg(
            *(expr(_merge_sql(f, _update_sql(f))).alias(f.name) for f in self.buffer)
        )
        return merged.select(*key_aliases, expr(self.finish)).toDF(*keys, "result")

    def register(self, spark: SparkSession, name: str) -> Callable[..., str]:
        """Register the SQL functions ``name_add`` and ``name``, and return a builder for the SQL that calls them.

        ``name_add(x)`` returns one row's buffer, and ``name`` finalizes the merged fields. PySpark can't register the
        aggregate under one SQL name, so a call looks like ``mean(sum(mean_add(x).total), sum(mean_add(x).known))``.
        """
        add_function = quoted(f"{name}_add")
        buffer_params = [
            f"{quoted(field.name)} {field.data_type} DEFAULT {_initial_value_sql(field)}"
            for field in self.buffer
        ]
        updated_fields = ", ".join(
            f"{_update_sql(field)} AS {quoted(field.name)}" for field in self.buffer
        )
        create_clause = "CREATE OR REPLACE TEMPORARY FUNCTION"
        spark.sql(
            f"{create_clause} {add_function}({self.inputs}, {', '.join(buffer_params)}) RETURN struct({updated_fields})"
        )
        spark.sql(
            f"{create_clause} {quoted(name)}({', '.join(buffer_params)}) RETURN {self.finish}"
        )

        def build_call_sql(*arguments: str) -> str:
            buffer = f"{add_function}({', '.join(arguments)})"
            return f"{quoted(name)}({', '.join(_merge_sql(f, f'{buffer}.{quoted(f.name)}') for f in self.buffer)})"

        return build_call_sql


def _initial_value_sql(field: BufferField) -> str:
    return f"CAST({field.start} AS {field.data_type})"


def _update_sql(field: BufferField) -> str:
    return f"CAST({field.add} AS {field.data_type})"


def _merge_sql(field: BufferField, value_sql: str) -> str:
    return f"coalesce({field.merge}({value_sql}), {_initial_value_sql(field)})"
