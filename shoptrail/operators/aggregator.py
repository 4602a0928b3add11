"""User-defined aggregates with map-side partial aggregation.

PySpark's own user-defined aggregates shuffle all rows of a group to one task. An :class:`Aggregator` instead builds
small buffers within each input partition, and only those are shuffled and merged. Its functions run in Python, once
per key and batch; for high-cardinality keys, or alongside built-in aggregates, use ``SqlAggregator``.
"""

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, islice
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, arrow_udtf, col, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import BinaryType, StructField, StructType

from shoptrail.operators.lookup import create_dataframe

# A task flushes its buffers once it holds this many, so memory use doesn't grow with key cardinality.
MAX_OPEN_BUFFERS = 100_000
# Global aggregations pre-merge their buffers (one per input partition) into this many buckets before the final merge.
MERGE_LANES = 64
_OUTPUT_BATCH_ROWS = 10_000
_BUFFER = StructField("_buffer", BinaryType())


@dataclass(frozen=True)
class Aggregator:
    """An aggregate defined by four functions. The aggregation buffer can be any picklable value.

    Attributes:
        start: Creates an empty buffer.
        add: Takes a buffer and one Arrow array per input column, holding a batch of rows from one group, and
            returns the updated buffer.
        merge: Merges two buffers. The result must not depend on the order of additions and merges.
        finish: Converts a buffer to a tuple with one value per result column.
        result: The result schema, as a DDL string.
    """

    start: Callable[[], Any]
    add: Callable[..., Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], tuple]
    result: str

    def merge_pickled(self, buffers: Iterable[bytes]) -> Any:
        """Merge any number of pickled buffers."""
        return reduce(self.merge, map(pickle.loads, buffers), self.start())


def aggregate(
    df: DataFrame,
    aggregator: Aggregator,
    inputs: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Apply ``aggregator`` to the ``inputs`` columns of each group. Without keys, return exactly one row.

    Grouping keys must have atomic types, such as strings, integers or dates. Null keys form their own group.
    """
    key_fields = [StructField(name, df.schema[name].dataType) for name in keys]
    input_df = df.select(
        *keys,
        *(col(name).alias(f"_input_{index}") for index, name in enumerate(inputs)),
    )
    partition_func = partial(_aggregate_partition, aggregator, len(keys))
    buffers = _map_partitions(
        input_df, partition_func, StructType([*key_fields, _BUFFER])
    )
    if not keys:
        buffers = _premerge_global_buffers(buffers, aggregator)
    return _merge_buffers_by_key(
        buffers,
        aggregator,
        aggregator.finish,
        StructType.fromDDL(aggregator.result).fields,
    )


def combine_by_key(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    create: Callable[[pa.Array], tuple],
    add: Callable[[tuple, pa.Array], tuple],
    merge: Callable[[tuple, tuple], tuple],
    result: str,
) -> DataFrame:
    """Aggregate by key without a zero value: ``create`` initializes a buffer from a key's first values in each task.

    The final buffer is returned as the ``result`` columns.
    """
    aggregator = Aggregator(
        start=lambda: None,
        add=lambda buffer, values: (
            create(values) if buffer is None else add(buffer, values)
        ),
        merge=lambda left, right: right if left is None else merge(left, right),
        finish=tuple,
        result=result,
    )
    return aggregate(df, aggregator, [value], keys)


def register_aggregate(
    spark: SparkSession, name: str, aggregator: Aggregator, keys: str | None = None
) -> None:
    """Register an aggregator with a single result column for use in SQL.

    ``name(x)`` aggregates a column, with PySpark's limitations: it loads each group in full, can't be mixed with
    built-in aggregates, and returns no row for empty input. The two-stage form avoids these limitations. The UDTF
    ``name_parts`` partially aggregates each partition into buffers, and ``name_finish`` merges a list of them::

        SELECT name_finish(collect_list(part)) FROM name_parts(TABLE(SELECT x FROM t))

    ``keys`` is the DDL schema of the grouping columns, which the UDTF expects first and passes through.
    """
    (result_field,) = StructType.fromDDL(aggregator.result).fields
    key_fields = StructType.fromDDL(keys).fields if keys else []
    partial_schema = StructType(
        [*key_fields, StructField("part", StructType([_BUFFER]))]
    )
    partial_type = pa.struct(to_arrow_schema(partial_schema))

    def to_partial_batches(records: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        return _to_batches(
            ((*key, (buffer,)) for *key, buffer in records), partial_type
        )

    class PartialAggregateUDTF:
        def __init__(self):
            self.buffers = _PartialAggregationBuffers(aggregator, len(key_fields))

        def eval(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            return to_partial_batches(self.buffers.add(batch))

        def terminate(self) -> Iterator[pa.RecordBatch]:
            return to_partial_batches(self.buffers.drain())

    def aggregate_group(*columns: pa.Array) -> Any:
        first_column = columns[0]
        if first_column.type == partial_type["part"].type:
            buffer = aggregator.merge_pickled(
                pc.struct_field(first_column, 0).drop_null().to_pylist()
            )
        else:
            buffer = aggregator.add(aggregator.start(), *columns)
        return aggregator.finish(buffer)[0]

    def finalize_partials(partial_lists: pa.Array) -> pa.Array:
        groups = (
            (part[_BUFFER.name] for part in parts or ())
            for parts in partial_lists.to_pylist()
        )
        results = [
            aggregator.finish(aggregator.merge_pickled(buffers))[0]
            for buffers in groups
        ]
        return pa.array(results, to_arrow_type(result_field.dataType))

    spark.udf.register(
        f"{name}_finish", arrow_udf(finalize_partials, result_field.dataType)
    )
    spark.udtf.register(
        f"{name}_parts", arrow_udtf(PartialAggregateUDTF, returnType=partial_schema)
    )
    spark.udf.register(name, arrow_udf(aggregate_group, result_field.dataType))


class _PartialAggregationBuffers:
    """Per-key aggregation buffers for one task. Methods yield ``(*key, pickled_buffer)`` records when flushing."""

    def __init__(self, aggregator: Aggregator, key_count: int):
        self._aggregator = aggregator
        self._key_count = key_count
        self._buffers = defaultdict(aggregator.start)

    def add(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        for key, inputs in _split_by_key(batch, self._key_count):
            self._buffers[key] = self._aggregator.add(self._buffers[key], *inputs)
        if len(self._buffers) >= MAX_OPEN_BUFFERS:
            yield from self.drain()

    def drain(self) -> Iterator[tuple]:
        while self._buffers:
            key, buffer = self._buffers.popitem()
            yield (*key, pickle.dumps(buffer))


def _to_batches(
    records: Iterator[tuple], record_type: pa.StructType
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(records, _OUTPUT_BATCH_ROWS)):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, type=record_type))


def _map_partitions(
    df: DataFrame, to_records: Callable, schema: StructType
) -> DataFrame:
    """Apply ``to_records``, which maps Arrow batches to tuples, to each partition."""
    record_type = pa.struct(to_arrow_schema(schema))
    return df.mapInArrow(
        lambda batches: _to_batches(to_records(batches), record_type), schema
    )


def _split_by_key(
    batch: pa.RecordBatch, key_count: int
) -> Iterator[tuple[tuple, list[pa.Array]]]:
    """Group a batch by its first ``key_count`` columns and yield each key with its slice of the other columns."""
    if key_count == 0:
        yield (), batch.columns
        return
    key_names = batch.schema.names[:key_count]
    indexed_keys = pa.table(
        [*batch.columns[:key_count], np.arange(batch.num_rows)],
        names=[*key_names, "_row"],
    )
    groups = indexed_keys.group_by(key_names, use_threads=False).aggregate(
        [("_row", "list")]
    )
    row_indices = groups["_row_list"].combine_chunks()
    inputs = [
        column.take(row_indices.flatten()) for column in batch.columns[key_count:]
    ]
    offsets = row_indices.offsets.to_pylist()
    keys = zip(*(groups[name].to_pylist() for name in key_names))
    for key, start, end in zip(keys, offsets, offsets[1:]):
        yield key, [column.slice(start, end - start) for column in inputs]


def _aggregate_partition(
    aggregator: Aggregator, key_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    buffers = _PartialAggregationBuffers(aggregator, key_count)
    for batch in batches:
        yield from buffers.add(batch)
    yield from buffers.drain()


def _premerge_global_buffers(buffers: DataFrame, aggregator: Aggregator) -> DataFrame:
    """Pre-merge a global aggregation's buffers by bucket, and add an empty buffer so the result is never empty."""
    bucketed = buffers.select(
        (spark_partition_id() % MERGE_LANES).alias("_lane"), _BUFFER.name
    )
    merged = _merge_buffers_by_key(
        bucketed, aggregator, lambda buffer: (pickle.dumps(buffer),), [_BUFFER]
    ).drop("_lane")
    empty_buffer_rows = [(pickle.dumps(aggregator.start()),)]
    return merged.union(
        create_dataframe(
            buffers.sparkSession, empty_buffer_rows, buffers.schema.toDDL()
        )
    )


def _merge_buffers_by_key(
    buffers: DataFrame,
    aggregator: Aggregator,
    to_output: Callable[[Any], tuple],
    output_fields: Sequence[StructField],
) -> DataFrame:
    """Merge buffers grouped by all non-buffer columns, streaming through the rows in key order."""
    key_fields = buffers.schema.fields[:-1]
    keys = [field.name for field in key_fields]

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        records = (
            record for batch in batches for record in zip(*batch.to_pydict().values())
        )
        for key, group in groupby(records, key=lambda record: record[:-1]):
            yield (
                *key,
                *to_output(aggregator.merge_pickled(record[-1] for record in group)),
            )

    # Without keys, only the few pre-merged buffers remain, so a single partition is enough.
    shuffled_df = (
        buffers.repartition(*keys).sortWithinPartitions(*keys)
        if keys
        else buffers.repartition(1)
    )
    return _map_partitions(
        shuffled_df, merge_partition, StructType([*key_fields, *output_fields])
    )
