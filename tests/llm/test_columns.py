import pyarrow.compute as pc
from pyspark.sql.functions import lit

from shoptrail.llm.columns import (
    pack_columns,
    text_of,
    unpack_columns,
    with_arrow_columns,
)
from tests.helpers import to_sorted_tuples
from tests.llm.support import create_texts_df


def test_computed_columns_replace_same_named_columns_and_preserve_others(spark):
    df = create_texts_df(spark, ["abc", None]).selectExpr(
        "*", "7 AS SIZE", "1 AS `a.b`", "2 AS twice", "3 AS twice"
    )
    result = with_arrow_columns(
        df, [text_of("text")], lambda texts: [pc.utf8_length(texts)], "size bigint"
    )
    assert result.columns == ["doc_id", "text", "size", "a.b", "twice", "twice"]
    assert sorted(map(tuple, result.collect())) == [
        (0, "abc", 3, 1, 2, 3),
        (1, None, 0, 1, 2, 3),
    ]


def test_filter_on_computed_column_does_not_reevaluate_udf(spark):
    df = create_texts_df(spark, ["abc"])
    result = with_arrow_columns(
        df, [text_of("text")], lambda texts: [pc.utf8_length(texts)], "size bigint"
    )
    assert (
        result.filter("size > 1")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )


def test_multi_row_slices_respect_byte_limit(spark):
    df = create_texts_df(spark, ["x" * 100] * 50 + ["y" * 5000]).coalesce(1)

    def measure_slice(texts):
        return [len(texts)] * len(texts), [texts.nbytes] * len(texts)

    result = with_arrow_columns(
        df, [text_of("text")], measure_slice, "rows int, bytes int", slice_bytes=1000
    )
    assert result.count() == 51 and result.filter("rows > 1 AND bytes > 1000").isEmpty()


def test_invalid_utf8_is_passed_to_udf_as_replacement_characters(spark):
    # The bytes are intentionally invalid UTF-8.
    df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    result = with_arrow_columns(
        df, [text_of("text")], lambda texts: [texts.to_pylist()], "text string"
    )
    assert to_sorted_tuples(result) == [("a\ufffdb",)]


def test_packing_preserves_columns_that_conflict_with_internal_names(spark):
    df = spark.sql("SELECT 1 AS row, 2 AS draw, 3 AS size")
    result = unpack_columns(pack_columns(df, draw=lit(20), size=lit(30)), "size")
    assert result.columns == ["row", "draw", "size"] and to_sorted_tuples(result) == [
        (1, 2, 30)
    ]
