import pytest

from shoptrail.operators.lookup import create_dataframe
from shoptrail.operators.nested import flatten_structs, explode_and_flatten
from tests.helpers import collect_dicts


def test_flatten_structs_expands_only_structs_and_preserves_special_characters(spark):
    schema = "`a.b` struct<`c``d`: int, e: struct<f: array<struct<g: int>>, m: map<string, int>>>, h int"
    df = create_dataframe(spark, [((1, ([(2,)], [("k", 3)])), 4), (None, 5)], schema)
    assert collect_dicts(flatten_structs(df)) == [
        {"a.b.c`d": 1, "a.b.e.f": [{"g": 2}], "a.b.e.m": [("k", 3)], "h": 4},
        {"a.b.c`d": None, "a.b.e.f": None, "a.b.e.m": None, "h": 5},
    ]


def test_flatten_structs_rejects_column_name_collisions(spark):
    df = create_dataframe(spark, [], "a struct<b: int>, a_b int")
    assert flatten_structs(df).columns == ["a.b", "a_b"]
    with pytest.raises(ValueError, match="a_b"):
        flatten_structs(df, "_")


def test_explode_and_flatten_names_leaf_fields_by_position(spark):
    schema = "l array<struct<a: int, b: struct<c: string>>>"
    df = create_dataframe(spark, [([(1, ("x",)), None],), ([],), (None,)], schema)
    assert collect_dicts(explode_and_flatten(df, "l", ["one", "two"])) == [
        {"one": 1, "two": "x"},
        {"one": None, "two": None},
    ]
    with pytest.raises(ValueError, match="2 fields"):
        explode_and_flatten(df, "l", ["one"])
