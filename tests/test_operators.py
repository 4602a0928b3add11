"""Test the skew-safe operators against brute-force implementations on data with a hot key."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    lit,
    shiftright,
    sort_array,
    spark_partition_id,
    when,
)

from shoptrail.operators import cooccurrence, running
from shoptrail.operators.cooccurrence import top_cooccurring_items
from shoptrail.operators.frequent import find_frequent_values
from shoptrail.operators.joins import join_details, salted_join
from shoptrail.operators.lists import collect_pages, collect_sorted
from shoptrail.operators.lookup import enrich_with_lookup, create_dataframe
from shoptrail.operators.quantiles import exact_percentiles
from shoptrail.operators.ranking import (
    build_sort_order,
    add_global_row_number_small,
    add_global_row_number,
)
from shoptrail.operators.sessions import merge_spans, sessionize
from tests.helpers import assert_same_rows, collect_dicts, to_sorted_tuples, parse_utc

pytestmark = pytest.mark.usefixtures("many_partitions")


def sample_skewed_key(rng):
    return "hot" if rng.random() < 0.5 else f"k{rng.randrange(8)}"


@pytest.fixture
def ticks(spark):
    """Return ``(key, tick, a, b)`` rows, unique by key and tick, and their DataFrame with two bucket levels."""
    rng = random.Random(1)
    key_ticks = sorted(
        {(sample_skewed_key(rng), rng.randrange(-150, 150)) for _ in range(400)}
    )
    rows = [(key, tick, rng.randrange(3), rng.randrange(3)) for key, tick in key_ticks]
    df = create_dataframe(spark, rows, "key string, tick bigint, a bigint, b bigint")
    return rows, df.withColumns(
        {"coarse": shiftright("tick", 6), "fine": shiftright("tick", 3)}
    )


@pytest.mark.parametrize(
    "position", [["tick"], ["fine", "tick"], ["coarse", "fine", "tick"]]
)
def test_preceding_aggregates_accumulate_across_buckets(ticks, position):
    rows, df = ticks
    actual_df = running.with_preceding_aggregates(
        df, ["key"], position, sums={"total": "a"}, maxima={"previous": "tick"}
    )
    expected = []
    for key, tick, _, _ in rows:
        preceding_rows = [row for row in rows if row[0] == key and row[1] < tick]
        expected.append(
            (
                key,
                tick,
                sum(row[2] for row in preceding_rows),
                preceding_rows[-1][1] if preceding_rows else None,
            )
        )
    assert_same_rows(actual_df.select("key", "tick", "total", "previous"), expected)


@pytest.mark.parametrize("width", [1, 7])
def test_trailing_count_includes_window_start_and_excludes_window_end(ticks, width):
    rows, df = ticks
    actual_df = running.with_trailing_count(df, ["key"], "tick", "a", width)
    expected = []
    for key, tick, _, _ in rows:
        window_rows = [
            row
            for row in rows
            if row[0] == key and tick - width <= row[1] < tick and row[2]
        ]
        expected.append(
            (
                key,
                tick,
                sum(row[2] for row in window_rows),
                window_rows[-1][1] if window_rows else None,
            )
        )
    assert_same_rows(
        actual_df.select("key", "tick", "trailing_count", "trailing_tick"), expected
    )


def test_count_ordered_pairs_matches_brute_force(ticks):
    rows, df = ticks
    expected = Counter()
    for first, second in permutations(rows, 2):
        expected[first[0]] += (
            first[2] * second[3] * (first[0] == second[0] and first[1] < second[1])
        )
    actual_df = running.count_ordered_pairs(
        df, ["key"], ["coarse", "fine", "tick"], "a", "b"
    )
    assert_same_rows(actual_df.select("key", "pair_count"), expected.items())


@pytest.mark.parametrize("descending", [True, False])
def test_global_row_numbers_are_consecutive(spark, descending):
    rng = random.Random(2)
    rows = [(f"id{i}", rng.choice([5, 5, 5, rng.randrange(20)])) for i in range(500)]
    df = create_dataframe(spark, rows, "id string, amount int")
    sorted_rows = sorted(
        rows, key=lambda row: (-row[1] if descending else row[1], row[0])
    )
    expected = [
        (row_number, *row) for row_number, row in enumerate(sorted_rows, start=1)
    ]
    assert_same_rows(
        add_global_row_number(df, build_sort_order("amount", "id", descending)),
        expected,
    )
    for expected_max_rows in (499, 500):
        assert_same_rows(
            add_global_row_number_small(
                df, build_sort_order("amount", "id", descending), expected_max_rows
            ),
            expected,
        )


def test_exact_percentiles_use_nearest_rank(spark):
    rng = random.Random(3)
    rows = [
        (sample_skewed_key(rng), rng.choice([7, rng.randrange(1000)]))
        for _ in range(600)
    ] + [("single", 1)]
    values_by_key = defaultdict(list)
    for key, value in sorted(rows):
        values_by_key[key].append(value)
    percentiles = {"p1": 1, "p50": 50, "p90": 90, "top": 100}
    expected = [
        (
            key,
            len(values),
            *(
                values[math.ceil(len(values) * percentile / 100) - 1]
                for percentile in percentiles.values()
            ),
        )
        for key, values in values_by_key.items()
    ]
    df = create_dataframe(spark, rows, "key string, value bigint")
    assert_same_rows(exact_percentiles(df, ["key"], "value", percentiles), expected)


def timestamp_at_second(seconds):
    return parse_utc("2024-01-01 23:58") + timedelta(seconds=seconds)


def test_gap_equal_to_timeout_continues_session(spark):
    rows = [
        ("a", timestamp_at_second(second), page)
        for second, page in [(0, 1), (0, 1), (60, 2), (120, 1), (180.001, 1)]
    ]
    df = create_dataframe(
        spark,
        [*rows, ("b", timestamp_at_second(150), 2)],
        "key string, time timestamp, page int",
    )
    assert_same_rows(
        sessionize(df, "key", "time", 60, {"ones": col("page") == 1}, distinct="page"),
        [
            ("a", timestamp_at_second(0), timestamp_at_second(120), 3, 2),
            ("a", timestamp_at_second(180.001), timestamp_at_second(180.001), 1, 1),
            ("b", timestamp_at_second(150), timestamp_at_second(150), 0, 1),
        ],
    )


def test_spans_merge_when_nested_or_sharing_a_start_time(spark):
    intervals = [(0, 5), (0, 900), (10, 20), (950, 951), (1012, 1013)]
    spans = [
        ("a", timestamp_at_second(start), timestamp_at_second(end), 1)
        for start, end in intervals
    ]
    df = create_dataframe(
        spark, spans, "key string, started_at timestamp, ended_at timestamp, n int"
    )
    expected = [
        ("a", timestamp_at_second(0), timestamp_at_second(951), 4),
        ("a", timestamp_at_second(1012), timestamp_at_second(1013), 1),
    ]
    assert_same_rows(merge_spans(df, "key", 60, ["n"]), expected)


def test_join_details_matches_null_keys_and_narrower_key_types(spark):
    df = create_dataframe(spark, [(1, None), (None, 1), (2, 2)], "a bigint, b bigint")
    details_df = create_dataframe(
        spark, [(1, None, "first"), (None, 1, "second")], "a int, b int, note string"
    )
    assert_same_rows(
        join_details(df, details_df, ["a", "b"], "left"),
        [(1, None, "first"), (None, 1, "second"), (2, 2, None)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_salted_join_matches_unsalted_join(spark, how):
    rng = random.Random(4)

    def create_join_input(name):
        keys = (
            ["both"] * 30
            + [name] * 15
            + [None] * 15
            + [sample_skewed_key(rng) for _ in range(12)]
        )
        return create_dataframe(
            spark,
            [(key, rng.choice([None, 1, 2])) for key in keys],
            f"key string, {name} int",
        )

    left_df = create_join_input("l")
    right_df = create_join_input("r")
    unsalted_df = left_df.withColumn("in_l", lit(True)).join(
        right_df.withColumn("in_r", lit(True)), "key", how
    )
    expected_df = unsalted_df.select(
        "key", "l", "r", col("in_l").eqNullSafe(col("in_r"))
    )
    assert_same_rows(
        salted_join(left_df, right_df, ["key"], how, band_rows=4), expected_df
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "true")
    single_partition_df = spark.range(0, 400, 1, 1)
    left_df, right_df = (
        single_partition_df.select(lit("hot").alias("key"), col("id").alias(name))
        for name in "lr"
    )
    partition_sizes = dict(
        salted_join(left_df, right_df, ["key"], band_rows=25)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert sum(partition_sizes.values()) == 400 * 400
    assert max(partition_sizes.values()) < 400 * 400 / 4


def test_salted_join_salts_only_keys_listed_in_sizes(spark):
    keys_df = spark.range(0, 400, 1, 1).select(
        "id", when(col("id") < 200, "listed").otherwise("other").alias("key")
    )
    left_df, right_df = (keys_df.withColumnRenamed("id", name) for name in "lr")
    sizes_df = create_dataframe(
        spark, [("listed", 200, 200)], "key string, left_rows bigint, right_rows bigint"
    )
    joined_df = salted_join(
        left_df, right_df, ["key"], band_rows=25, sizes=sizes_df
    ).withColumn("task", spark_partition_id())
    actual_df = joined_df.groupBy("key").agg(
        F.count("*"), count_distinct("l", "r"), count_distinct("task") > 1
    )
    assert_same_rows(
        actual_df,
        [
            ("listed", 200 * 200, 200 * 200, True),
            ("other", 200 * 200, 200 * 200, False),
        ],
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**20])
def test_enrichment_is_the_same_below_and_above_broadcast_threshold(
    spark, max_broadcast_bytes
):
    df = create_dataframe(spark, [("a",), ("a",), ("z",), (None,)], "key string")
    lookup = [{"key": "a", "site": {"city": "Gdynia"}}, {"key": "b"}]
    actual_df = enrich_with_lookup(
        df,
        lookup,
        "key string, site struct<city: string>",
        ["key"],
        max_broadcast_bytes,
    )
    assert_same_rows(
        actual_df, [*[("a", {"city": "Gdynia"})] * 2, ("z", None), (None, None)]
    )


@pytest.mark.parametrize(
    ("wide_from", "tile_rows"),
    [(2, 4096), (2, 16), (12, 4096), (12, 3), (1000, 4096)],
    ids=[
        "more wide owners than bits",
        "the same in tiles",
        "a few wide",
        "tiles smaller than a list",
        "none wide",
    ],
)
def test_top_cooccurring_items_are_exact_for_any_number_of_large_baskets(
    spark, wide_from, tile_rows
):
    rng = random.Random(5)
    basket_sizes = [120, 60, 30, 15, *(rng.randint(1, 5) for _ in range(100))]
    baskets = [
        [f"i{item}" for item in rng.sample(range(150), size)] for size in basket_sizes
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    ranked_by_item = defaultdict(list)
    for (item, other_item), count in sorted(
        pair_counts.items(), key=lambda entry: (-entry[1], entry[0])
    ):
        ranked_by_item[item].append(
            (item, len(ranked_by_item[item]) + 1, other_item, count)
        )
    rows = [
        (basket_id, item)
        for basket_id, basket in enumerate(baskets)
        for item in basket * 2
    ]
    df = create_dataframe(spark, rows, "who int, what string")
    actual_df = top_cooccurring_items(df, "who", "what", 3, wide_from, tile_rows)
    assert_same_rows(
        actual_df,
        [row for ranked_rows in ranked_by_item.values() for row in ranked_rows[:3]],
    )


@pytest.mark.parametrize(
    ("wide_from", "popular_from", "most_popular"),
    [(30, 1, 1000), (30, 8, 1000), (3, 8, 1000), (30, 1, 4), (30, 1000, 1000)],
    ids=[
        "all popular",
        "some popular",
        "the same in bands",
        "more popular than the list holds",
        "none popular",
    ],
)
def test_top_cooccurring_items_are_exact_for_any_number_of_popular_items(
    spark, monkeypatch, wide_from, popular_from, most_popular
):
    monkeypatch.setattr(cooccurrence, "MAX_POPULAR_ITEMS", most_popular)
    monkeypatch.setattr(cooccurrence, "_PAIRS_WORTH_A_TASK", 50)
    rng = random.Random(8)
    rows = [
        (
            f"o{rng.randrange(120)}",
            rng.choice([sample_skewed_key(rng), f"i{rng.randrange(90)}"]),
        )
        for _ in range(800)
    ]
    rows += [
        (basket_id, item)
        for basket_id in ("wide", "")
        for item in ["hot", "", *(f"i{n}" for n in range(40))]
    ]
    rows += [
        ("wide", "seen by one wide owner"),
        ("alone", "seen alone"),
        ("o1", ""),
        ("o1", "HOT"),
    ]
    baskets = defaultdict(set)
    for basket_id, item in rows:
        baskets[basket_id].add(item)
    pair_counts = Counter(
        pair for basket in baskets.values() for pair in permutations(basket, 2)
    )
    ranked_by_item = defaultdict(list)
    for (item, other_item), count in sorted(
        pair_counts.items(), key=lambda entry: (-entry[1], entry[0])
    ):
        ranked_by_item[item].append(
            (item, len(ranked_by_item[item]) + 1, other_item, count)
        )
    rows_with_nulls = [
        (None, "hot"),
        (None, "i1"),
        ("o1", None),
        ("wide", None),
        (None, None),
    ]
    df = create_dataframe(
        spark, (rows + rows_with_nulls) * 2, "who string, what string"
    )
    actual_df = top_cooccurring_items(
        df, "who", "what", 3, wide_from, popular_from=popular_from
    )
    assert_same_rows(
        actual_df,
        [row for ranked_rows in ranked_by_item.values() for row in ranked_rows[:3]],
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, "a"), (None, "b"), (1, None), (1, "a"), (1, "a"), (2, "b")]]
)
def test_top_cooccurring_items_is_empty_when_no_items_share_a_basket(spark, rows):
    assert_same_rows(
        top_cooccurring_items(
            create_dataframe(spark, rows, "who int, what string"), "who", "what", 3
        ),
        [],
    )


def test_frequent_values_stay_within_error_bound_when_counter_capacity_is_exceeded(
    spark, setting
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    rng = random.Random(6)
    values = [""] * 400 + ["b"] * 200 + ["c"] * 90 + [f"rare{i}" for i in range(1310)]
    rng.shuffle(values)
    df = create_dataframe(
        spark, [(value,) for value in [*values, None]], "value string"
    )
    rows_by_value = {
        row["value"]: row
        for row in collect_dicts(
            find_frequent_values(df, "value", min_share=0.1, max_error=0.05)
        )
    }
    assert set(rows_by_value) == {"", "b"}
    for value, row in rows_by_value.items():
        assert row["total_count"] == 2000
        assert 0 < values.count(value) - row["estimated_count"] < 100


def test_collect_pages_paginates_across_partitions_and_handles_null_keys(spark):
    rows = [("a", value) for value in (5, 1, 1, 1, 4, None)] + [(None, 2), ("b", None)]
    pages_df = collect_pages(
        create_dataframe(spark, rows, "key string, value int"), "key", "value", 2
    )
    assert to_sorted_tuples(pages_df) == to_sorted_tuples(
        [("a", 1, [1, 1]), ("a", 2, [1, 4]), ("a", 3, [5]), (None, 1, [2])]
    )


def test_collect_sorted_handles_lists_longer_than_page_size(spark):
    rng = random.Random(7)
    rows = [
        (
            rng.choice([None, sample_skewed_key(rng)]),
            rng.choice([None, 3, rng.randrange(99)]),
        )
        for _ in range(400)
    ]
    df = create_dataframe(spark, [*rows, ("empty", None)], "key string, value int")
    expected_df = df.groupBy("key").agg(sort_array(collect_list("value")), F.count("*"))
    assert_same_rows(collect_sorted(df, "key", "value", page_size=10), expected_df)
