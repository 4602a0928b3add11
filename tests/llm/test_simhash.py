import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import lit

from shoptrail.llm import queries
from shoptrail.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    simhash_groups,
)
from shoptrail.operators.lookup import create_dataframe
from tests.helpers import to_sorted_tuples
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    reference_connected_components,
    create_texts_df,
    words,
)


def compute_reference_fingerprint(text: str | None) -> int:
    tokens = [
        "".join(c.lower() if "A" <= c <= "Z" else c for c in word)
        for word in words(text)
    ]
    shingles = (
        [tokens[start : start + 3] for start in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def cluster_by_brute_force(texts_by_id: dict) -> list[tuple]:
    fingerprints = {
        doc_id: compute_reference_fingerprint(text)
        for doc_id, text in texts_by_id.items()
    }
    edges = [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= 2
    ]
    component_ids = reference_connected_components(fingerprints, edges)
    return to_sorted_tuples(
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    )


def test_simhash_duplicates_match_brute_force(spark, data_dir, documents):
    expected = cluster_by_brute_force({row["doc_id"]: row["text"] for row in documents})
    assert to_sorted_tuples(queries.simhash_duplicates(spark, data_dir)) == expected


def test_groups_match_brute_force_for_edge_cases_and_successive_edits(
    spark, many_partitions
):
    tokens = [f"w{index}" for index in range(2000)]
    revisions = []
    for edit in range(80):
        tokens[edit * 7] = f"edit{edit}"
        revisions.append(" ".join(tokens))
    texts = [*EDGE_CASE_TEXTS, *revisions, *["a hot copy"] * 50]
    assert to_sorted_tuples(
        simhash_groups(create_texts_df(spark, texts))
    ) == cluster_by_brute_force(dict(enumerate(texts)))


@pytest.mark.parametrize(
    ("max_distance", "bucket_rows"), [(0, 1), (1, 8), (2, 16), (2, 1000), (3, 60)]
)
def test_splitting_oversized_buckets_preserves_all_pairs(
    spark, max_distance, bucket_rows
):
    rng = random.Random(1)
    base_fingerprint = rng.getrandbits(64)
    fingerprints = {
        base_fingerprint
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in range(500)
    }
    signed_to_unsigned = {value - (value >> 63 << 64): value for value in fingerprints}
    fingerprints_df = create_dataframe(
        spark, [(value,) for value in signed_to_unsigned], "fingerprint bigint"
    )
    pairs = combinations(sorted(signed_to_unsigned), 2)
    expected = {
        (left, right)
        for left, right in pairs
        if (signed_to_unsigned[left] ^ signed_to_unsigned[right]).bit_count()
        <= max_distance
    }
    assert (
        set(
            to_sorted_tuples(
                find_near_duplicate_pairs(fingerprints_df, max_distance, bucket_rows)
            )
        )
        == expected
    )


def test_keeps_one_row_per_group_with_duplicates_nulls_and_conflicting_columns(spark):
    rows = [
        (5, "a b c d"),
        (5, "a b c d"),
        (7, "A b  c d"),
        (None, "a b c d"),
        (7, "e f g"),
        (None, "h i"),
        (2, None),
    ]
    docs = create_dataframe(
        spark, [*rows, (3, ""), (2, " ")], "doc_id bigint, text string"
    )
    docs = docs.withColumns(
        dict.fromkeys(("id", "fingerprint", "row", "place", "identity"), lit("mine"))
    )
    groups = to_sorted_tuples(simhash_groups(docs).select("doc_id", "component_id"))
    assert groups == to_sorted_tuples(
        [
            (5, 5),
            (5, 5),
            (7, 5),
            (None, 5),
            (7, 7),
            (None, None),
            (2, 2),
            (3, 2),
            (2, 2),
        ]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert (
        deduplicated_df.schema == docs.schema
        and deduplicated_df.exceptAll(docs).isEmpty()
    )
    assert to_sorted_tuples(
        deduplicated_df.filter("doc_id IS DISTINCT FROM 2").select("text")
    ) == [("a b c d",), ("e f g",), ("h i",)]
    assert deduplicated_df.filter("doc_id = 2").count() == 1


def test_empty_input_returns_no_groups(spark):
    assert simhash_groups(create_texts_df(spark, [])).isEmpty()
