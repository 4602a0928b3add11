"""SimHash near-duplicate detection, using pigeonhole blocking to find fingerprints within a small Hamming distance."""

from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    explode,
    format_string,
    lit,
    struct,
    xxhash64,
)

from shoptrail.llm.columns import quoted_col, pack_columns, text_of, with_arrow_columns
from shoptrail.llm.components import connected_components
from shoptrail.operators.joins import join_details
from shoptrail.operators.lookup import create_dataframe
from shoptrail.operators.ranking import top_k_per_group
from shoptrail.storage import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1


def simhash_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_rows: int = 512,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with its id, its ``fingerprint`` as 16 hex digits, and its ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is the
    smallest id in the connected component. No link is missed. Fingerprints are deduplicated before the search, and
    the texts are never shuffled. ``bucket_rows`` only affects performance; see ``find_near_duplicate_pairs``.

    Texts are never truncated. Null, empty and blank texts have fingerprint zero and are linked like any other.
    Duplicate rows are preserved. A row with a null id belongs to its text's component but is ignored when choosing
    ``component_id``. Empty input returns an empty DataFrame, and other columns are ignored.
    """
    members = _assign_components(
        docs, shingle_words, max_distance, bucket_rows, id_column, text_column
    )
    hex_fingerprint = format_string("%016x", "fingerprint").alias("fingerprint")
    return members.select(col("id").alias(id_column), hex_fingerprint, "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_rows: int = 512,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row per ``simhash_groups`` component, choosing the smallest id.

    Ties are broken by a hash of the text, then by a hash of the whole row. The set of rows to drop grows with the
    corpus, so it is never broadcast: the texts are shuffled once for a sort-merge join, regardless of input size.
    """
    members = _assign_components(
        docs, shingle_words, max_distance, bucket_rows, id_column, text_column
    )
    key_columns = ["id", "text_hash"]
    candidates = materialize(
        members.dropna(subset="root")
        .groupBy("root", "component_id", *key_columns)
        .count()
    )
    canonical = candidates.filter(col("id").eqNullSafe(col("component_id")))
    canonical = canonical.groupBy("root", "id").agg(
        F.min("text_hash").alias("text_hash"), lit(True).alias("wins")
    )
    flagged = join_details(candidates, canonical.drop("root"), key_columns, "left")
    duplicate_keys = flagged.filter(col("wins").isNull() | (col("count") > 1))
    duplicate_keys = materialize(
        duplicate_keys.select(struct(*key_columns).alias("identity"), "wins")
    )

    text_hash = xxhash64(text_of(text_column)).alias("text_hash")
    keyed_docs = pack_columns(
        docs, identity=struct(quoted_col(id_column).alias("id"), text_hash)
    )
    deduplicated = keyed_docs.join(
        duplicate_keys.hint("merge"), "identity", "left_anti"
    ).select("row")
    if not duplicate_keys.filter("wins").isEmpty():
        tie_breaker = xxhash64(col("row").cast("string"))
        tied_rows = keyed_docs.join(
            duplicate_keys.filter("wins"), "identity", "left_semi"
        ).select("row", "identity.*")
        deduplicated = deduplicated.union(
            top_k_per_group(tied_rows, key_columns, [tie_breaker], 1).select("row")
        )
    return deduplicated.select("row.*")


def compute_simhash(text: bytes, shingle_words: int = 3) -> int:
    """Return the SimHash of UTF-8 text as a signed integer. A bit is set if over half of the shingle hashes set it.

    Only ASCII letters are lowercased. A text shorter than a shingle is one shingle, and one without words returns 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1).tobytes(),
        "big",
        signed=True,
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return all pairs of the distinct ``fingerprint`` values within Hamming distance ``max_distance``. Pairs may repeat.

    The bits are split into ``max_distance + 2`` blocks, so a matching pair agrees on at least two. Each combination
    of two blocks is a mask used to bucket the fingerprints. Buckets larger than ``bucket_rows`` are subdivided before
    the self-join: their remaining bits are split into ``max_distance + 1`` blocks, one of which a matching pair must
    also share. This repeats until no bucket is oversized, and terminates because a bucket with b remaining bits
    holds at most 2^b fingerprints.
    """
    if not 0 <= max_distance <= 16 or bucket_rows < 2**max_distance:
        raise ValueError(
            "max_distance must be 0 to 16, and bucket_rows at least 2 to that power"
        )
    masks = [
        left | right
        for left, right in combinations(_build_block_masks(0, max_distance + 2), 2)
    ]
    entries = fingerprints.select(
        "fingerprint", explode(lit(masks).cast("array<bigint>")).alias("mask")
    )
    bucket_keys = ["mask", "bits"]
    is_oversized = col("count") > bucket_rows
    small_buckets = []
    while True:
        entries = entries.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))
        bucket_sizes = materialize(
            entries.groupBy(*bucket_keys).count().filter(col("count") > 1)
        )
        entries = materialize(entries.join(bucket_sizes, bucket_keys))
        small_buckets.append(entries.filter(~is_oversized).drop("count"))
        # Safe to collect: the number of masks is bounded by the parameters, regardless of data size.
        oversized_masks = [
            mask
            for (mask,) in bucket_sizes.filter(is_oversized)
            .select("mask")
            .distinct()
            .collect()
        ]
        if not oversized_masks:
            break
        refinements = [
            (mask, mask | block)
            for mask in oversized_masks
            for block in _build_block_masks(mask, max_distance + 1)
        ]
        refined_masks = create_dataframe(
            entries.sparkSession, refinements, "mask bigint, finer bigint"
        )
        entries = entries.filter(is_oversized).join(refined_masks, "mask")
        entries = entries.select("fingerprint", col("finer").alias("mask")).distinct()

    entries = reduce(DataFrame.unionByName, small_buckets)
    left, right = col("fingerprint"), col("other")
    candidates = entries.join(
        entries.withColumnRenamed("fingerprint", "other"), bucket_keys
    )
    return candidates.filter(
        (left < right) & (bit_count(left.bitwiseXOR(right)) <= max_distance)
    ).select(left, right)


def _build_block_masks(mask: int, n_blocks: int) -> list[int]:
    """Distribute the bits not set in ``mask`` round-robin across ``n_blocks`` signed masks."""
    bit_values = [1 << bit for bit in range(FINGERPRINT_BITS - 1)] + [
        -1 << FINGERPRINT_BITS - 1
    ]
    free_bits = [value for value in bit_values if not value & mask]
    return [sum(free_bits[offset::n_blocks]) for offset in range(n_blocks)]


def _assign_components(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    bucket_rows: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return ``id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``root`` for each document.

    ``root`` is the smallest fingerprint in the component, or null if the component has only one document.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [[compute_simhash(text, shingle_words) for text in texts.to_pylist()]]

    doc_hashes = docs.select(
        quoted_col(id_column).alias("id"), text_of(text_column).alias("text")
    )
    doc_hashes = with_arrow_columns(
        doc_hashes,
        [col("text").cast("binary")],
        compute_fingerprints,
        "fingerprint bigint",
    )
    doc_hashes = materialize(
        doc_hashes.select("id", xxhash64("text").alias("text_hash"), "fingerprint")
    )

    fingerprints = materialize(
        doc_hashes.groupBy("fingerprint").agg(
            F.min("id").alias("first_id"), count("*").alias("copies")
        )
    )
    roots = connected_components(
        find_near_duplicate_pairs(fingerprints, max_distance, bucket_rows)
    )
    duplicates = fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    duplicates = duplicates.filter(col("root").isNotNull() | (col("copies") > 1))
    duplicates = materialize(
        duplicates.withColumn("root", coalesce("root", "fingerprint"))
    )
    duplicates = join_details(
        duplicates,
        duplicates.groupBy("root").agg(F.min("first_id").alias("component_id")),
        ["root"],
    )
    members = join_details(
        doc_hashes,
        duplicates.select("fingerprint", "root", "component_id"),
        ["fingerprint"],
        "left",
    )
    return members.withColumn("component_id", coalesce("component_id", "id"))
