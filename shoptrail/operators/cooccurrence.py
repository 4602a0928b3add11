"""Exact top-k item co-occurrence, ranked by the number of shared owners.

Generating all item pairs per owner is quadratic, and a crawler or guest account owns nearly every item. The
owners with the most items ("wide" owners) are therefore excluded from pair generation. Each is assigned one bit
in a per-item bitmask, so the bitwise AND of two masks gives the wide owners those items share. An item's top
partners then come from two candidate sets:

* Items that co-occur with it under any remaining owner. Shared wide owners are added to the count from the masks.
* The top items by shared bits alone. These depend only on the item's mask, so they are computed once per
  distinct mask, considering only the lowest few ids of each other mask.

Any other item shares only wide owners with it and ranks below every candidate in the second set.

The remaining owners still produce far more pairs than input rows, so shuffle size is minimized: popular items
are encoded by rank, and pairs involving any other ("rare") item are partitioned by that item.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    explode,
    floor,
    get,
    inline,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from shoptrail.operators.joins import join_details, salted_join
from shoptrail.operators.ranking import (
    build_sort_order,
    add_global_row_number,
    top_k,
    top_k_per_group,
)
from shoptrail.storage import materialize

# Wide owners beyond this limit each have under 1/64 of the rows and use the salted join like other owners.
MASK_BITS = 64
_MASKS_AT_ONCE = 64
# Caps the broadcast table of popular items. Any item beyond this limit has under 1/50,000 of the rows.
MAX_POPULAR_ITEMS = 50_000
_PAIRS_WORTH_A_TASK = 100_000


def top_cooccurring_items(
    df: DataFrame,
    owner: str,
    item: str,
    k: int,
    wide_from: int = 200,
    tile_rows: int = 4096,
    popular_from: int = 20,
) -> DataFrame:
    """Return up to ``k`` rows of ``item``, ``place``, ``partner`` and ``shared_owners`` per item.

    Ties are broken by id and all owners are counted. The tuning parameters affect only performance: ``wide_from``
    is the minimum item count of a wide owner, ``tile_rows`` is the number of masks on each side of a task's
    comparison tile, and ``popular_from`` is the minimum owner count of a popular item.
    """
    links = materialize(
        df.select(col(owner).alias("owner"), col(item).alias("item"))
        .dropna()
        .distinct()
    )
    owner_counts = links.groupBy("item").count().filter(col("count") >= popular_from)
    popular = materialize(
        top_k(owner_counts, build_sort_order("count", "item"), MAX_POPULAR_ITEMS).drop(
            "count"
        )
    )
    by_owner = links.join(broadcast(popular), "item", "left").groupBy("owner")
    owner_sizes = materialize(
        by_owner.agg(F.count("*").alias("width"), F.count("place").alias("n_popular"))
    )
    top_owners = top_k(
        owner_sizes.filter(col("width") >= wide_from),
        build_sort_order("width", "owner"),
        MASK_BITS,
    )
    bit = call_function("shiftleft", lit(1).cast("bigint"), col("place") - 1)
    wide_owners = broadcast(materialize(top_owners.select("owner", bit.alias("bit"))))
    masks = materialize(
        links.join(wide_owners, "owner")
        .groupBy("item")
        .agg(bit_or("bit").alias("mask"))
    )

    items = materialize(popular.join(masks, "item", "full").fillna({"mask": 0}))
    narrow_links = (
        links.join(wide_owners, "owner", "left_anti")
        .join(items, "item", "left")
        .fillna({"mask": 0})
    )
    narrow_owner_sizes = owner_sizes.join(wide_owners, "owner", "left_anti")
    pairs = _count_pairs(
        narrow_links, items.filter("place IS NOT NULL"), narrow_owner_sizes, wide_from
    )
    candidates = _top_partners_from_pairs(pairs, k).unionByName(
        _top_partners_from_masks(masks, k, tile_rows)
    )
    # A pair in both candidate sets has its full count in the first and a partial count in the second.
    counts = candidates.groupBy("item", "partner").agg(
        F.max("shared_owners").alias("shared_owners")
    )
    return _top_k_partners(counts, "item", k)


def _top_k_partners(pairs: DataFrame, group_col: str, k: int) -> DataFrame:
    return top_k_per_group(
        pairs, [group_col], build_sort_order("shared_owners", "partner"), k
    )


def _count_pairs(
    links: DataFrame, popular: DataFrame, owner_sizes: DataFrame, band_rows: int
) -> DataFrame:
    """Return one row per co-occurring item pair in ``links``, with both masks and the ``count`` of shared owners.

    Pairs of popular items repeat often, so they are partially aggregated before the shuffle. Ranks are decoded
    to ids and masks only after the pairs are counted.
    """
    links, owner_sizes, popular = (
        materialize(links),
        materialize(owner_sizes),
        broadcast(popular),
    )
    as_item = {"place": "rank"}
    as_partner = {"place": "partner_rank", "item": "partner", "mask": "partner_mask"}
    popular_links = links.filter("place IS NOT NULL").select("owner", "place")
    ranks = popular_links.withColumnsRenamed(as_item)
    partner_ranks = popular_links.withColumnsRenamed(as_partner)
    # Spark infers the second predicate for only one join. Making it explicit lets both joins reuse the same shuffle.
    rare = links.filter("place IS NULL AND item IS NOT NULL").select(
        "owner", "item", "mask"
    )
    rare_partners = rare.withColumnsRenamed(as_partner)

    n_popular = col("n_popular")
    n_rare = col("width") - col("n_popular")
    n_mixed, n_both_rare = owner_sizes.agg(
        F.sum(n_rare * n_popular), F.sum(n_rare * (n_rare - 1) / 2)
    ).first()

    def join_on_owner(
        left: DataFrame, right: DataFrame, left_rows: Column, right_rows: Column
    ) -> DataFrame:
        sizes = owner_sizes.select(
            "owner", left_rows.alias("left_rows"), right_rows.alias("right_rows")
        )
        return salted_join(
            left, right, ["owner"], band_rows=band_rows, sizes=sizes
        ).drop("owner", "is_matched")

    both_popular = join_on_owner(ranks, partner_ranks, n_popular, n_popular).filter(
        "rank < partner_rank"
    )
    mixed = join_on_owner(rare, partner_ranks, n_rare, n_popular)
    both_rare = join_on_owner(rare, rare_partners, n_rare, n_rare).filter(
        "item < partner"
    )
    return (
        both_popular.groupBy("rank", "partner_rank")
        .count()
        .join(popular.withColumnsRenamed(as_item), "rank")
        .drop("rank")
        .unionByName(_count_rare_pairs(mixed, n_mixed or 0))
        .join(popular.withColumnsRenamed(as_partner), "partner_rank")
        .drop("partner_rank")
        .unionByName(_count_rare_pairs(both_rare, n_both_rare or 0))
    )


def _count_rare_pairs(pairs: DataFrame, size: float) -> DataFrame:
    """Count rare-item pairs, which seldom repeat within a task, after repartitioning by item alone.

    ``size`` is the number of input pairs. Co-locating an item's pairs improves compression and lets a single
    task reduce them to the top k.
    """
    # Each task sorts twice, to count and then to rank, so large inputs get twice the usual number of partitions.
    max_partitions = 2 * int(
        pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    pairs = pairs.repartition(
        min(int(size / _PAIRS_WORTH_A_TASK) + 1, max_partitions), "item"
    )
    # groupBy would hold the partial and final aggregation tables in the same task, using more memory than one sort.
    window = Window.partitionBy(*pairs.columns).orderBy("item")
    count = F.count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        pairs.withColumns({"count": count, "copy": row_number().over(window)})
        .filter("copy = 1")
        .drop("copy")
    )


def _top_partners_from_pairs(pairs: DataFrame, k: int) -> DataFrame:
    """Return each item's top ``k`` partners from the counted ``pairs``, considering both directions of each pair."""
    shared_wide_owners = F.bit_count(col("mask").bitwiseAND(col("partner_mask")))
    counts = pairs.withColumn("shared_owners", col("count") + shared_wide_owners)
    reversed_pair = struct(col("partner").alias("item"), col("item").alias("partner"))
    symmetric_pairs = counts.select(
        inline(array(struct("item", "partner"), reversed_pair)), "shared_owners"
    )
    return _top_k_partners(symmetric_pairs, "item", k).drop("place")


def _top_partners_from_masks(masks: DataFrame, k: int, tile_rows: int) -> DataFrame:
    """Return each item's top partners by shared wide owners alone, fetching ``k + 1`` to allow for a self-match.

    Candidates are split into blocks (``shelf``) by descending bit count, and every mask is compared with the first
    block. A candidate can't share more bits than it has set, so later blocks are pruned for a mask unless they
    could tie or beat its current results.
    """
    wanted, bit_count = k + 1, F.bit_count("mask")
    candidates = top_k_per_group(masks, ["mask"], [asc("item")], wanted)
    candidates = candidates.select(
        "mask", col("item").alias("partner"), (col("place") == 1).alias("leads")
    )
    blocks = add_global_row_number(candidates, [desc(bit_count), asc("partner")])
    blocks = blocks.withColumn("shelf", floor((col("place") - 1) / tile_rows))
    last_block_by_bits = dict(blocks.groupBy(bit_count).max("shelf").collect())
    last_block = [
        max(
            (block for bits, block in last_block_by_bits.items() if bits >= n),
            default=0,
        )
        for n in range(MASK_BITS + 1)
    ]

    probes = blocks.filter("leads").select(
        "mask", col("shelf").alias("lane"), lit(0).cast("bigint").alias("shelf")
    )
    matches = materialize(_compare_in_tiles(probes, blocks, wanted))
    if last_block[0] > 0:
        min_bits = (
            when(F.count("*") == wanted, F.min("shared_owners"))
            .otherwise(0)
            .cast("int")
        )
        bounds = matches.groupBy("mask", "lane").agg(
            get(lit(last_block), min_bits).cast("bigint").alias("last")
        )
        probes = bounds.filter("last > 0").select(
            "mask", "lane", explode(sequence(lit(1), "last")).alias("shelf")
        )
        matches = _top_k_partners(
            matches.union(_compare_in_tiles(probes, blocks, wanted)), "mask", wanted
        )
    pairs = join_details(
        masks,
        matches.filter("shared_owners > 0").select("mask", "partner", "shared_owners"),
        ["mask"],
    )
    return pairs.filter(col("item") != col("partner")).select(
        "item", "partner", "shared_owners"
    )


def _compare_in_tiles(probes: DataFrame, blocks: DataFrame, wanted: int) -> DataFrame:
    """Return the top ``wanted`` partners per mask and probed block, replicating blocks per mask group (``lane``)."""

    def compare_tile(masks: pa.Table, block: pa.Table) -> pa.Table:
        block = block.sort_by("partner")
        probe_masks = masks["mask"].to_numpy().view(np.uint64)
        block_masks = block["mask"].to_numpy().view(np.uint64)
        chunks = np.split(
            probe_masks[:, None],
            range(_MASKS_AT_ONCE, len(probe_masks), _MASKS_AT_ONCE),
        )
        sorted_indices = (
            np.argsort(~np.bitwise_count(chunk & block_masks), kind="stable")
            for chunk in chunks
        )
        top_indices = np.vstack(
            [indices[:, :wanted].copy() for indices in sorted_indices]
        )
        shared_counts = np.bitwise_count(
            probe_masks[:, None] & block_masks[top_indices]
        ).astype(np.int64)
        pairs = masks.select(["mask", "lane"]).take(
            np.arange(len(probe_masks)).repeat(top_indices.shape[1])
        )
        pairs = pairs.append_column(
            "partner", block["partner"].take(top_indices.ravel())
        )
        return pairs.append_column("shared_owners", pa.array(shared_counts.ravel()))

    tile_keys, probes = ["shelf", "lane"], materialize(probes)
    candidates = blocks.select("shelf", "mask", "partner").join(
        materialize(probes.select(*tile_keys).distinct()), "shelf"
    )
    schema = candidates.select(
        "mask", "lane", "partner", col("lane").alias("shared_owners")
    ).schema
    # An explicit partition count stops AQE from coalescing partitions that are small but compute-heavy.
    num_partitions = int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    masks, candidates = (
        side.repartition(num_partitions, *tile_keys).groupBy(*tile_keys)
        for side in (probes, candidates)
    )
    return masks.cogroup(candidates).applyInArrow(compare_tile, schema)
