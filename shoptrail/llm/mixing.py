"""Mixing sources to target weights by repeating and thinning their documents. Built-in functions only."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    try_divide,
    when,
)

from shoptrail.functions.draws import Draws
from shoptrail.llm.columns import (
    WORD_PATTERN,
    quoted_col,
    pack_columns,
    text_of,
    unpack_columns,
)
from shoptrail.operators.joins import join_details
from shoptrail.operators.lookup import create_dataframe
from shoptrail.operators.ranking import add_global_row_number
from shoptrail.storage import materialize

# Adds a column ``weight`` to a table of ``source`` and ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], others: float = 0.0
) -> Weighting:
    """Weights by the name of the source. Sources that aren't named weigh ``others``."""
    _validate_weights(*weights.values(), others)
    records = [(source, float(weight)) for source, weight in weights.items()]

    def weigh(sources: DataFrame) -> DataFrame:
        table = create_dataframe(
            sources.sparkSession, records, "source string, weight double"
        )
        return join_details(sources, table, ["source"], "left").fillna(
            {"weight": others}
        )

    return weigh


def cyclic_weights(first: float, *rest: float) -> Weighting:
    """The given weights, repeated over the sources in code point order, with the null source last."""
    _validate_weights(first, *rest)
    cycle = [float(weight) for weight in (first, *rest)]

    def weigh(sources: DataFrame) -> DataFrame:
        turn = ((col("place") - 1) % len(cycle)).cast("int")
        return add_global_row_number(sources, [asc_nulls_last("source")]).withColumn(
            "weight", get(lit(cycle), turn)
        )

    return weigh


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    *,
    budget: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
    keep_unused: bool = False,
    size_column: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """A corpus of ``budget`` times the input's size, in which the sources have shares according to their weights.

    Sizes are words, or the token counts in ``size_column``. No source's target exceeds ``max_repeats`` times its
    size; the excess goes to the other sources by weight. With a rate of target over size, each document is emitted
    floor(rate) times, and once more if a hash of the seed, its id and its text falls below the rate's fraction.
    Reruns therefore agree, and the documents are not shuffled unless the sources are too many to broadcast.

    Adds ``size``, ``source_size``, ``target``, ``copies`` (of this document) and ``copy`` (1 to ``copies``). With
    ``keep_unused``, a document that the mix leaves out is returned once, with 0 in the last two.

    Null is a source like any other. A null or empty text, or a null or negative count, has size 0 and is repeated
    at its source's rate; a source of size 0 gives nothing. Texts count whole, however long. Repeated rows each
    count, and get the same number of copies. An empty table gives an empty one.
    """
    if budget < 0 or max_repeats <= 0:
        raise ValueError(
            "budget must not be negative, and max_repeats must be positive"
        )
    text = text_of(text_column)
    size = (
        greatest(quoted_col(size_column), lit(0))
        if size_column
        else regexp_count(text, lit(WORD_PATTERN))
    )
    sized = pack_columns(
        docs,
        source=quoted_col(source_column).cast("string"),
        size=size.cast("bigint"),
        draw=Draws(seed, quoted_col(id_column), text).fraction("extra copy"),
    )
    sources = materialize(
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets = compute_source_targets(weighting(sources), budget, max_repeats)

    rate = least(
        coalesce(try_divide("target", "source_size"), lit(0.0)), lit(max_repeats)
    )
    copies = floor(rate) + (col("draw") < rate - floor(rate)).cast("bigint")
    allotted = join_details(sized, targets, ["source"]).withColumn("copies", copies)
    if not keep_unused:
        allotted = allotted.filter(col("copies") > 0)
    emitted = allotted.withColumn(
        "copy", explode(sequence(least("copies", lit(1)), "copies"))
    )
    return unpack_columns(emitted, "size", "source_size", "target", "copies", "copy")


def compute_source_targets(
    sources: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """The ``target`` size for each row of ``source``, ``source_size`` and ``weight``.

    A target is the weight times a common level, up to the source's ceiling. The level rises until no further
    source is full; each step is one aggregation, so there may be any number of sources. If all sources with a
    weight are full, the targets fall short of the budget.
    """
    sources = materialize(sources.select("source", "source_size", "weight"))
    ceiling = col("source_size") * float(max_repeats)
    weight = col("weight")
    level = 0.0
    while True:
        is_full = ceiling <= weight * level
        unspent = F.sum("source_size") * float(budget) - F.sum(
            when(is_full, ceiling).otherwise(0.0)
        )
        fills_at = F.min(when(~is_full, try_divide(ceiling, weight)))
        needed, next_full_at = sources.agg(
            try_divide(unspent, F.sum(when(~is_full, weight))), fills_at
        ).first()
        if needed is None or needed <= level:
            break
        level = needed
        if level <= next_full_at:
            break
    return sources.select(
        "source", "source_size", least(ceiling, weight * level).alias("target")
    )


def _validate_weights(*weights: float) -> None:
    if not all(0 <= weight < float("inf") for weight in weights):
        raise ValueError("weights must be finite and not negative")
