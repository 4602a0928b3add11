"""Unsupervised log template mining.

Messages are grouped by logger, level and word count, then compared position by position. A template's constant
words always co-occur, so they have identical support, whereas parameter values vary independently. A single word,
as in ``job started`` and ``job failed``, is also treated as constant if its position has very low cardinality.
Messages with the same constant words form a cluster, and the cluster's template keeps each word that is identical
across all its messages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    md5,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from shoptrail.operators.joins import join_details
from shoptrail.storage import materialize

WILDCARD = "<*>"
_MESSAGE_GROUP_KEYS = ["logger", "log_level", "word_count"]
# Keyword thresholds: maximum distinct words at the position, and minimum distinct messages containing the word.
_KEYWORD_VARIANTS = 3
_KEYWORD_USES = 5


def assign_templates(entries: DataFrame, min_support: float = 0.02) -> DataFrame:
    """Return ``line_id``, ``logger``, ``log_level``, ``template_id``, ``template`` and ``parameters`` for each entry.

    A word is constant only if it occurs in at least a ``min_support`` fraction of its group's distinct messages.
    Messages are deduplicated first, so a heavily repeated message neither causes data skew nor appears constant.
    """
    words = regexp_extract_all("message", lit(r"\S+"), 0)
    lines = entries.select("line_id", "logger", "log_level", words.alias("words"))
    lines = materialize(
        lines.withColumn("message_id", _fingerprint("logger", "log_level", "words"))
    )
    messages = materialize(
        lines.groupBy("message_id", "logger", "log_level", "words")
        .agg(count("*").alias("line_count"))
        .withColumn("word_count", size("words"))
    )
    with_constants = messages.join(
        _find_constant_words(messages, min_support), "message_id", "left"
    )
    cluster_id = _fingerprint(*_MESSAGE_GROUP_KEYS, "fixed_words").alias("cluster_id")
    clustered = materialize(with_constants.select("message_id", "words", cluster_id))
    templates = join_details(
        clustered.select("message_id", "cluster_id"),
        _find_shared_words(clustered),
        ["cluster_id"],
    )

    template_words = coalesce("agreed", "words")
    template = array_join(template_words, " ", WILDCARD)
    parameters = array_compact(
        zip_with(
            "words",
            template_words,
            lambda word, constant: when(constant.isNull(), word),
        )
    )
    return join_details(lines, templates, ["message_id"], "left").select(
        "line_id",
        "logger",
        "log_level",
        xxhash64("logger", "log_level", template).alias("template_id"),
        template.alias("template"),
        parameters.alias("parameters"),
    )


def _fingerprint(*columns: str) -> Column:
    return unhex(md5(to_json(struct(*columns))))


def _find_constant_words(messages: DataFrame, min_support: float) -> DataFrame:
    """Return each message's frequent words that are keywords or have the same support as another of its words."""
    position_keys = [*_MESSAGE_GROUP_KEYS, "position"]
    exploded = messages.select(
        "message_id",
        *_MESSAGE_GROUP_KEYS,
        "line_count",
        posexplode("words").alias("position", "word")
    )
    support = struct(count("*").alias("messages"), F.sum("line_count").alias("lines"))
    vocabulary = materialize(
        exploded.groupBy(*position_keys, "word").agg(support.alias("support"))
    )

    message_count = col("support.messages")
    position_stats = vocabulary.groupBy(*position_keys).agg(
        count("*").alias("variants"), F.sum(message_count).alias("all_uses")
    )
    is_keyword = (col("variants") <= _KEYWORD_VARIANTS) & (
        message_count >= _KEYWORD_USES
    )
    frequent_words = (
        join_details(
            vocabulary.filter(message_count > 1), position_stats, position_keys
        )
        .filter(message_count >= min_support * col("all_uses"))
        .select(*position_keys, "word", "support", is_keyword.alias("is_keyword"))
    )
    candidates = (
        join_details(exploded, frequent_words, [*position_keys, "word"])
        .groupBy("message_id")
        .agg(
            collect_list(struct("position", "word", "support", "is_keyword")).alias(
                "found"
            )
        )
    )

    def is_constant(word: Column) -> Column:
        same_support = F.filter(
            "found", lambda other: other["support"] == word["support"]
        )
        return word["is_keyword"] | (size(same_support) > 1)

    constant_words = sort_array(F.filter("found", is_constant))
    return candidates.select("message_id", constant_words.alias("fixed_words")).filter(
        size("fixed_words") > 0
    )


def _find_shared_words(clustered: DataFrame) -> DataFrame:
    """Return an array per cluster of the words shared by all its messages, with null at positions that differ."""
    shared_word = when(F.min("word") == F.max("word"), F.min("word"))
    return (
        clustered.select("cluster_id", posexplode("words").alias("position", "word"))
        .groupBy("cluster_id", "position")
        .agg(shared_word.alias("word"))
        .groupBy("cluster_id")
        .agg(
            sort_array(collect_list(struct("position", "word")))["word"].alias("agreed")
        )
    )
