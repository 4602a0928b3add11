"""Word frequencies.

Text is split into lines, and each line is stripped of trailing spaces and tokenised on single spaces. A word is a
token with punctuation removed; it keeps its case and may be empty. A line of only spaces produces no tokens.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    regexp_replace,
    replace,
    rtrim,
    split,
)

from shoptrail.operators.frequent import find_frequent_values
from shoptrail.operators.ranking import build_sort_order, top_k

# Characters removed from tokens.
PUNCTUATION = "-+.^:,"


def words(texts: DataFrame, column: str = "text") -> DataFrame:
    """Tokenise a column of lines or whole documents into one row per ``word``."""
    line = col("line")
    normalised_text = replace(
        replace(column, lit("\r\n"), lit("\n")), lit("\r"), lit("\n")
    )
    lines = texts.select(explode(split(normalised_text, "\n")).alias("line"))
    tokens = split(regexp_replace(rtrim(line), f"[{PUNCTUATION}]", ""), " ")
    return lines.filter((line == "") | (rtrim(line) != "")).select(
        explode(tokens).alias("word")
    )


def word_counts(texts: DataFrame, column: str = "text") -> DataFrame:
    """Count the ``occurrences`` of each word."""
    return words(texts, column).groupBy("word").agg(count("*").alias("occurrences"))


def top_words(texts: DataFrame, k: int = 3, column: str = "text") -> DataFrame:
    """Return the ``k`` most frequent words."""
    return top_k(word_counts(texts, column), build_sort_order("occurrences", "word"), k)


def frequent_words(
    texts: DataFrame,
    min_share: float = 0.002,
    max_error: float = 0.0005,
    column: str = "text",
) -> DataFrame:
    """Estimate which words make up at least ``min_share`` of all tokens.

    Memory use and shuffle size do not grow with the vocabulary.
    """
    frequent = find_frequent_values(words(texts, column), "word", min_share, max_error)
    return frequent.withColumnRenamed("total_count", "total_tokens")
