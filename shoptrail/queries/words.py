"""Word frequency queries on the ``documents`` table."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail import jobs
from shoptrail.plans import words
from shoptrail.sources.tables import read_repartitioned_table


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word."""
    return words.word_counts(read_repartitioned_table(spark, data_dir, "documents"))


WORD_COUNT_SQL = r"""
    WITH text_lines AS (SELECT unnest(regexp_split_to_array(text, '\r\n|\n|\r')) AS line FROM documents),
    tokens AS (
        SELECT unnest(string_split(rtrim(line, ' '), ' ')) AS token
        FROM text_lines WHERE NOT regexp_full_match(line, ' +')
    )
    SELECT translate(token, '-+.^:,', '') AS word, count(*) AS occurrences FROM tokens GROUP BY 1
"""


def top_words(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the ``k`` most frequent words."""
    return jobs.find_top_words(
        spark, read_repartitioned_table(spark, data_dir, "documents"), k
    )


TOP_WORDS_SQL = f"""
    SELECT (row_number() OVER (ORDER BY occurrences DESC, word))::INT AS place, *
    FROM ({WORD_COUNT_SQL}) QUALIFY place <= 3
"""


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the frequent words using bounded memory, independent of vocabulary size."""
    return words.frequent_words(read_repartitioned_table(spark, data_dir, "documents"))
