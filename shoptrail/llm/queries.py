"""Queries that run each corpus operator with its production settings on a full table in a data directory.

Where SQL can express a result, or its exact part, the query is followed by a DuckDB reference statement.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    greatest,
    lit,
    regexp_extract,
    sha2,
)

from shoptrail.llm.bpe import encode_texts
from shoptrail.llm.chat import render_per_speaker
from shoptrail.llm.embedding_dedup import find_embedding_duplicates
from shoptrail.llm.html_text import extract_main_text
from shoptrail.llm.language_id import fit_language_model, identify_languages
from shoptrail.llm.mixing import cyclic_weights, mix_sources
from shoptrail.llm.quality import assess_quality, fit_line_labeller
from shoptrail.llm.simhash import simhash_groups
from shoptrail.llm.token_counts import SENTENCE_BOUNDARY_PATTERN, attribute_tokens
from shoptrail.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls, url_path
from shoptrail.llm.vocabulary import resolve_tokenizer_path
from shoptrail.operators.lookup import create_dataframe
from shoptrail.sources.tables import repartition_input, table_path
from shoptrail.storage import Location

SOURCE_WEIGHTS = cyclic_weights(1, 2, 3)
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
ENCODING_TOKENIZER = "word_bpe_49k.json"
COUNTING_VOCABULARY = "byte_bpe_50k.tiktoken"
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
LANGUAGE_FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table with all its stored columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_document_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table, or return an empty DataFrame if the corpus is unlabelled."""
    if Location(spark, table_path(data_dir, "labels")).names():
        return read_corpus_table(spark, data_dir, "labels")
    return create_dataframe(spark, [], "doc_id bigint, quality int, toxic int")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with source weights cycling through 1, 2, 3."""
    mix = mix_sources(
        read_corpus_table(spark, data_dir, "documents"),
        SOURCE_WEIGHTS,
        keep_unused=True,
    )
    last_copies = mix.filter(col("copy") == col("copies"))
    sampled_words = (col("copy") * col("size")).alias("taken")
    return last_copies.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


SOURCE_SIZES_SQL = r"""
    SELECT doc_id, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size,
           (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
    FROM documents
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(
        repartition_input(read_corpus_table(spark, data_dir, "pages"))
    ).select("page_id", "url", "text", "n_chars")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash_groups(
        repartition_input(read_corpus_table(spark, data_dir, "documents"))
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation from each participant's perspective, with the spans to train on."""
    return render_per_speaker(read_corpus_table(spark, data_dir, "conversations"))


RENDERED_DIALOGUES_SQL = r"""
    WITH messages AS (
        SELECT conv_id, coalesce(role, 'unknown') AS speaker, coalesce(text, '') AS body,
               row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, speaker, body) - 1 AS place
        FROM conversations
    ),
    dialogues AS (SELECT DISTINCT conv_id FROM messages),
    speakers AS (SELECT DISTINCT conv_id, speaker FROM messages WHERE speaker <> 'system')
    SELECT d.conv_id, 0::BIGINT AS part, s.speaker AS perspective, string_agg(
        '<|im_start|>' || CASE m.speaker WHEN s.speaker THEN 'assistant' WHEN 'system' THEN 'system'
            ELSE 'user name=' || regexp_replace(m.speaker, '[\s\v<|>]', '_', 'g') END
        || chr(10) || m.body || '<|im_end|>' || chr(10), '' ORDER BY m.place) AS text
    FROM dialogues d
    LEFT JOIN speakers s ON s.conv_id IS NOT DISTINCT FROM d.conv_id
    JOIN messages m ON m.conv_id IS NOT DISTINCT FROM d.conv_id
    GROUP BY 1, 2, 3
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by the rules, falling back to host reputation.

    A page whose path ends in a number is joined to the document with that id. It counts against its host's
    reputation if that document is labelled toxic or low quality.
    """
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = regexp_extract(
        url_path(col("url")), r"/([0-9]+)(?:\.html?|/)?$", 1
    ).try_cast("bigint")
    is_bad = greatest(col("quality") == 0, col("toxic") == 1)
    labels = read_document_labels(spark, data_dir).select(
        "doc_id", is_bad.alias("is_bad")
    )
    classified = classify_urls(
        pages, pages.withColumn("doc_id", doc_id).join(labels, "doc_id"), URL_RULES
    )
    return classified.drop("url")


URL_RULE_MATCHES_SQL = """
    WITH rules(verdict, host, path) AS (
        VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
               ('allow', 'org', '/fr/')
    ),
    urls AS (
        SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path, translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
        FROM pages
    )
    SELECT page_id, u.host, u.path, arg_max(r.host || r.path, length(r.host || r.path)) AS rule
    FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
    GROUP BY ALL
"""


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning checksums of the token ids and the decoded text."""
    docs = repartition_input(read_corpus_table(spark, data_dir, "documents"))
    encoded = encode_texts(
        docs, resolve_tokenizer_path(ENCODING_TOKENIZER), packed=True, with_decoded=True
    )
    checksums = sha2("token_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encoded.select("doc_id", "n_tokens", *checksums)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and near-duplicate group, comparing only embeddings with the same label."""
    return find_embedding_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and ``kept`` flag, using a line labeller trained on ``labels``."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_line_labeller(docs, read_document_labels(spark, data_dir))
    return assess_quality(repartition_input(docs), model).drop("text")


BASE_QUALITY_SQL = r"""
    WITH texts AS (
        SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
               [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM documents
    ),
    places AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
    windows AS (
        SELECT doc_id, place,
               list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
        FROM places QUALIFY len(run) = 8
    ),
    repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
    covered AS (
        SELECT doc_id, count(DISTINCT word) AS n
        FROM (SELECT doc_id, unnest(range(place, place + 8)) AS word FROM repeated) GROUP BY 1
    )
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
    FROM texts LEFT JOIN covered USING (doc_id)
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One fifth of the documents is held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    fold = crc32(col("doc_id").cast("string").cast("binary")) % LANGUAGE_FOLDS
    docs = docs.withColumn("held_out", coalesce(fold == 0, lit(True)))
    model = fit_language_model(
        docs.filter(~col("held_out")), resolve_tokenizer_path(LANGUAGE_VOCABULARY)
    )
    return identify_languages(repartition_input(docs), model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def sentence_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and per sentence. A token spanning two sentences counts for the one it overlaps most."""
    docs = repartition_input(
        read_corpus_table(spark, data_dir, "documents").select(
            "doc_id", "source", "text"
        )
    )
    return attribute_tokens(
        docs, resolve_tokenizer_path(COUNTING_VOCABULARY), SENTENCE_BOUNDARY_PATTERN
    ).drop("text")
