"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes the session, the previous stage's output and the data directory. All stages but the last return
input rows unchanged, with all their columns. Every stage processes the full text and returns an empty DataFrame
for empty input. See the operators' docstrings for details on null handling and tie-breaking.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2

from shoptrail.llm.bpe import encode_texts
from shoptrail.llm.columns import pack_columns, unpack_columns
from shoptrail.llm.language_id import (
    UNDETERMINED,
    fit_language_model,
    identify_languages,
)
from shoptrail.llm.mixing import mix_sources
from shoptrail.llm.quality import assess_quality, fit_line_labeller
from shoptrail.llm.queries import (
    ENCODING_TOKENIZER,
    LANGUAGE_VOCABULARY,
    SOURCE_WEIGHTS,
    read_corpus_table,
    read_document_labels,
)
from shoptrail.llm.simhash import drop_near_duplicates
from shoptrail.llm.vocabulary import resolve_tokenizer_path
from shoptrail.session import get_session
from shoptrail.sinks.tables import write_and_reload
from shoptrail.sources.tables import repartition_input
from shoptrail.storage import new_scratch_path, temporary_steps

MIN_LANGUAGE_SCORE = 0.65


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as a language learnt from the ``documents`` table in ``sf_dir``.

    Null texts and texts with no letters are dropped. Documents with a null ``lang`` are classified by text as usual,
    and duplicate rows get the same result. If there are no ``lang`` labels to train on, any text with a letter is kept.
    """
    model = fit_language_model(
        read_corpus_table(spark, sf_dir, "documents"),
        resolve_tokenizer_path(LANGUAGE_VOCABULARY),
    )
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    predictions = identify_languages(
        pack_columns(repartition_input(docs), text=col("text")), model
    )
    return predictions.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    ).select("row.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive or mostly boilerplate. Duplicate rows get the same result.

    The line labeller is trained on the ``documents`` table in ``sf_dir`` and its ``labels``, if there are any.
    """
    model = fit_line_labeller(
        read_corpus_table(spark, sf_dir, "documents"),
        read_document_labels(spark, sf_dir),
    )
    return (
        assess_quality(pack_columns(docs, text=col("text")), model)
        .filter("kept")
        .select("row.*")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated rows and exact or near-duplicate texts, keeping the smallest id per group (nulls last)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so that each source, including null, has its target share of the words.

    A document appears at most three times, and every copy keeps the original id.
    """
    fields = {name: col(name) for name in ("doc_id", "text", "source")}
    return mix_sources(pack_columns(docs, **fields), SOURCE_WEIGHTS).select("row.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``decoded_sha256``. A null text has no tokens.

    The checksum covers the text decoded from the ids, so consumers can verify that they use the same vocabulary.
    """
    encoded = encode_texts(
        pack_columns(docs, text=col("text")),
        resolve_tokenizer_path(ENCODING_TOKENIZER),
        with_decoded=True,
    )
    with_checksum = encoded.withColumn("decoded_sha256", sha2("decoded", 256))
    return unpack_columns(
        with_checksum, "token_ids", "n_tokens", "decoded_sha256"
    ).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final result.

    Each stage's result is written as Parquet to a new directory named after the stage, under ``output`` or the cluster's
    shared scratch directory, and read back. A stage's intermediate data is deleted before the next stage starts.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temporary_steps():
            docs = write_and_reload(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Filter, deduplicate, mix and tokenise a corpus."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="the folder under which each stage's result is stored"
    )
    arguments = parser.parse_args()
    run(get_session("corpus pipeline"), arguments.data_dir, arguments.output)
