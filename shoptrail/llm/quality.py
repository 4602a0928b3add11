"""Document quality filtering using heuristic rules and a conditional random field (CRF) that labels boilerplate lines."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, xxhash64

from shoptrail.llm.arrays import (
    list_sums,
    lengths_to_offsets,
    list_parent_indices,
    iter_slices,
)
from shoptrail.llm.columns import quoted_col, text_of, with_arrow_columns
from shoptrail.llm.line_crf import LineCrf
from shoptrail.llm.text_profile import LINE_FEATURES, profile_texts

# Feature weights before training. Positive values indicate boilerplate.
_PRIOR_WEIGHTS = {
    "constant": -0.5,
    "log_words": -0.3,
    "with_symbols": 6.0,
    "without_letters": 3.0,
    "in_capitals": 4.0,
    "exclaimed": 4.0,
    "with_digits": 1.0,
    "short_and_plain": -2.0,
    "stuttered": 6.0,
    "repeated": 1.0,
    "ends_sentence": -1.0,
    "is_duplicate": 1.0,
}
PRIOR_MODEL = LineCrf(
    np.array([_PRIOR_WEIGHTS[name] for name in LINE_FEATURES]),
    np.array([[0.0, -1.5], [-1.5, 0.0]]),
)

_SLICE_BYTES = 2**20
_RUN_LINES = 3
_SEQUENCE_LINES = 32
_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, content_share double, n_boilerplate_lines bigint
"""


def assess_quality(
    docs: DataFrame,
    model: LineCrf = PRIOR_MODEL,
    *,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    min_content_share: float = 0.5,
    with_content: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag to each document, without a shuffle.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters among ``#*$%&|<>``).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text.
    - ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat_percent`` of them repeated.
    - ``n_boilerplate_lines`` and ``content_share``: non-blank lines are labelled by Viterbi decoding with
      ``model``, and the share is the fraction of word characters that are in content lines.
    - ``kept``: the base rules pass and ``content_share`` is at least ``min_content_share``.
    - ``content`` (only if ``with_content`` is set): the text reduced to its content lines.

    Null, empty and blank texts get 0 for all metrics and are not kept. Texts are never truncated, and ties between
    labellings resolve to content. Duplicate rows get identical results. Empty input returns an empty DataFrame.
    """

    def compute_metrics(texts: pa.Array) -> list:
        profile = profile_texts(texts)
        is_boilerplate = model.decode(profile.line_features, profile.line_offsets)
        content_share = list_sums(
            profile.line_chars * ~is_boilerplate, profile.line_offsets
        ) / np.maximum(profile.word_chars, 1)
        base_failed = (profile.n_words < min_words) | (
            100 * profile.n_repeat_words > max_repeat_percent * profile.n_words
        )
        is_kept = ~base_failed & (content_share >= min_content_share)
        counts = (
            profile.n_words,
            profile.word_chars,
            profile.n_symbols,
            profile.n_dup_lines,
            profile.n_repeat_words,
        )
        columns = [
            *counts,
            base_failed,
            is_kept,
            content_share,
            list_sums(is_boilerplate, profile.line_offsets),
        ]
        if with_content:
            content_lines = profile.lines.filter(~is_boilerplate).cast(pa.string())
            lines_by_doc = pa.ListArray.from_arrays(
                lengths_to_offsets(~is_boilerplate)[profile.line_offsets], content_lines
            )
            columns.append(pc.binary_join(lines_by_doc, "\n"))
        return columns

    schema = f"{_SCHEMA}, content string" if with_content else _SCHEMA
    return with_arrow_columns(
        docs, [text_of(text_column)], compute_metrics, schema, _SLICE_BYTES
    )


def fit_line_labeller(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_documents: int = 4000,
    sample_lines: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> LineCrf:
    """Train the line CRF from document-level labels: 1 for good (all lines are content), 0 for bad (all boilerplate).

    Samples up to ``sample_documents`` labelled documents by id hash, then up to ``sample_lines`` of their lines. Only
    the features of those lines are collected to the driver. Runs of lines from different documents are concatenated
    into training sequences, so that the CRF sees label changes and learns the transition weights.

    Null ids and labels are ignored, and an id with conflicting labels counts as bad. Training is initialized from and
    regularized towards ``PRIOR_MODEL``, which is returned unchanged unless the sample contains both classes.
    """
    texts = docs.select(
        quoted_col(id_column).alias("id"), text_of(text_column).alias("text")
    )
    doc_labels = labels.select(
        quoted_col(id_column).alias("id"),
        (quoted_col(label_column).cast("int") == 0).alias("is_bad"),
    )
    doc_labels = doc_labels.dropna().groupBy("id").agg(F.max("is_bad").alias("is_bad"))
    sampled_labels = (
        doc_labels.join(texts.select("id").distinct(), "id")
        .orderBy(xxhash64("id"), "id")
        .limit(sample_documents)
    )
    sample = texts.join(broadcast(sampled_labels), "id").select(
        xxhash64("id", "text").alias("draw"), "is_bad", "text"
    )
    lines = sample.mapInArrow(
        _extract_labelled_lines,
        "draw bigint, is_bad boolean, line bigint, features array<double>",
    )
    run_hash = xxhash64("draw", floor(col("line") / _RUN_LINES))
    lines = lines.orderBy(run_hash, "line").limit(sample_lines).toArrow()

    is_bad = lines["is_bad"].to_numpy().astype(np.int64)
    if is_bad.all() or not is_bad.any():
        return PRIOR_MODEL
    features = pc.list_flatten(lines["features"]).to_numpy().reshape(len(lines), -1)
    sequence_indices = np.resize(
        np.arange(len(lines)), (-(-len(lines) // _SEQUENCE_LINES), _SEQUENCE_LINES)
    )
    return PRIOR_MODEL.fitted(features[sequence_indices], is_bad[sequence_indices])


def _extract_labelled_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in iter_slices(batch, _SLICE_BYTES):
            profile = profile_texts(batch_slice["text"])
            doc_indices = list_parent_indices(profile.line_offsets)
            row_offsets = np.arange(len(doc_indices) + 1)
            features = pa.ListArray.from_arrays(
                row_offsets * len(LINE_FEATURES), profile.line_features.ravel()
            )
            lines = batch_slice.select(["draw", "is_bad"]).take(doc_indices)
            lines = lines.append_column(
                "line", pa.array(row_offsets[:-1] - profile.line_offsets[doc_indices])
            )
            yield lines.append_column("features", features)
