"""Language identification using unigram models over a shared public vocabulary, marginalised over segmentations.

Each language assigns a probability to every vocabulary piece. A text's likelihood under a language is the sum, over
all segmentations, of the product of the piece probabilities. The text is normalised to lower-cased runs of letters,
each prefixed with a space. No piece spans a word boundary, so the likelihood factorises over words. Runs longer
than ``MAX_WORD_LETTERS`` are split into several words to keep every lattice small.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    get,
    lit,
    regexp_extract_all,
)

from shoptrail.functions.draws import Draws
from shoptrail.llm.arrays import (
    EncodedWords,
    list_sums,
    matches_regex,
    list_parent_indices,
    iter_slices,
    split_words,
    utf8_bytes,
)
from shoptrail.llm.columns import quoted_col, text_of, with_arrow_columns
from shoptrail.llm.vocabulary import PieceTrie, read_ranks
from shoptrail.storage import materialize

UNDETERMINED = "und"
# The model stores a value per language and piece and is serialised with every task, so cap the language count.
MAX_LANGUAGES = 256
MAX_WORD_LETTERS = 256

# Memory per task grows with the number of languages, so these sizes are divided by it.
_SLICE_BYTES = 40 * 2**20
_LATTICE_BYTES = 2**19
# Add this fraction of each language's total as pseudocounts from the pooled distribution, to avoid zero probabilities.
_SMOOTHING_FRACTION = 0.01


class Lattice:
    """Segmentation lattice for a batch of words, with a node per position in a word and an edge per piece match."""

    def __init__(self, trie: PieceTrie, words: pa.Array):
        data, offsets = utf8_bytes(
            pc.binary_join_element_wise("", pc.utf8_lower(words).cast(pa.string()), " ")
        )
        lengths, starts, pieces = zip(*trie.find(data, offsets))
        self.pieces = np.concatenate(pieces)
        self.word_of_edge = list_parent_indices(offsets)[np.concatenate(starts)]
        self._tails = np.concatenate(starts) + self.word_of_edge
        self._heads = self._tails + np.repeat(
            lengths, [len(matches) for matches in starts]
        )
        self._firsts = offsets[:-1] + np.arange(len(words))
        self._lasts = offsets[1:] + np.arange(len(words))

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Compute (words, languages) log-likelihoods from (pieces, languages) log-probabilities."""
        return self._forward(log_probabilities)[self._lasts]

    def edge_shares(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each edge's posterior probability of appearing in its word's segmentation, for one language."""
        column = log_probabilities[:, None]
        forward = self._forward(column)[:, 0]
        backward = self._sweep(
            self._heads,
            self._tails,
            self._lasts[self.word_of_edge] - self._tails,
            column,
        )[:, 0]
        log_joint = (
            forward[self._tails]
            + log_probabilities[self.pieces]
            + backward[self._heads]
        )
        return np.exp(log_joint - forward[self._lasts][self.word_of_edge])

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        return self._sweep(
            self._tails,
            self._heads,
            self._heads - self._firsts[self.word_of_edge],
            log_probabilities,
        )

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        depths: np.ndarray,
        log_probabilities: np.ndarray,
    ) -> np.ndarray:
        """Return the log of the total probability of all paths into each node, vectorised over nodes of equal depth."""
        n_nodes = self._lasts[-1] + 1
        order = np.argsort(depths * n_nodes + targets, kind="stable")
        sources = sources[order]
        targets = targets[order]
        pieces = self.pieces[order]
        bounds = np.flatnonzero(np.diff(targets, prepend=-1, append=-1))
        depth_bounds = np.flatnonzero(
            np.diff(depths[order[bounds[:-1]]], prepend=0, append=0)
        )
        log_sums = np.zeros((n_nodes, log_probabilities.shape[1]))
        for start, end in pairwise(depth_bounds.tolist()):
            edges = slice(bounds[start], bounds[end])
            path_scores = log_sums.take(
                sources[edges], axis=0
            ) + log_probabilities.take(pieces[edges], axis=0)
            log_sums[targets[bounds[start:end]]] = np.logaddexp.reduceat(
                path_scores, bounds[start:end] - edges.start
            )
        return log_sums


class LanguageModel(NamedTuple):
    """A fitted model, with sorted ``languages`` and ``log_probabilities`` of shape (pieces, languages)."""

    languages: Sequence[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    trie: PieceTrie

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the most likely language of each text and its posterior probability."""
        tokens = split_words(texts)
        has_letter = (
            list_sums(
                matches_regex(tokens.distinct, r"\pL")[tokens.codes], tokens.offsets
            )
            > 0
        )
        if not (self.languages and has_letter.any()):
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        words = _split_letter_runs(tokens.distinct)
        chunks = iter_slices(words.distinct, _LATTICE_BYTES // len(self.languages))
        word_scores = np.vstack(
            [
                Lattice(self.trie, chunk).log_likelihoods(self.log_probabilities)
                for chunk in chunks
            ]
        )
        token_scores = (
            list_sums(scores[words.codes], words.offsets) for scores in word_scores.T
        )
        text_scores = [
            list_sums(scores[tokens.codes], tokens.offsets) for scores in token_scores
        ]
        log_joint = np.column_stack(text_scores) + self.log_priors
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        best_indices = np.where(
            has_letter, log_joint.argmax(axis=1), len(self.languages)
        )
        return (
            pa.array([*self.languages, UNDETERMINED]).take(best_indices),
            posterior * has_letter,
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely of the model's languages, and ``score``, its posterior probability.

    Uses only the text, without truncation, and does not shuffle. A text that is null or has no letters gets ``und``
    and 0, as does every text if the model has no languages. Ties go to the language that sorts first. Duplicate
    rows get the same result, and empty input produces empty output.
    """
    slice_bytes = _SLICE_BYTES // max(len(model.languages), 4)
    return with_arrow_columns(
        docs,
        [text_of(text_column)],
        model.predict,
        "lang_pred string, score double",
        slice_bytes,
    )


def fit_language_model(
    docs: DataFrame,
    vocabulary_path: str,
    *,
    sample_documents: int = 2000,
    iterations: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Fit each language's piece probabilities by expectation-maximisation (EM), with one Spark job per iteration.

    The vocabulary must be a byte-level ``.tiktoken`` file, so that any text can be segmented. About
    ``sample_documents`` documents per language are sampled by a hash of the id and text; smaller languages use all
    their documents. The priors are the language frequencies over all rows. Only counts per language and piece are
    collected to the driver.

    Rows with a null language are ignored, null texts contribute no words, and duplicate rows count each time. Empty
    input produces a model with no languages. More than ``MAX_LANGUAGES`` languages raises ``ValueError``.
    """
    pieces = list(read_ranks(vocabulary_path))
    if sum(len(piece) == 1 for piece in pieces) < 256:
        raise ValueError(f"{vocabulary_path} lacks pieces for some single bytes")
    trie = PieceTrie((piece, index) for index, piece in enumerate(pieces))

    text = text_of(text_column)
    labelled_docs = docs.select(
        quoted_col(language_column).cast("string").alias("language"),
        text.alias("text"),
        Draws(0, quoted_col(id_column), text).fraction("language sample").alias("draw"),
    ).dropna(subset="language")
    class_sizes = dict(
        labelled_docs.groupBy("language")
        .count()
        .orderBy("language")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(class_sizes) > MAX_LANGUAGES:
        raise ValueError(f"{language_column} has more than {MAX_LANGUAGES} values")
    languages = list(class_sizes)
    doc_counts = np.array(list(class_sizes.values()))
    log_probabilities = np.full((len(pieces), len(languages)), -np.log(len(pieces)))
    if not languages:
        return LanguageModel(languages, doc_counts, log_probabilities, trie)

    lang_index = (array_position(lit(languages), col("language")) - 1).cast("int")
    sample = labelled_docs.filter(
        col("draw") < get(lit((sample_documents / doc_counts).tolist()), lang_index)
    )
    word = explode(
        regexp_extract_all(
            "text", lit(r"[\p{L}\p{M}]" + f"{{1,{MAX_WORD_LETTERS}}}"), 0
        )
    )
    word_counts = materialize(
        sample.select(lang_index.alias("language"), word.alias("word"))
        .groupBy("language", "word")
        .count()
    )
    for _ in range(iterations):
        e_step = partial(_compute_expected_counts, trie, log_probabilities)
        expected = word_counts.mapInArrow(
            e_step, "piece bigint, language bigint, uses double"
        )
        expected = (
            expected.groupBy("piece", "language")
            .agg(F.sum("uses").alias("uses"))
            .toArrow()
        )
        counts = np.zeros_like(log_probabilities)
        counts[expected["piece"].to_numpy(), expected["language"].to_numpy()] = (
            expected["uses"].to_numpy()
        )
        log_probabilities = _smoothed_log_probabilities(counts)
    return LanguageModel(
        languages, np.log(doc_counts / doc_counts.sum()), log_probabilities, trie
    )


def _split_letter_runs(texts: pa.Array) -> EncodedWords:
    runs = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM]+", " ")
    return split_words(
        pc.replace_substring_regex(runs, f"[^ ]{{{MAX_WORD_LETTERS}}}", r"\0 ")
    )


def _compute_expected_counts(
    trie: PieceTrie, log_probabilities: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the expected piece counts per language for one partition (the E-step)."""
    counts = np.zeros_like(log_probabilities)
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            for chunk in iter_slices(
                batch.filter(pc.equal(batch["language"], language)), _LATTICE_BYTES
            ):
                lattice = Lattice(trie, chunk["word"])
                posteriors = lattice.edge_shares(
                    np.ascontiguousarray(log_probabilities[:, language])
                )
                weights = posteriors * chunk["count"].to_numpy()[lattice.word_of_edge]
                counts[:, language] += np.bincount(
                    lattice.pieces, weights, minlength=len(counts)
                )
    pieces, languages = np.nonzero(counts)
    yield pa.record_batch(
        {"piece": pieces, "language": languages, "uses": counts[pieces, languages]}
    )


def _smoothed_log_probabilities(counts: np.ndarray) -> np.ndarray:
    totals = counts.sum(axis=0)
    background = (counts / (totals + 1)).mean(axis=1, keepdims=True) + 1 / len(counts)
    pseudocounts = _SMOOTHING_FRACTION * totals + 1
    return np.log(
        (counts + pseudocounts * background / background.sum())
        / (totals + pseudocounts)
    )
