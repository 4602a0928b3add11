"""Exact word, symbol and repetition counts for a batch of texts, plus per-line features."""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from shoptrail.llm.arrays import (
    EncodedWords,
    list_offsets,
    list_sums,
    matches_regex,
    lengths_to_offsets,
    list_parent_indices,
    split_words,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 8
# Each pattern defines a feature: the fraction of a line's words that match it.
_WORD_FEATURE_PATTERNS = {
    "with_symbols": r"[#*$%&|<>{}^~=\\]",
    "without_letters": r"^\PL+$",
    "in_capitals": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "exclaimed": r"[!?]{2}",
    "with_digits": r"[0-9]",
    "short_and_plain": r"^\p{Ll}{1,3}$",
}
_SENTENCE_END = r"""[\pL\pN"')\]»”][.!?。]["')\]»”]?$"""
LINE_FEATURES = (
    "constant",
    "log_words",
    *_WORD_FEATURE_PATTERNS,
    "stuttered",
    "repeated",
    "ends_sentence",
    "is_duplicate",
)


class TextProfile(NamedTuple):
    """Per-text counts and non-blank lines. The lines of text ``i`` are at ``line_offsets[i]:line_offsets[i + 1]``."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    lines: pa.Array
    line_offsets: np.ndarray
    line_chars: np.ndarray
    line_features: np.ndarray


def profile_texts(texts: pa.Array) -> TextProfile:
    """Compute counts and line features for non-null texts. Words and lines are compared exactly, not by hash."""
    all_lines = pc.split_pattern(texts, "\n")
    words = split_words(all_lines.flatten())
    has_words = np.diff(words.offsets) > 0
    lines = all_lines.flatten().filter(has_words)
    words = words._replace(offsets=np.unique(words.offsets))
    line_offsets = lengths_to_offsets(has_words)[list_offsets(all_lines)]
    word_offsets = words.offsets[line_offsets]

    line_codes = lines.dictionary_encode().indices.to_numpy()
    is_duplicate = pd.Index(
        list_parent_indices(line_offsets) << 32 | line_codes
    ).duplicated()
    is_repeated = _in_repeated_windows(words.codes, word_offsets)
    line_chars = list_sums(
        pc.utf8_length(words.distinct).to_numpy()[words.codes], words.offsets
    )
    symbol_counts = pc.count_substring_regex(words.distinct, SYMBOL_PATTERN).to_numpy()
    return TextProfile(
        n_words=np.diff(word_offsets),
        word_chars=list_sums(line_chars, line_offsets),
        n_symbols=list_sums(symbol_counts[words.codes], word_offsets),
        n_dup_lines=list_sums(is_duplicate, line_offsets),
        n_repeat_words=list_sums(is_repeated, word_offsets),
        lines=lines,
        line_offsets=line_offsets,
        line_chars=line_chars,
        line_features=_line_features(words, is_repeated, is_duplicate),
    )


def _in_repeated_windows(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram of length ``WINDOW_WORDS`` that repeats within its text.

    Uses prefix doubling. Two n-grams share an id exactly when they have the same words and are in the same text. An
    n-gram twice as long is a pair of ids and can only repeat if both halves do, so few remain after the first step.
    """
    text_indices = list_parent_indices(offsets)
    starts = np.arange(len(codes))
    keys = text_indices << 32 | codes
    width = 1
    while True:
        ngram_ids = pd.factorize(keys)[0]
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        if width == WINDOW_WORDS:
            break
        id_by_start = np.full(len(codes), -1)
        id_by_start[starts] = ngram_ids[is_repeated]
        step = min(width, WINDOW_WORDS - width)
        width += step
        starts = starts[starts + width <= offsets[text_indices[starts] + 1]]
        starts = starts[id_by_start[starts + step] >= 0]
        keys = id_by_start[starts] << 32 | id_by_start[starts + step]
    is_covered = np.zeros(len(codes), bool)
    for shift in range(WINDOW_WORDS):
        is_covered[starts + shift] = True
    return is_covered


def _line_features(
    words: EncodedWords, is_repeated: np.ndarray, is_duplicate: np.ndarray
) -> np.ndarray:
    """Build the feature matrix, with one row per line and columns in ``LINE_FEATURES`` order."""
    word_counts = np.diff(words.offsets)

    def smoothed_fraction(word_mask: np.ndarray) -> np.ndarray:
        # Add one to the denominator so that short lines don't count as strong evidence.
        return list_sums(word_mask, words.offsets) / (word_counts + 1)

    repeats_previous = words.codes == np.roll(words.codes, 1)
    repeats_previous[words.offsets[:-1]] = False
    last_words = words.distinct.take(words.codes[words.offsets[1:] - 1])
    features = {
        "constant": np.ones(len(word_counts)),
        "log_words": np.log(word_counts),
        **{
            name: smoothed_fraction(matches_regex(words.distinct, pattern)[words.codes])
            for name, pattern in _WORD_FEATURE_PATTERNS.items()
        },
        "stuttered": smoothed_fraction(repeats_previous),
        "repeated": smoothed_fraction(is_repeated),
        "ends_sentence": matches_regex(last_words, _SENTENCE_END),
        "is_duplicate": is_duplicate,
    }
    return np.column_stack([features[name] for name in LINE_FEATURES])
