"""Token counts per field or section, attributed from a single encoding of the whole document.

Encoding each section separately would produce different tokens at the section boundaries, and the counts would not
sum to the number of tokens a model is trained on.
"""

import re
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat_ws, length, lit, struct

from shoptrail.llm.arrays import (
    list_sums,
    lengths_to_offsets,
    list_parent_indices,
    utf8_bytes,
)
from shoptrail.llm.columns import text_of, with_arrow_columns
from shoptrail.llm.vocabulary import SPACED_WORD_PATTERN, read_ranks

# Pre-tokenization pattern used by GPT-2-style byte-level BPE tokenizers.
SPLIT_PATTERN = SPACED_WORD_PATTERN + r"|\s++$|\s+(?!\S)|\s+"
# Section boundary patterns: a new section starts after each match.
LINE_BOUNDARY_PATTERN = r"\n+"
SENTENCE_BOUNDARY_PATTERN = r"[.!?]\s+|\n\s*"
ALLOCATION_RULES = ("largest", "first", "proportional")

_SLICE_BYTES = 2**20
_SPANS_TYPE = "array<struct<name: string, start: bigint, end: bigint>>"
_SCHEMA = """
    n_tokens bigint, n_crossing bigint, n_unattributed bigint,
    sections array<struct<name: string, start: bigint, end: bigint, tokens: double>>
"""
_LONG_WHITESPACE_PATTERN = regex.compile(r"(?<!\s)\s{1000,}+(?=\S)")


class Section(NamedTuple):
    """A half-open text span ``[start, end)``, in zero-based code point offsets."""

    name: str | None
    start: int
    end: int


def concat_fields_with_spans(
    names: Sequence[str], separator: str = "\n\n"
) -> tuple[Column, Column]:
    """Concatenate the named columns and return the text and each field's span. Nulls are treated as empty strings."""
    spans, start = [], lit(0)
    for name in names:
        end = start + length(text_of(name))
        spans.append(
            struct(lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    return concat_ws(separator, *map(text_of, names)), array(*spans)


def attribute_tokens(
    docs: DataFrame,
    vocabulary_path: str,
    sections: str | Column = LINE_BOUNDARY_PATTERN,
    *,
    rule: str = "largest",
    split_pattern: str = SPLIT_PATTERN,
    text_column: str = "text",
) -> DataFrame:
    """Encode each text once with a ``.tiktoken`` vocabulary and attribute its tokens to its sections.

    ``sections`` is either a regex whose matches each end a section, in which case sections are named by zero-based
    index, or an array column of ``(name, start, end)`` spans, as returned by ``concat_fields_with_spans``. Each
    token's character span is joined to the sections it overlaps. ``rule`` resolves tokens that overlap several:
    ``largest`` picks the section with the largest overlap (the earlier one on a tie), ``first`` picks the earliest,
    and ``proportional`` splits the token by character overlap. No shuffle is required.

    Adds ``n_tokens``, ``n_crossing`` (tokens in multiple sections), ``n_unattributed`` (tokens in no section) and
    ``sections``, an array of name, start, end and ``tokens`` in text order. The per-section and unattributed counts
    always sum to ``n_tokens``.

    Null text is treated as empty, special tokens are encoded as ordinary text, and long texts are not truncated.
    Explicit spans are clipped to the text, and any overlap goes to the span that starts first; null arrays, spans
    and bounds produce no section. Duplicate rows are counted independently, and empty input returns empty output.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"rule must be one of {ALLOCATION_RULES}")
    ranks = read_ranks(vocabulary_path)
    encoding = tiktoken.Encoding(
        vocabulary_path, pat_str=split_pattern, mergeable_ranks=ranks, special_tokens={}
    )
    token_byte_lengths = np.zeros(encoding.n_vocab, np.int32)
    token_byte_lengths[list(ranks.values())] = [len(piece) for piece in ranks]
    boundary = re.compile(sections) if isinstance(sections, str) else None

    def attribute_batch(texts: pa.Array, spans: pa.Array | None = None) -> tuple:
        strings = texts.to_pylist()
        if boundary:
            sections_by_doc = [_split_sections(text, boundary) for text in strings]
        else:
            sections_by_doc = [
                _to_disjoint_sections(doc_spans, len(text))
                for doc_spans, text in zip(spans.to_pylist(), strings)
            ]
        tokens = [_encode(encoding, text) for text in strings]
        token_offsets = lengths_to_offsets([len(ids) for ids in tokens])
        section_offsets = lengths_to_offsets(
            [len(doc_sections) for doc_sections in sections_by_doc]
        )
        section_type = pa.struct(
            {"name": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        names, starts, ends = pa.array(
            [section for doc_sections in sections_by_doc for section in doc_sections],
            section_type,
        ).flatten()

        # Treat the batch as one concatenated text so that a single interval join covers every document.
        doc_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy())[
            list_parent_indices(section_offsets)
        ]
        token_spans = _character_spans(
            texts, token_byte_lengths[np.concatenate(tokens)]
        )
        token_counts, sections_per_token = allocate_tokens(
            *token_spans,
            starts.to_numpy() + doc_starts,
            ends.to_numpy() + doc_starts,
            rule,
        )
        section_structs = pa.StructArray.from_arrays(
            [names, starts, ends, pa.array(token_counts)], [*Section._fields, "tokens"]
        )
        return (
            np.diff(token_offsets),
            list_sums(sections_per_token > 1, token_offsets),
            list_sums(sections_per_token == 0, token_offsets),
            pa.ListArray.from_arrays(section_offsets, section_structs),
        )

    inputs = (
        [text_of(text_column)]
        if boundary
        else [text_of(text_column), sections.cast(_SPANS_TYPE)]
    )
    return with_arrow_columns(docs, inputs, attribute_batch, _SCHEMA, _SLICE_BYTES)


def allocate_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count per section and the section count per token. Sections must be sorted and disjoint."""
    non_empty = np.flatnonzero(ends > starts)
    first_section = np.searchsorted(ends[non_empty], token_starts, side="right")
    sections_per_token = (
        np.searchsorted(starts[non_empty], token_ends, side="left") - first_section
    )
    pair_offsets = lengths_to_offsets(sections_per_token)
    token_idx = list_parent_indices(pair_offsets)
    section_idx = non_empty[
        first_section[token_idx] + np.arange(len(token_idx)) - pair_offsets[token_idx]
    ]
    overlap = np.minimum(token_ends[token_idx], ends[section_idx]) - np.maximum(
        token_starts[token_idx], starts[section_idx]
    )

    if rule == "proportional":
        weights = overlap / list_sums(overlap, pair_offsets)[token_idx]
    else:
        if rule == "largest":
            crossing = np.flatnonzero(sections_per_token[token_idx] > 1)
            section_idx[crossing] = section_idx[
                crossing[np.lexsort((-overlap[crossing], token_idx[crossing]))]
            ]
        weights = np.arange(len(token_idx)) == pair_offsets[token_idx]
    return (
        np.bincount(section_idx, weights, minlength=len(starts)).astype(np.float64),
        sections_per_token,
    )


def _character_spans(
    texts: pa.Array, byte_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's start and end character offsets, expanding partial UTF-8 sequences to whole characters."""
    data, _ = utf8_bytes(texts)
    cumulative_chars = np.cumsum(data & 0xC0 != 0x80, dtype=np.int32)
    byte_offsets = lengths_to_offsets(byte_lengths)
    return (
        cumulative_chars[byte_offsets[:-1]] - 1,
        cumulative_chars[byte_offsets[1:] - 1],
    )


def _encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    try:
        return encoding.encode_to_numpy(text, disallowed_special=())
    except ValueError:
        # The pre-tokenizer fails on very long whitespace runs. Split where it would: before the run's last character.
        split_points = [
            0,
            *(match.end() - 1 for match in _LONG_WHITESPACE_PATTERN.finditer(text)),
            len(text),
        ]
        chunks = (text[start:end] for start, end in pairwise(split_points))
        return np.concatenate(
            [encoding.encode_to_numpy(chunk, disallowed_special=()) for chunk in chunks]
        )


def _split_sections(text: str, boundary: re.Pattern) -> list[Section]:
    split_points = dict.fromkeys(
        [0, *(match.end() for match in boundary.finditer(text)), len(text)]
    )
    return [
        Section(str(index), start, end)
        for index, (start, end) in enumerate(pairwise(split_points))
    ]


def _to_disjoint_sections(
    spans: list[dict | None] | None, text_length: int
) -> list[Section]:
    valid_spans = [
        Section(**span)
        for span in spans or ()
        if span and None not in (span["start"], span["end"])
    ]
    sections, last_end = [], 0
    for name, start, end in sorted(valid_spans, key=lambda section: section.start):
        start = min(max(start, last_end), text_length)
        last_end = min(max(end, start), text_length)
        sections.append(Section(name, start, last_end))
    return sections
