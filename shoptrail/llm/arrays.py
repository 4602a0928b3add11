"""Array helpers for code that runs inside tasks.

A list of lists is held as flat values and *offsets*: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Sliceable = TypeVar("Sliceable", pa.Array, pa.RecordBatch)


class EncodedWords(NamedTuple):
    """The words of many texts. Text ``i`` is ``codes[offsets[i]:offsets[i + 1]]``, as places in ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts, none of them null, at ASCII white space. Work per word can then be done once per distinct word."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(parts.flatten()), 0)
    words = parts.flatten().filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))[
        list_offsets(parts)
    ]
    return EncodedWords(words.dictionary, words.indices.to_numpy(), offsets)


def split_before_spaces(texts: pa.Array) -> EncodedWords:
    """Like ``split_words``, but nothing is lost: texts are cut before each space after a visible ASCII character."""
    data, offsets = utf8_bytes(texts)
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[1:-1] = (
        (data[1:] == ord(" ")) & (data[:-1] >= ord("!")) & (data[:-1] <= ord("~"))
    )
    is_cut[offsets] = True
    cuts = np.flatnonzero(is_cut).astype(np.int32)
    parts = pa.StringArray.from_buffers(
        len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)
    ).dictionary_encode()
    return EncodedWords(
        parts.dictionary, parts.indices.to_numpy(), np.searchsorted(cuts, offsets)
    )


def iter_slices(rows: Sliceable, max_bytes: int) -> Iterator[Sliceable]:
    """Consecutive slices, none empty, of at most ``max_bytes`` or one row each."""
    if len(rows) > 1 and rows.nbytes > max_bytes:
        yield from iter_slices(rows[: len(rows) // 2], max_bytes)
        yield from iter_slices(rows[len(rows) // 2 :], max_bytes)
    elif len(rows):
        yield rows


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of lists with these lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def list_offsets(lists: pa.Array) -> np.ndarray:
    """The offsets of Arrow lists into ``lists.flatten()``. A null list is empty."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def list_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each value, the number of the list that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each list; 0 for an empty one."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values.dtype, np.int64))
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled], dtype=sums.dtype)
    return sums


def gather_and_concat_lists(
    lists: pa.Array, codes: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """For each list of ``codes``, the ``lists`` that it names, joined into one."""
    chosen = lists.take(codes)
    return pa.ListArray.from_arrays(list_offsets(chosen)[offsets], chosen.flatten())


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts, none of them null, and the texts' offsets into them."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(texts)], texts), pa.scalar("", texts.type)
    )
    return np.frombuffer(joined[0].as_buffer(), np.uint8), offsets


def matches_regex(texts: pa.Array, pattern: str) -> np.ndarray:
    """Whether each text holds a match of the regular expression."""
    return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
