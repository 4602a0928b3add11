"""Speculative byte-pair encoding: tokenize each word greedily, validate, and fall back to exact merging on failure.

A token sequence is a word's correct encoding if and only if each token, and each adjacent pair, is the encoding of
its own characters. Candidates can therefore be validated pair by pair, vectorised over all words.
"""

import heapq
import json
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers, pre_tokenizers

from shoptrail.llm.arrays import (
    gather_and_concat_lists,
    list_offsets,
    lengths_to_offsets,
    list_parent_indices,
    iter_slices,
    split_before_spaces,
    split_words,
    utf8_bytes,
)
from shoptrail.llm.columns import quoted_col, text_of, with_arrow_columns
from shoptrail.llm.vocabulary import SPACED_WORD_PATTERN, PieceTrie

# Each distinct word is encoded once per slice of texts, so larger slices save work. Memory-intensive steps process
# a slice in smaller blocks.
_SLICE_BYTES = 10 * 2**20
_BLOCK_BYTES = 2**18
_NO_MERGE_RANK = np.iinfo(np.int32).max
# Up to this code point (the end of Latin Extended-B), all Unicode versions agree and there are no combining marks.
_LAST_PLAIN_CHARACTER = "ɏ"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


def encode_texts(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    packed: bool = False,
    with_decoded: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, matching the ``tokenizers`` library's encoding with no special tokens added.

    With ``packed`` the ids are stored as binary (little-endian uint32). ``with_decoded`` also adds the output of
    :func:`decode_tokens`, without a second Python worker. The tokenizer file must describe a byte-level BPE, either
    lossless or lower-casing with an end-of-word suffix; others are rejected. No shuffle is needed.

    Null and empty texts have no tokens, nor do blank texts if the vocabulary has an end-of-word suffix. Texts and
    words are never truncated, and merges of equal rank apply left to right. Duplicate rows are each encoded, and
    empty input gives empty output.
    """
    encoder = Encoder(tokenizer_path)
    decoder = Decoder(tokenizer_path) if with_decoded else None

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        token_ids = encoder.encode(texts)
        columns = [
            _pack_token_ids(token_ids) if packed else token_ids,
            pc.list_value_length(token_ids),
        ]
        return [*columns, decoder.decode(token_ids)] if decoder else columns

    schema = (
        f"token_ids {'binary' if packed else 'array<int>'}, n_tokens bigint"
        + ", decoded string" * with_decoded
    )
    return with_arrow_columns(
        docs, [text_of(text_column)], encode_batch, schema, _SLICE_BYTES
    )


def decode_tokens(
    df: DataFrame,
    tokenizer_path: str,
    *,
    readable: bool = False,
    ids_column: str = "token_ids",
) -> DataFrame:
    """Add ``decoded``, matching the output of ``tokenizers``. A lossless vocabulary restores the original text.

    A vocabulary with an end-of-word suffix gives space-separated token strings or, with ``readable``, the words that
    they form. Special tokens are kept, null and unknown ids are skipped, and a null or empty list decodes to an
    empty string. No shuffle is needed.
    """
    decoder = Decoder(tokenizer_path)
    decode = decoder.words if readable else decoder.decode
    token_ids = quoted_col(ids_column).cast("array<int>")
    return with_arrow_columns(
        df, [token_ids], lambda id_lists: [decode(id_lists)], "decoded string"
    )


def _apply_in_blocks(
    func: Callable[[pa.Array], pa.Array], values: pa.Array
) -> pa.Array:
    return pa.concat_arrays(
        [func(block) for block in iter_slices(values, _BLOCK_BYTES)] or [func(values)]
    )


def _pack_token_ids(id_lists: pa.Array) -> list[bytes]:
    ids = id_lists.flatten().to_numpy().astype("<u4")
    return [
        ids[start:end].tobytes()
        for start, end in pairwise(list_offsets(id_lists).tolist())
    ]


class Vocabulary:
    """A parsed tokenizer file, validated against the configurations that this module supports."""

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        unsupported_model_options = (
            "dropout",
            "continuing_subword_prefix",
            "ignore_merges",
        )
        unsupported_token_options = ("single_word", "lstrip", "rstrip", "normalized")
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.word_pattern = (
            _get_word_end_pattern(spec)
            if self.word_end
            else _get_lossless_pattern(spec)
        )
        if (
            model["type"] != "BPE"
            or self.word_pattern is None
            or any(model.get(option) for option in unsupported_model_options)
            or any(
                token[option]
                for token in spec["added_tokens"]
                for option in unsupported_token_options
            )
        ):
            raise ValueError(
                f"{path} is not a byte-level BPE that is lossless, or lower-casing with word ends"
            )
        self.ids: dict[str, int] = model["vocab"]
        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self.merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        # Printable bytes map to themselves; the rest map to consecutive code points after U+00FF.
        alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
        remapped_chars = (character for character in alphabet if character > "\xff")
        self.byte_characters = [
            chr(byte) if chr(byte) in alphabet else next(remapped_chars)
            for byte in range(256)
        ]


def _get_word_end_pattern(spec: dict) -> str | None:
    """Return the word regex of a tokenizer that lower-cases and drops whitespace, or ``None`` for any other kind."""
    steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    is_supported = (
        (spec["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and not (
            steps[1]["add_prefix_space"] or steps[1]["use_regex"] or spec["decoder"]
        )
    )
    return steps[0]["pattern"]["Regex"] if is_supported else None


def _get_lossless_pattern(spec: dict) -> str | None:
    """Return the word regex of a tokenizer that leaves the text unchanged, or ``None`` for any other kind."""
    pre_tokenizer = spec["pre_tokenizer"] or {}
    decoder = spec["decoder"] or {}
    is_supported = (
        pre_tokenizer.get("type") == decoder.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or spec["normalizer"])
    )
    return SPACED_WORD_PATTERN + r"|\s+(?!\S)|\s+" if is_supported else None


class MergeTable:
    """A vocabulary's merge rules as token ids, used for exact merging and for validating adjacent token pairs."""

    def __init__(self, merges: np.ndarray, size: int):
        """Build the table from ``merges``, which has one (left id, right id, result id) row per merge in rank order."""
        lefts, rights, results = merges.astype(np.int64).T
        ranks = np.arange(len(merges))
        self._size = size
        self._pairs = pd.Index(lefts * size + rights)
        self._ranks_and_results = dict(
            zip(self._pairs.tolist(), zip(ranks.tolist(), results.tolist()))
        )
        self._left, self._right, self._rank = np.full((3, size), -1)
        self._left[results], self._right[results], self._rank[results] = (
            lefts,
            rights,
            ranks,
        )
        if (self._rank[results] != ranks).any() or (
            np.maximum(self._rank[lefts], self._rank[rights]) >= ranks
        ).any():
            raise ValueError(
                "each token must come from one merge, after those that make its parts"
            )

        # A token that is not the encoding of its own characters can never appear in a word's encoding.
        self.can_occur = np.ones(size, bool)
        self.can_occur[results] = self.stay_apart(lefts, rights, ranks)
        while (
            unreachable := self.can_occur[results]
            & ~(self.can_occur[lefts] & self.can_occur[rights])
        ).any():
            self.can_occur[results[unreachable]] = False

    def stay_apart(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rank_limit: np.ndarray | int = _NO_MERGE_RANK,
    ) -> np.ndarray:
        """Return a mask of the token pairs whose boundary is not crossed by any merge ranked below ``rank_limit``.

        The merges that built both tokens are undone in reverse order, looking up each pair exposed at the boundary.
        That pair would have merged if its rank is below that of the merge that consumed one of its tokens.
        """
        is_valid = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = left.astype(np.int64)
        right = right.astype(np.int64)
        while len(pending):
            rank = self._pairs.get_indexer(left * self._size + right)
            crosses_boundary = (rank >= 0) & (rank < rank_limit)
            is_valid[pending[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(self._rank[left], self._rank[right]) >= 0
            )
            pending = pending[is_active]
            left = left[is_active]
            right = right[is_active]
            undo_left = self._rank[left] > self._rank[right]
            # Equal-rank merges apply left to right, so one at the boundary precedes the same merge in the right token.
            rank_limit = np.where(undo_left, self._rank[left], self._rank[right] + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
        return is_valid

    def merge(self, tokens: list[int]) -> list[int]:
        """Return a word's exact encoding by merging its byte tokens, lowest rank first and leftmost on ties."""
        get_merge = self._ranks_and_results.get
        size = self._size
        tokens = [*tokens, None]
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))
        heap = [
            (merge, pos, left, right)
            for pos, (left, right) in enumerate(pairwise(tokens[:-1]))
            if (merge := get_merge(left * size + right))
        ]
        heapq.heapify(heap)
        while heap:
            (_, result), pos, left, right = heapq.heappop(heap)
            if tokens[pos] != left or tokens[next_pos[pos]] != right:
                continue
            tokens[pos], tokens[next_pos[pos]] = result, None
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            prev_token = tokens[prev_pos[pos]]
            next_token = tokens[next_pos[pos]]
            if prev_token is not None and (
                merge := get_merge(prev_token * size + result)
            ):
                heapq.heappush(heap, (merge, prev_pos[pos], prev_token, result))
            if next_token is not None and (
                merge := get_merge(result * size + next_token)
            ):
                heapq.heappush(heap, (merge, pos, result, next_token))
        return [token for token in tokens if token is not None]


class Encoder:
    """Encodes batches of texts."""

    def __init__(self, tokenizer_path: str):
        vocabulary = Vocabulary(tokenizer_path)
        ids = vocabulary.ids
        merges = [
            (ids[left], ids[right], ids[left + right])
            for left, right in vocabulary.merges
        ]
        self._table = MergeTable(np.array(merges).reshape(-1, 3), max(ids.values()) + 1)
        self._inner_ids = np.array(
            [ids[character] for character in vocabulary.byte_characters]
        )
        self._final_ids = np.array(
            [
                ids[character + vocabulary.word_end]
                for character in vocabulary.byte_characters
            ]
        )
        expansions = {
            byte_id: (byte_id,)
            for byte_id in (*self._inner_ids.tolist(), *self._final_ids.tolist())
        }
        for left, right, result in merges:
            expansions[result] = expansions[left] + expansions[right]
        self._trie = PieceTrie(
            (symbols, token)
            for token, symbols in expansions.items()
            if self._table.can_occur[token]
        )

        self._special_ids = vocabulary.special_ids
        special_regex = "|".join(
            map(regex.escape, sorted(self._special_ids, key=len, reverse=True))
        )
        self._special_pattern = regex.compile(f"({special_regex or '(?!)'})")
        self._unusual_pattern = regex.compile(
            f"[^\0-{_LAST_PLAIN_CHARACTER}]|{self._special_pattern.pattern}"
        )
        self._word_pattern = regex.compile(vocabulary.word_pattern)
        self._is_lossless = not vocabulary.word_end
        self._normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self._splitter = pre_tokenizers.Split(
            Regex(vocabulary.word_pattern), "removed", invert=True
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids, processing each distinct space-delimited segment and word only once."""
        segments = (
            split_before_spaces(texts) if self._is_lossless else split_words(texts)
        )
        word_lists = _apply_in_blocks(self._word_lists, segments.distinct)
        words = word_lists.flatten().dictionary_encode()
        word_tokens = _apply_in_blocks(self._encode_words, words.dictionary)
        segment_tokens = gather_and_concat_lists(
            word_tokens, words.indices, list_offsets(word_lists)
        )
        return gather_and_concat_lists(segment_tokens, segments.codes, segments.offsets)

    def speculate(self, words: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return each word's greedy longest-match tokens and whether all of its adjacent token pairs are valid."""
        symbols, offsets = self._symbols(words)
        match_lengths, match_tokens = np.zeros((2, len(symbols)), np.int32)
        for length, starts, tokens in self._trie.find(symbols, offsets):
            match_lengths[starts], match_tokens[starts] = length, tokens

        is_start = np.zeros(len(symbols), bool)
        positions, ends = offsets[:-1], offsets[1:]
        while len(positions):
            is_start[positions] = True
            positions = positions + match_lengths[positions]
            positions, ends = positions[positions < ends], ends[positions < ends]
        tokens = match_tokens[is_start]
        token_offsets = lengths_to_offsets(is_start)[offsets]

        word_indices = list_parent_indices(token_offsets)
        boundaries = np.flatnonzero(word_indices[:-1] == word_indices[1:])
        is_valid = np.ones(len(words), bool)
        is_valid[
            word_indices[
                boundaries[
                    ~self._table.stay_apart(tokens[boundaries], tokens[boundaries + 1])
                ]
            ]
        ] = False
        return pa.ListArray.from_arrays(token_offsets, tokens), is_valid

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        candidates, is_valid = self.speculate(words)
        is_special = pc.is_in(
            words, pa.array(list(self._special_ids), pa.string())
        ).to_numpy(zero_copy_only=False)
        fallback_indices = np.flatnonzero(~is_valid | is_special)
        symbols, offsets = (
            values.tolist() for values in self._symbols(words.take(fallback_indices))
        )
        exact_encodings = [
            (
                [self._special_ids[word]]
                if word in self._special_ids
                else self._table.merge(symbols[start:end])
            )
            for word, (start, end) in zip(
                words.take(fallback_indices).to_pylist(), pairwise(offsets)
            )
        ]
        take_indices = np.arange(len(words))
        take_indices[fallback_indices] = len(words) + np.arange(len(fallback_indices))
        return pa.concat_arrays(
            [candidates, pa.array(exact_encodings, candidates.type)]
        ).take(take_indices)

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the words' byte token ids and offsets, using the end-of-word id for each word's last byte."""
        data, offsets = utf8_bytes(words)
        symbols = self._inner_ids[data]
        symbols[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]
        return symbols, offsets

    def _word_lists(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [self._words(text) for text in texts.to_pylist()], pa.list_(pa.string())
        )

    def _words(self, text: str) -> list[str]:
        """Split into normalised words and special tokens. Non-Latin text uses the Unicode tables of ``tokenizers``."""
        if not self._unusual_pattern.search(text):
            normalized = text if self._is_lossless else text.lower()
            return (
                [normalized]
                if normalized.isalpha()
                else self._word_pattern.findall(normalized)
            )
        words = []
        for part in self._special_pattern.split(text):
            if part in self._special_ids:
                words.append(part)
            else:
                normalized = (
                    part if self._is_lossless else self._normalizer.normalize_str(part)
                )
                words += [
                    word for word, _ in self._splitter.pre_tokenize_str(normalized)
                ]
        return words


class Decoder:
    """Decodes batches of token id lists."""

    def __init__(self, tokenizer_path: str):
        vocabulary = Vocabulary(tokenizer_path)
        id_to_token = {
            token_id: token
            for token, token_id in (vocabulary.ids | vocabulary.special_ids).items()
        }
        char_to_byte = {
            ord(character): byte
            for byte, character in enumerate(vocabulary.byte_characters)
        }
        self._word_gap = " " if vocabulary.word_end else ""

        def token_to_bytes(token: str) -> bytes:
            if token in vocabulary.special_ids:
                return (token + self._word_gap).encode()
            stem = token.removesuffix(vocabulary.word_end)
            return stem.translate(char_to_byte).encode("latin-1") + b" " * (
                stem != token
            )

        self._ids = pd.Index(list(id_to_token))
        self._spellings = pa.array(id_to_token.values(), pa.string())
        self._contents = pa.array(
            map(token_to_bytes, id_to_token.values()), pa.binary()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array | list[str]:
        """Decode each list to text, or to space-separated token strings if the vocabulary has an end-of-word suffix."""
        if not self._word_gap:
            return self.words(id_lists)
        return _apply_in_blocks(
            lambda block: pc.binary_join(self._look_up(block, self._spellings), " "),
            id_lists,
        )

    def words(self, id_lists: pa.Array) -> list[str]:
        """Decode each list to text, replacing end-of-word suffixes with spaces and invalid UTF-8 with U+FFFD."""
        joined = pc.binary_join(self._look_up(id_lists, self._contents), b"")
        return [
            data.decode(errors="replace").removesuffix(self._word_gap)
            for data in joined.to_pylist()
        ]

    def _look_up(self, id_lists: pa.Array, table: pa.Array) -> pa.ListArray:
        indices = self._ids.get_indexer(
            id_lists.flatten().fill_null(-1).to_numpy().astype(np.int64)
        )
        is_known = indices >= 0
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_known)[list_offsets(id_lists)],
            table.take(indices[is_known]),
        )
