"""Loading of public tokenizer vocabularies and vectorised matching of their subword pieces."""

import base64
import os
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pandas as pd

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Pre-tokenization pattern used by GPT-2-style byte-level BPE tokenizers, without the whitespace alternatives.
SPACED_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
)
_SYMBOL_BITS = 20


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``.

    Only the driver reads the file; objects built from it are serialised and sent to the executors with the tasks.
    """
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise RuntimeError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return str(Path(directory, name))


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the piece-to-id mapping from a ``.tiktoken`` file, which has one Base64 piece and its id per line."""
    entries = (line.split() for line in Path(path).read_bytes().splitlines())
    ranks = {
        base64.b64decode(entry[0]): int(entry[1])
        for entry in entries
        if len(entry) == 2
    }
    ranks.pop(b"", None)
    return ranks


class PieceTrie:
    """A trie of subword pieces (sequences of small integers), with vectorised traversal from all start positions."""

    def __init__(self, pieces: Iterable[tuple[Sequence[int], int]]):
        children: dict[int, int] = {}
        piece_id_by_node = {}
        for symbols, piece_id in pieces:
            node = 0
            for symbol in symbols:
                node = children.setdefault(
                    node << _SYMBOL_BITS | symbol, len(children) + 1
                )
            piece_id_by_node[node] = piece_id
        # The edge at index n leads to node n + 1, so a failed lookup (-1) maps to the root, which is non-terminal.
        self._edges = pd.Index(np.fromiter(children, np.int64))
        self._piece_at = np.full(len(children) + 1, -1, np.int32)
        self._piece_at[list(piece_id_by_node)] = list(piece_id_by_node.values())

    def find(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield all piece matches within each word as ``(length, starts, piece_ids)``, in order of increasing length."""
        starts = np.arange(len(symbols))
        remaining_lengths = np.repeat(offsets[1:], np.diff(offsets)) - starts
        nodes = np.zeros(len(symbols), np.int64)
        length = 0
        while len(starts):
            nodes = (
                self._edges.get_indexer(
                    nodes << _SYMBOL_BITS | symbols[starts + length]
                )
                + 1
            )
            length += 1
            piece_ids = self._piece_at[nodes]
            is_match = piece_ids >= 0
            yield length, starts[is_match], piece_ids[is_match]
            can_extend = (nodes > 0) & (remaining_lengths[starts] > length)
            starts = starts[can_extend]
            nodes = nodes[can_extend]
