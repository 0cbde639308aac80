"""Batch-encode texts with a byte-level BPE vocabulary.

The tokenizer pre-tokenizes text into words with a regex and encodes each word independently. Most
words in a corpus repeat, so texts are split into chunks at guaranteed pre-tokenizer boundaries and
each distinct chunk is encoded once. The token ids are identical to those of the whole text.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from snapledger.llm.arrays import spans

TOKEN_ID_DTYPE = np.dtype("<u4")
DEFAULT_VOCABULARY = "byte_bpe_50k.json"
MAX_CACHED_CHUNKS = 400_000
CHUNKS_PER_CALL = 64


def _build_byte_mask(byte_values: Sequence[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_SPACE = _build_byte_mask(b" \n")
_SENTENCE_TERMINATOR = _build_byte_mask(b".!?")
_LETTER = _build_byte_mask([*range(0x41, 0x5B), *range(0x61, 0x7B)])
_VISIBLE_ASCII = _build_byte_mask(range(0x21, 0x7F))
# UTF-8 lead bytes, excluding C2 and E1 to E3, which can start non-ASCII whitespace.
_VISIBLE_LEAD_BYTE = _VISIBLE_ASCII | _build_byte_mask(
    [*range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)


def read_vocabulary(path: str | None = None) -> str:
    """Read and validate a tokenizer file, by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    content = file.read_text(encoding="utf-8")
    config = json.loads(content)
    pre_tokenizer = config["pre_tokenizer"] or {}
    has_supported_options = pre_tokenizer.get(
        "use_regex", True
    ) and not pre_tokenizer.get("add_prefix_space")
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or not has_supported_options
    ):
        raise ValueError(f"{file} is no plain byte-level BPE tokenizer")
    return content


class ChunkEncoder:
    """A tokenizer that caches the token ids of its first ``MAX_CACHED_CHUNKS`` distinct chunks."""

    def __init__(self, vocabulary: str) -> None:
        # Disable parallelism by default because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary)
        # The vocabulary represents each byte as one character, except in added tokens.
        byte_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            byte_lengths[token_id] = len(token.content.encode())
        self._token_bytes = np.bincount(
            list(byte_lengths), list(byte_lengths.values())
        ).astype(int)
        self._known = pa.array([], pa.large_binary())
        self._ids = np.zeros(0, TOKEN_ID_DTYPE)
        self._starts = np.zeros(1, int)

    def encode(
        self, texts: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode UTF-8 texts into concatenated ids and the token offsets of text and sentence ends."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_ends = np.cumsum([len(text) for text in texts])
        boundaries = _find_chunk_boundaries(data, text_ends)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        cache_indices = self._learn(
            pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
        )
        token_counts = np.diff(self._starts)[cache_indices]
        ids = self._ids[spans(self._starts[cache_indices], token_counts)]
        token_offsets = np.cumulative_sum(token_counts, include_initial=True)
        inner_boundaries = boundaries[1:-1]
        next_bytes = data[inner_boundaries]
        prev_bytes = data[inner_boundaries - 1]
        is_sentence_end = (next_bytes == ord("\n")) | _SPACE[
            next_bytes
        ] & _SENTENCE_TERMINATOR[prev_bytes]
        return (
            ids,
            token_offsets[np.searchsorted(boundaries, text_ends)],
            token_offsets[1:-1][is_sentence_end],
        )

    def _learn(self, chunks: pa.Array) -> np.ndarray:
        """Return the cache index of each chunk, encoding and caching any that are missing."""
        cached_chunks = self._known[:MAX_CACHED_CHUNKS]
        dict_encoded = chunks.dictionary_encode()
        dict_indices = (
            pc.index_in(cached_chunks, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        new_chunks = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached_chunks) + np.arange(
            len(new_chunks)
        )
        starts, (ids, ends) = self._starts[
            : len(cached_chunks) + 1
        ], self._encode_chunks(new_chunks.to_pylist())
        self._known = pa.concat_arrays([cached_chunks, new_chunks])
        self._ids = np.concatenate([self._ids[: starts[-1]], ids])
        self._starts = np.concatenate([starts, starts[-1] + ends])
        return cache_indices[dict_encoded.indices.to_numpy()]

    def _encode_chunks(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``chunks`` and the token offset where each ends.

        Per-call overhead exceeds the cost of encoding a word, so a chunk is merged with the
        previous one when the pre-tokenizer is guaranteed to split them again.
        """
        joined = b"".join(chunks)
        byte_offsets = np.cumulative_sum(
            np.fromiter(map(len, chunks), int), include_initial=True
        )
        data = np.frombuffer(joined + bytes(2), np.uint8)
        can_merge = (data[byte_offsets] == ord(" ")) & _VISIBLE_LEAD_BYTE[
            data[byte_offsets + 1]
        ]
        can_merge[::CHUNKS_PER_CALL] = False
        merged_chunks = (
            joined[start:end].decode()
            for start, end in pairwise(byte_offsets[~can_merge].tolist())
        )
        encodings = chain.from_iterable(
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batched(merged_chunks, CHUNKS_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_ID_DTYPE
        )
        return ids, np.searchsorted(
            np.cumsum(self._token_bytes[ids]), byte_offsets[1:], "right"
        )


def _find_chunk_boundaries(data: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    """Return byte offsets at which the pre-tokenizer splits regardless of context.

    It always splits before a space or newline adjacent to a visible character, and between a
    letter and a full stop or comma.
    """
    inner_bytes = data[1:-1]
    is_boundary = np.zeros(len(data) + 1, bool)
    space_offsets = (
        np.flatnonzero((inner_bytes == ord(" ")) | (inner_bytes == ord("\n"))) + 1
    )
    is_boundary[space_offsets] = (
        _VISIBLE_ASCII[data[space_offsets - 1]]
        | _VISIBLE_LEAD_BYTE[data[space_offsets + 1]]
    )
    punctuation_offsets = (
        np.flatnonzero((inner_bytes == ord(".")) | (inner_bytes == ord(","))) + 1
    )
    is_boundary[punctuation_offsets] = _LETTER[data[punctuation_offsets - 1]]
    # Lookahead from a text's last byte reads into the next text, so it cannot confirm a boundary.
    is_boundary[text_ends - 1] = False
    is_boundary[text_ends] = is_boundary[0] = True
    return np.flatnonzero(is_boundary)
