"""Cached tokenization that avoids re-encoding repeated words.

A byte-level tokenizer pre-tokenizes text with a fixed pattern and never merges across pieces.
Two boundaries are guaranteed: the last whitespace character before a non-whitespace one starts a
new piece (and is a whole piece unless it is a space), and so does punctuation after a letter.
Texts are split there into *chunks*, whose concatenated token ids equal those of the full text.
"""

import string
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from lotline.llm.texts import WHITESPACE, Texts, bytes_excluding

# Token ids are serialized as packed little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

REMEMBERED_CHUNKS = 600_000
MAX_CACHED_CHUNK_BYTES = 40

# UTF-8 lead bytes of non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
LETTERS = string.ascii_letters.encode()
MARKS = string.punctuation.encode()


def uses_byte_level_pretokenizer(definition: dict) -> bool:
    """Return whether the tokenizer applies the standard byte-level pattern to unmodified text."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    special_tokens_supported = all(
        not (token["lstrip"] or token["rstrip"] or token["single_word"])
        and token["content"].split() == [token["content"]]
        for token in definition["added_tokens"]
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition.get("normalizer")
        and special_tokens_supported
    )


class ChunkEncoder:
    """Encodes texts as packed token ids, caching the results of a batch chunk-encoding function.

    Without standard byte-level pre-tokenization, each text is treated as a single chunk.
    """

    def __init__(
        self, definition: dict, encode: Callable[[list[str]], Iterable[bytes]]
    ):
        self._encode = encode
        self._known: dict[bytes, bytes] = {}
        self._visible = self._marks = b""
        if uses_byte_level_pretokenizer(definition):
            special_tokens = [
                token["content"].encode() for token in definition["added_tokens"]
            ]
            special_lead_bytes = b"".join(token[:1] for token in special_tokens)
            self._visible = bytes_excluding(
                WHITESPACE + UNICODE_SPACE_LEAD_BYTES + special_lead_bytes
            )
            self._marks = MARKS.translate(None, delete=b"".join(special_tokens))

    def __call__(self, texts: Texts) -> Texts:
        boundaries = self._bounds(texts)
        chunks = Texts(texts.data, boundaries).to_arrow().dictionary_encode()
        ids = Texts.of(
            self._look_up(chunks.dictionary.to_pylist()).take(chunks.indices)
        )
        return Texts(ids.data, ids.offsets[np.searchsorted(boundaries, texts.offsets)])

    def _bounds(self, texts: Texts) -> np.ndarray:
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[texts.offsets] = True
        is_last_whitespace = (
            texts.is_in(WHITESPACE)[:-1]
            & texts.is_in(self._visible)[1:]
            & ~is_boundary[1:-1]
        )
        is_boundary[:-2] |= is_last_whitespace
        is_boundary[1:-1] |= is_last_whitespace & ~texts.is_in(b" ")[:-1]
        is_boundary[1:-1] |= texts.is_in(LETTERS)[:-1] & texts.is_in(self._marks)[1:]
        return np.flatnonzero(is_boundary)

    def _look_up(self, chunks: list[bytes]) -> pa.Array:
        if len(self._known) > REMEMBERED_CHUNKS:
            # Frequent chunks tend to be cached early, so evict the newest half.
            for _ in range(len(self._known) // 2):
                self._known.popitem()
        ids = list(map(self._known.get, chunks))
        miss_indices = [index for index, cached in enumerate(ids) if cached is None]
        encoded = self._encode(
            [chunks[index].decode(errors="replace") for index in miss_indices]
        )
        for index, packed_ids in zip(miss_indices, encoded, strict=True):
            ids[index] = packed_ids
            if len(chunks[index]) <= MAX_CACHED_CHUNK_BYTES:
                self._known[chunks[index]] = packed_ids
        return pa.array(ids, pa.large_binary())
