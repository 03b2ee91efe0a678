"""Linear-time byte-level BPE using dynamic programming over prefixes.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*:
encoding their concatenation yields the same pair. A prefix's encoding therefore ends in the unique
token that is a suffix of it and is compatible with the last token before that suffix. An
Aho-Corasick automaton finds the candidate tokens for each prefix, and backtracking from the end
recovers the encoding. See Berglund and van der Merwe, "Formalizing BPE Tokenization".
"""

import codecs
import json
import re
import struct
from functools import lru_cache
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from tokenizers.pre_tokenizers import ByteLevel

from lotline.errors import LotlineError
from lotline.llm.chunks import (
    TOKEN_ID_DTYPE,
    ChunkEncoder,
    uses_byte_level_pretokenizer,
)
from lotline.llm.texts import Texts
from lotline.llm.workers import TextFunction, cached_per_worker, apply_text_udf

PAIR_CACHE_SIZE = 1 << 18

# Bytes that map to themselves in a byte-level vocabulary. The rest map to U+0100 onwards.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
NON_PRINTABLE_BYTES = dict(
    enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)), start=0x100)
)

# These are letters in every Unicode version, so a matching word can skip pre-tokenization.
LATIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ſ]+")

UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


def encode(text: Column, tokenizer_file: str) -> Column:
    """Encode text as packed little-endian uint32 token ids. Null or empty text yields no ids.

    `tokenizer_file` is a byte-level BPE definition for the `tokenizers` library. The ids match that
    library's, including special tokens in the text. No tokens are added and nothing is truncated.
    """
    return apply_text_udf(
        text,
        "binary",
        cached_per_worker(_build_encoder, _load_tokenizer_definition(tokenizer_file)),
    )


def decode(packed_ids: Column, tokenizer_file: str) -> Column:
    """Decode packed token ids, including special tokens. Null decodes to an empty string.

    Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    return apply_text_udf(
        packed_ids,
        "string",
        cached_per_worker(_build_decoder, _load_tokenizer_definition(tokenizer_file)),
    )


def round_trip(text: Column, tokenizer_file: str, packed: bool = False) -> Column:
    """Encode and decode in one pass, returning a struct of `ids` and `decoded` text.

    The ids are packed binary if `packed` is true, and an integer array otherwise.
    """
    round_trip_fn = cached_per_worker(
        _build_round_trip_fn, _load_tokenizer_definition(tokenizer_file), packed
    )
    return apply_text_udf(
        text,
        f"ids {'binary' if packed else 'array<int>'}, decoded string",
        round_trip_fn,
    )


class MergeTable:
    """The tokens reachable from a merge list, each with its rank and left and right children."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self._pair_rank = {
            (vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)
        }
        self._made = {
            token_id: (-1, 0, 0)
            for token, token_id in vocabulary.items()
            if len(token) == 1
        }
        for rank, (a, b) in enumerate(merges):
            left, right = vocabulary[a], vocabulary[b]
            if (
                left in self._made
                and right in self._made
                and self._stay_apart(left, right, rank)
            ):
                self._made[vocabulary[a + b]] = rank, left, right
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)
        self._suffixes = ahocorasick.Automaton()
        for token, token_id in vocabulary.items():
            if token_id in self._made:
                self._suffixes.add_word(token, (token_id, len(token)))
        self._suffixes.make_automaton()

    def encode(self, piece: str) -> list[int]:
        last_tokens = []
        backpointers = []
        is_compatible = self._compatible
        for end, (token_id, length) in self._suffixes.iter(piece):
            if end == len(last_tokens) and (
                length > end or is_compatible(last_tokens[end - length], token_id)
            ):
                last_tokens.append(token_id)
                backpointers.append(end - length)
        if len(last_tokens) < len(piece):
            raise LotlineError(
                f"the vocabulary lacks the symbol {piece[len(last_tokens)]!r}"
            )
        ids, end = [], len(piece) - 1
        while end >= 0:
            ids.append(last_tokens[end])
            end = backpointers[end]
        return ids[::-1]

    def _stay_apart(self, left: int, right: int, rank_limit: float = inf) -> bool:
        """Return whether no merge ranked below `rank_limit` crosses the two tokens' boundary.

        Undoes their merges in reverse order, checking the pair at the boundary after each step.
        Merges of equal rank apply from left to right.
        """
        while self._pair_rank.get((left, right), inf) >= rank_limit:
            left_rank, _, left_inner = self._made[left]
            right_rank, right_inner, _ = self._made[right]
            if left_rank > right_rank:
                left, rank_limit = left_inner, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_inner, right_rank + 1
            else:
                return True
        return False


def _load_tokenizer_definition(tokenizer_file: str) -> str:
    definition_json = Path(tokenizer_file).read_text("utf-8")
    definition = json.loads(definition_json)
    model = definition["model"]
    is_plain_bpe = "merges" in model and not any(
        model.get(option) for option in UNSUPPORTED_OPTIONS
    )
    if not (is_plain_bpe and uses_byte_level_pretokenizer(definition)):
        raise LotlineError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    return definition_json


def _build_round_trip_fn(definition: str, packed: bool) -> TextFunction:
    encode_texts = _build_encoder(definition)
    decode_texts = _build_decoder(definition)

    def encode_and_decode(texts: Texts) -> pa.Array:
        ids = encode_texts(texts)
        packed_ids = Texts.of(ids)
        if not packed:
            flat_ids = np.frombuffer(packed_ids.data, TOKEN_ID_DTYPE).astype(np.int32)
            ids = pa.ListArray.from_arrays(
                packed_ids.offsets // TOKEN_ID_DTYPE.itemsize, flat_ids
            )
        return pa.StructArray.from_arrays(
            [ids, decode_texts(packed_ids)], ["ids", "decoded"]
        )

    return encode_and_decode


def _build_encoder(text: str) -> TextFunction:
    definition = json.loads(text)
    model = definition["model"]
    merge_pairs = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    merge_table = MergeTable(model["vocab"], merge_pairs)
    special_tokens = {
        token["content"]: token["id"] for token in definition["added_tokens"]
    }
    special_pattern = "|".join(
        map(re.escape, sorted(special_tokens, key=len, reverse=True))
    )
    split_on_special_tokens = re.compile(f"({special_pattern or '(?!)'})").split
    # Letters and digits must be classified by the same Unicode version that `tokenizers` uses.
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    byte_to_codepoint = {
        byte: codepoint for codepoint, byte in NON_PRINTABLE_BYTES.items()
    }
    alphabet = "".join(chr(byte_to_codepoint.get(byte, byte)) for byte in range(256))

    def encode_chunk(chunk: str) -> bytes:
        ids = []
        for part in split_on_special_tokens(chunk):
            if part in special_tokens:
                ids.append(special_tokens[part])
            elif LATIN_WORD_PATTERN.fullmatch(part):
                ids += merge_table.encode(
                    codecs.charmap_decode(part.encode(), "strict", alphabet)[0]
                )
            else:
                for piece, _ in pre_tokenize(part):
                    ids += merge_table.encode(piece)
        return struct.pack(f"<{len(ids)}I", *ids)

    encoder = ChunkEncoder(definition, lambda chunks: map(encode_chunk, chunks))
    return lambda texts: encoder(texts).to_arrow()


def _build_decoder(text: str) -> TextFunction:
    definition = json.loads(text)
    id_to_bytes = {
        token["id"]: token["content"].encode() for token in definition["added_tokens"]
    }
    for token, token_id in definition["model"]["vocab"].items():
        if token_id not in id_to_bytes:
            id_to_bytes[token_id] = token.translate(NON_PRINTABLE_BYTES).encode(
                "latin-1"
            )
    unknown_id = max(id_to_bytes) + 1
    lookup_table = pa.array(
        [id_to_bytes.get(token_id, b"") for token_id in range(unknown_id + 1)],
        pa.large_binary(),
    )

    def decode_texts(packed: Texts) -> pa.Array:
        tokens = Texts.of(
            lookup_table.take(
                np.minimum(np.frombuffer(packed.data, TOKEN_ID_DTYPE), unknown_id)
            )
        )
        texts = Texts(
            tokens.data, tokens.offsets[packed.offsets // TOKEN_ID_DTYPE.itemsize]
        )
        return pa.array((text.decode(errors="replace") for text in texts), pa.string())

    return decode_texts
