"""Count the WordPiece tokens in a text without materializing them.

Greedy longest-match tokenization normally restarts after every token. Here the vocabulary is a
trie in which each node stores the number of tokens completed on a mismatch and a failure link to
the node where matching resumes. A word therefore costs one step per character or token.
See Song, Salcianu, Song, Dopson and Zhou, "Fast WordPiece Tokenization" (2021).
"""

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from lotline.llm.texts import Texts, sizes_to_offsets
from lotline.llm.workers import TextFunction, cached_per_worker, apply_text_udf

CONTINUATION_PREFIX = "##"
WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"

# A word is one punctuation mark or ASCII symbol, or a run of other non-whitespace characters.
PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
WORD_PATTERN = regex.compile(rf"[^\s{PUNCTUATION}]+|[{PUNCTUATION}]")

COUNT_FIELDS = ("n_words", "n_tokens", "n_unknown")


def count_word_pieces(text: Column, vocabulary: Iterable[str]) -> Column:
    """Return a struct of `n_words`, `n_tokens` and `n_unknown`, all 0 for null or empty text.

    Continuation pieces start with `##`. A word that greedy matching cannot fully tokenize is
    unknown and counts as one token. Matching is case-sensitive and word length is unlimited.
    """
    counter = cached_per_worker(_build_piece_counter, tuple(vocabulary))
    return apply_text_udf(
        text, ", ".join(f"{name} long" for name in COUNT_FIELDS), counter
    )


def read_vocabulary(path: str) -> list[str]:
    """Read a vocabulary from a file with one piece per line or from a SentencePiece `.model`.

    In a SentencePiece model, pieces with the word-start marker begin a word and all others are
    continuation pieces. Unmarked single characters can be used in either position.
    """
    if not path.endswith(".model"):
        return Path(path).read_text("utf-8").split()
    model = SentencePieceProcessor(model_file=path)
    pieces = []
    for piece_id in range(len(model)):
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            continue
        piece = model.id_to_piece(piece_id)
        if piece.startswith(WORD_START):
            pieces.append(piece[1:])
        else:
            pieces += (
                [CONTINUATION_PREFIX + piece, piece]
                if len(piece) == 1
                else [CONTINUATION_PREFIX + piece]
            )
    return [
        piece for piece in dict.fromkeys(pieces) if piece and WORD_START not in piece
    ]


class PieceTrie:
    """A vocabulary trie with separate roots for word-initial and continuation pieces."""

    BEGINNING, CONTINUING, NOWHERE = 0, 1, -1

    def __init__(self, vocabulary: Iterable[str]):
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary}
        self._failure = [self.NOWHERE] * len(self._children)
        self._popped = [0] * len(self._children)
        queue = deque([self.BEGINNING, self.CONTINUING])
        while queue:
            parent = queue.popleft()
            for character, node in self._children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = self.CONTINUING, 1
                    continue
                fallback = self._failure[parent]
                popped = self._popped[parent]
                while (
                    fallback != self.NOWHERE
                    and character not in self._children[fallback]
                ):
                    fallback, popped = (
                        self._failure[fallback],
                        popped + self._popped[fallback],
                    )
                if fallback != self.NOWHERE:
                    self._failure[node] = self._children[fallback][character]
                    self._popped[node] = popped

    def count(self, word: str) -> int:
        """Return the number of pieces in a word, or 0 if the word is unknown."""
        children = self._children
        failure = self._failure
        popped = self._popped
        node, piece_count = self.BEGINNING, 0
        for character in word:
            while character not in children[node]:
                node, piece_count = failure[node], piece_count + popped[node]
                if node == self.NOWHERE:
                    return 0
            node = children[node][character]
        while node != self.CONTINUING:
            node, piece_count = failure[node], piece_count + popped[node]
            if node == self.NOWHERE:
                return 0
        return piece_count

    def _insert(self, piece: str) -> int:
        node = (
            self.CONTINUING if piece.startswith(CONTINUATION_PREFIX) else self.BEGINNING
        )
        for character in piece.removeprefix(CONTINUATION_PREFIX):
            node = self._children[node].setdefault(character, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node


def _build_piece_counter(vocabulary: tuple[str, ...]) -> TextFunction:
    trie = PieceTrie(vocabulary)

    def count_pieces(texts: Texts) -> pa.Array:
        spans = texts.words()
        terms, term_ids = texts.vocabulary(spans)
        words_by_term = [
            WORD_PATTERN.findall(term.decode(errors="replace"))
            for term in terms.to_pylist()
        ]
        piece_counts = np.array(
            [trie.count(word) for words in words_by_term for word in words], np.int64
        )
        word_offsets = sizes_to_offsets(
            np.array([len(words) for words in words_by_term], np.int64)
        )
        totals = []
        for per_word in (
            np.ones_like(piece_counts),
            np.maximum(piece_counts, 1),
            piece_counts == 0,
        ):
            per_term = np.diff(sizes_to_offsets(per_word)[word_offsets])
            totals.append(np.diff(sizes_to_offsets(per_term[term_ids])[spans.offsets]))
        return pa.StructArray.from_arrays(totals, COUNT_FIELDS)

    return count_pieces
