"""Count greedy WordPiece tokens in linear time, without materializing the tokens.

The vocabulary is a trie with failure links (Song et al., "Fast WordPiece Tokenization", 2021).
The paper stores each node's failure pops; this implementation stores only their count.
"""

import json
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from vitrine.llm.batches import (
    lengths_to_offsets,
    split_words,
    configure_arrow_batch_size,
)
from vitrine.llm.columns import unique_column_name

CONTINUATION_PREFIX = "##"
COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")

# WordPiece tokenizers treat Unicode punctuation and all ASCII symbols as single-character words.
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD_PATTERN = regex.compile(rf"[{_PUNCTUATION}]|[^\s{_PUNCTUATION}]+")

_WORD_START, _INSIDE_WORD, _NO_NODE = 0, 1, -1
_WORD_CACHE_SIZE = 1 << 18


class LongestMatchAutomaton:
    """Counts the pieces in a word under greedy longest-match-first tokenization.

    Pieces prefixed with ``##`` continue a word, and all others start one. Each kind has its own
    trie root.
    """

    def __init__(self, vocabulary: Iterable[str]):
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary}
        self._failure = [_NO_NODE] * len(self._children)
        self._popped = [0] * len(self._children)
        self._link(terminal_nodes)

    def _insert(self, piece: str) -> int:
        node = _INSIDE_WORD if piece.startswith(CONTINUATION_PREFIX) else _WORD_START
        for character in piece.removeprefix(CONTINUATION_PREFIX):
            if character not in self._children[node]:
                self._children[node][character] = len(self._children)
                self._children.append({})
            node = self._children[node][character]
        return node

    def _link(self, terminal_nodes: set[int]) -> None:
        """Compute each node's failure link and failure pop count, breadth-first."""
        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for character, node in self._children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = _INSIDE_WORD, 1
                    continue
                fallback = self._failure[parent]
                popped = self._popped[parent]
                while (
                    fallback != _NO_NODE and character not in self._children[fallback]
                ):
                    fallback, popped = (
                        self._failure[fallback],
                        popped + self._popped[fallback],
                    )
                if fallback != _NO_NODE:
                    self._failure[node] = self._children[fallback][character]
                    self._popped[node] = popped

    def count(self, word: str) -> int:
        """Return the number of pieces, or 0 if the vocabulary cannot tokenize the word."""
        children = self._children
        failure = self._failure
        popped = self._popped
        node, n_pieces = _WORD_START, 0
        for character in word:
            while character not in children[node]:
                node, n_pieces = failure[node], n_pieces + popped[node]
                if node == _NO_NODE:
                    return 0
            node = children[node][character]
        while node != _INSIDE_WORD:
            node, n_pieces = failure[node], n_pieces + popped[node]
            if node == _NO_NODE:
                return 0
        return n_pieces


def load_word_pieces(path: str) -> list[str]:
    """Load a vocabulary from a ``.txt`` list, a WordPiece ``.json`` or a SentencePiece ``.model``.

    SentencePiece pieces with the word-boundary marker become word-initial pieces, and the rest
    become continuation pieces. Single characters are added in both forms.
    """
    file = Path(path)
    if file.suffix == ".txt":
        return file.read_text(encoding="utf-8").split()
    if file.suffix == ".json":
        model = json.loads(file.read_bytes())["model"]
        if (model["type"], model.get("continuing_subword_prefix")) != (
            "WordPiece",
            CONTINUATION_PREFIX,
        ):
            raise ValueError(
                f"{path} holds no WordPiece model with the prefix {CONTINUATION_PREFIX}"
            )
        return list(model["vocab"])
    model = SentencePieceProcessor(model_file=path)
    pieces = set()
    for piece_id in range(model.vocab_size()):
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            continue
        piece = model.id_to_piece(piece_id)
        subword = piece.removeprefix("▁")
        if subword != piece or len(subword) == 1:
            pieces.add(subword)
        if subword == piece or len(subword) == 1:
            pieces.add(CONTINUATION_PREFIX + subword)
    return sorted(pieces - {""})


def count_tokens(
    docs: DataFrame, vocabulary: Iterable[str], text_col: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` to every row, without a shuffle.

    Words are split on whitespace, and each punctuation mark is a word. Case is preserved. A word
    that cannot be tokenized counts as one unknown token; there is no maximum word length.

    Null and empty texts get zero counts, duplicate rows are each counted, and empty input gives
    empty output. Existing columns with these three names are overwritten; all others are preserved.
    """
    configure_arrow_batch_size(docs.sparkSession)
    automaton = LongestMatchAutomaton(vocabulary)

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNT_COLUMNS))
    def compute_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @lru_cache(_WORD_CACHE_SIZE)
        def count_chunk(chunk: str) -> tuple[int, int, int]:
            n_pieces = [automaton.count(word) for word in _WORD_PATTERN.findall(chunk)]
            return len(n_pieces), sum(n_pieces) + n_pieces.count(0), n_pieces.count(0)

        for texts in batches:
            chunks = split_words(texts)
            unique_chunks = chunks.vocabulary.to_numpy(zero_copy_only=False)
            counts = np.fromiter(
                map(count_chunk, unique_chunks), (np.int64, len(COUNT_COLUMNS))
            )
            totals = [
                np.diff(lengths_to_offsets(column[chunks.codes])[chunks.offsets])
                for column in counts.T
            ]
            yield pa.StructArray.from_arrays(totals, COUNT_COLUMNS)

    counts_col = unique_column_name(docs, "counts")
    counted = docs.withColumn(counts_col, compute_counts(text_col))
    return counted.withColumns(
        {name: F.col(counts_col)[name] for name in COUNT_COLUMNS}
    ).drop(counts_col)
