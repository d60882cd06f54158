"""Byte-level BPE encoding and decoding that matches the ``tokenizers`` library.

A word's bytes form a doubly linked list, and a priority queue orders merges of adjacent symbols by
rank. Entries invalidated by an earlier merge stay in the queue and are skipped when popped (lazy
deletion), so encoding a word of n bytes takes O(n log n) time.
"""

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from vitrine.llm.batches import lengths_to_offsets, configure_arrow_batch_size
from vitrine.llm.columns import unique_column_name

# Splits text into words for a byte-level tokenizer. Merges never cross word boundaries.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\x0b\x0c\r \xc2\xe1\xe2\xe3"
# Bytes that map to themselves in a vocabulary file. The rest map to code points starting at 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_TOMBSTONE = -1
_RUN_CACHE_SIZE = 1 << 18


@dataclass(frozen=True)
class BytePairTokenizer:
    """A BPE vocabulary and its merges. ``ranks`` maps an id pair to its index in ``merged_ids``."""

    spellings: list[bytes]
    byte_ids: list[int]
    ranks: dict[tuple[int, int], int]
    merged_ids: list[int]
    special_ids: dict[str, int]

    def merge(self, word: str) -> list[int]:
        """Encode a word as token ids, merging by lowest rank and breaking ties left to right."""
        get_rank = self.ranks.get
        # Append a sentinel that never merges. It guards both ends, since it is also at index -1.
        symbols = [*map(self.byte_ids.__getitem__, word.encode()), _TOMBSTONE]
        prev_idx = list(range(-1, len(symbols)))
        next_idx = list(range(1, len(symbols) + 1))
        pair_ranks = enumerate(map(get_rank, pairwise(symbols)))
        queue = [(rank, left) for left, rank in pair_ranks if rank is not None]
        heapify(queue)
        while queue:
            rank, left = heappop(queue)
            right = next_idx[left]
            if get_rank((symbols[left], symbols[right])) != rank:
                continue
            merged = self.merged_ids[rank]
            previous = prev_idx[left]
            following = next_idx[right]
            symbols[left], symbols[right] = merged, _TOMBSTONE
            next_idx[left], prev_idx[following] = following, left
            if (rank := get_rank((symbols[previous], merged))) is not None:
                heappush(queue, (rank, previous))
            if (rank := get_rank((merged, symbols[following]))) is not None:
                heappush(queue, (rank, left))
        return [symbol for symbol in symbols if symbol != _TOMBSTONE]


def load_tokenizer(path: str) -> BytePairTokenizer:
    """Load a byte-level BPE file in ``tokenizers`` format, rejecting other tokenizer types.

    The file's truncation, padding and post-processor settings are ignored.
    """
    config = json.loads(Path(path).read_bytes())
    if not _is_supported_byte_level_bpe(config):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    unprintable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    char_to_byte |= {chr(256 + i): byte for i, byte in enumerate(unprintable)}

    vocab = config["model"]["vocab"]
    raw_merges = config["model"]["merges"]
    merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in raw_merges]
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    id_to_bytes = {
        idx: bytes(map(char_to_byte.get, token)) for token, idx in vocab.items()
    }
    id_to_bytes |= {idx: token.encode() for token, idx in special_ids.items()}
    return BytePairTokenizer(
        spellings=[id_to_bytes.get(idx, b"") for idx in range(max(id_to_bytes) + 1)],
        byte_ids=[vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
        ranks={
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        },
        merged_ids=[vocab[left + right] for left, right in merges],
        special_ids=special_ids,
    )


def _is_supported_byte_level_bpe(config: dict) -> bool:
    model = config["model"]
    splitter = config["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model["type"], splitter.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and not any(model.get(option) for option in unsupported)
        and not any(
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or " " in token["content"]
            for token in config["added_tokens"]
        )
    )


def _get_buffer_and_offsets(values: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    return data, np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)


def _to_binary_array(data: pa.Buffer, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), data]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _byte_mask(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values)).take(data)


def _split_runs(
    texts: pa.Array, tokenizer: BytePairTokenizer
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into short, independently encodable runs. Return them with per-text offsets.

    A word boundary is guaranteed at a space, unless whitespace may follow it, and where ASCII
    punctuation follows an ASCII letter. Texts are never split where a special token could occur.
    """
    buffer, offsets = _get_buffer_and_offsets(texts.fill_null(""))
    data = np.frombuffer(buffer, np.uint8, offsets[-1])
    specials = [token.encode() for token in tokenizer.special_ids]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True

    candidates = offsets[0] + np.flatnonzero(data[offsets[0] : -1] < ord("A"))
    before = data[candidates - 1]
    curr = data[candidates]
    after = data[candidates + 1]
    may_join = _byte_mask(
        after, _WHITESPACE_LEAD_BYTES + bytes(token[0] for token in specials)
    )
    begins_word = (curr == ord(" ")) & ~may_join & ~is_boundary[candidates + 1]
    ends_word = _byte_mask(before, ascii_letters.encode()) & ~_byte_mask(
        curr, b"".join(specials)
    )
    is_boundary[candidates[begins_word | ends_word]] = True
    boundaries = np.flatnonzero(is_boundary)
    return _to_binary_array(buffer, boundaries), np.searchsorted(boundaries, offsets)


def _make_run_encoder(
    tokenizer: BytePairTokenizer,
) -> Callable[[bytes], tuple[int, ...]]:
    """Build an LRU-cached function that encodes a run of text as token ids."""
    longest_first = sorted(tokenizer.special_ids, key=len, reverse=True)
    special_pattern = re.compile(
        f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
    )
    # Use the library's regex engine, since what counts as a letter depends on the Unicode version.
    pre_tokenize = Split(Regex(_PRETOKENIZE_PATTERN), "isolated").pre_tokenize_str

    @lru_cache(_RUN_CACHE_SIZE)
    def encode_run(run: bytes) -> tuple[int, ...]:
        ids = []
        for part in special_pattern.split(run.decode(errors="replace")):
            if part in tokenizer.special_ids:
                ids.append(tokenizer.special_ids[part])
            elif part.removeprefix(" ").isalpha():
                ids += tokenizer.merge(part)
            else:
                for word, _ in pre_tokenize(part):
                    ids += tokenizer.merge(word)
        return tuple(ids)

    return encode_run


def _encode_batches(
    batches: Iterator[pa.Array], tokenizer: BytePairTokenizer
) -> Iterator[pa.Array]:
    encode_run = _make_run_encoder(tokenizer)
    for texts in batches:
        runs, run_offsets = _split_runs(texts, tokenizer)
        runs = runs.dictionary_encode()
        encoded_runs = map(encode_run, runs.dictionary.to_numpy(zero_copy_only=False))
        ids = pa.array(list(encoded_runs), pa.list_(pa.int32())).take(runs.indices)
        yield pa.ListArray.from_arrays(ids.offsets.take(run_offsets), ids.values)


def _make_batch_decoder(tokenizer: BytePairTokenizer) -> Callable[[pa.Array], pa.Array]:
    empty_id = len(tokenizer.spellings)
    token_bytes = pa.array([*tokenizer.spellings, b""], pa.large_binary())

    def decode_batch(batch: pa.Array) -> pa.Array:
        ids = batch.flatten().fill_null(empty_id).to_numpy()
        lookup_ids = np.where((ids >= 0) & (ids < empty_id), ids, empty_id)
        data, offsets = _get_buffer_and_offsets(token_bytes.take(lookup_ids))
        joined = _to_binary_array(
            data,
            offsets[lengths_to_offsets(batch.value_lengths().fill_null(0).to_numpy())],
        )
        return pa.array(
            [raw.decode(errors="replace") for raw in joined.to_pylist()], pa.string()
        )

    return decode_batch


def encode(
    docs: DataFrame,
    tokenizer: BytePairTokenizer,
    text_col: str = "text",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Tokenize each text into ``ids_col``, without truncation or a shuffle.

    Special tokens in the text map to their ids, but none are inserted. Null and empty texts yield
    empty arrays, duplicate rows are each encoded, and empty input yields empty output. An existing
    ``ids_col`` is overwritten, and all other columns are preserved.
    """
    configure_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_batches(batches, tokenizer)

    return docs.withColumn(ids_col, encode_udf(text_col))


def decode(
    df: DataFrame,
    tokenizer: BytePairTokenizer,
    ids_col: str = "token_ids",
    text_col: str = "text",
) -> DataFrame:
    """Decode each row's token ids, including special tokens, into ``text_col`` without a shuffle.

    Null ids, unknown ids and null arrays decode to the empty string. Invalid UTF-8 becomes U+FFFD.
    An existing ``text_col`` is overwritten, and all other columns are preserved.
    """
    configure_arrow_batch_size(df.sparkSession)
    return df.withColumn(
        text_col, F.arrow_udf(_make_batch_decoder(tokenizer), "string")(ids_col)
    )


def round_trip(
    docs: DataFrame, tokenizer: BytePairTokenizer, text_col: str = "text"
) -> DataFrame:
    """Encode into ``token_ids`` and decode into ``decoded``, using one Python worker per task."""
    configure_arrow_batch_size(docs.sparkSession)
    fields = ("token_ids", "decoded")
    decode_batch = _make_batch_decoder(tokenizer)

    @F.arrow_udf("token_ids array<int>, decoded string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in _encode_batches(batches, tokenizer):
            yield pa.StructArray.from_arrays([ids, decode_batch(ids)], fields)

    temp_col = unique_column_name(docs, "round_trip")
    result = docs.withColumn(temp_col, round_trip_udf(text_col))
    return result.withColumns({name: F.col(temp_col)[name] for name in fields}).drop(
        temp_col
    )
