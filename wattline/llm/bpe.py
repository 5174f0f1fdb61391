r"""Byte-level BPE encoding and decoding with a vocabulary of ranked byte strings.

Texts are first pre-tokenized with the standard byte-level pattern, ::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

and BPE merges run once per distinct pre-token in a batch (see ``merge_trees``). The ids match
tiktoken's ``encode_ordinary``, so special tokens are treated as plain text. Encoding and decoding
are map-only operations with no shuffle, and only the vocabulary is broadcast.
"""

import base64
import sys
from collections.abc import Mapping
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from wattline.llm.merge_trees import PairRanks, merge_pieces
from wattline.llm.workers import (
    build_binary_array,
    flatten_binary_array,
    in_slices,
    apply_text_udf,
    prepare_workers,
)

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CLASS_PATTERNS = {_LETTER: r"\p{L}+", _NUMBER: r"\p{N}+", _SPACE: r"\s+"}
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}".encode()


class Vocabulary:
    """A BPE vocabulary where each token's rank is its id. Must include all 256 single bytes."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )
        self._pair_ranks = PairRanks(ranks)
        self._classes = character_classes()

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each UTF-8 byte string as a list of token ids."""
        data, offsets = flatten_binary_array(texts)
        pretoken_offsets = find_pretoken_offsets(data, offsets, self._classes)
        pretokens = build_binary_array(data, pretoken_offsets).dictionary_encode()
        ids = self._ids_of(pretokens.dictionary).take(pretokens.indices)
        list_offsets = ids.offsets.take(np.searchsorted(pretoken_offsets, offsets))
        return pa.ListArray.from_arrays(list_offsets, ids.values)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(in_range, ids, None))
        data, offsets = flatten_binary_array(
            tokens.fill_null(_REPLACEMENT_CHAR) if tokens.null_count else tokens
        )
        counts = id_lists.value_lengths().fill_null(0).to_numpy()
        return build_binary_array(data, offsets[np.cumsum([0, *counts])]).cast(
            pa.binary()
        )

    def _ids_of(self, pretokens: pa.Array) -> pa.Array:
        """Encode each pre-token by vocabulary lookup, falling back to BPE merges on its bytes."""
        lookup_ids = pc.index_in(pretokens, value_set=self._tokens)
        is_token = lookup_ids.is_valid().to_numpy(zero_copy_only=False)
        known_ids = lookup_ids.drop_null()
        known_id_lists = pa.ListArray.from_arrays(
            np.arange(len(known_ids) + 1, dtype=np.int32), known_ids
        )
        merged_id_lists = merge_pieces(pretokens.filter(~is_token), self._pair_ranks)
        order = (
            np.where(
                is_token, np.cumsum(is_token), len(known_ids) + np.cumsum(~is_token)
            )
            - 1
        )
        return pa.concat_arrays([known_id_lists, merged_id_lists]).take(order)


def with_token_ids(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids`` by encoding the full ``text``. Null or empty text gives an empty list."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @in_slices
    def encode(texts: pa.Array) -> pa.Array:
        return broadcast_vocab.value.encode(texts)

    return docs.withColumn(
        "token_ids", apply_text_udf(docs.sparkSession, encode, "array<int>")
    )


def with_decoded(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a binary ``decoded`` column by decoding ``token_ids``.

    A null list decodes to empty bytes. A null or out-of-vocabulary id decodes to U+FFFD.
    """
    prepare_workers(df.sparkSession)
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(id_lists: pa.Array) -> pa.Array:
        return broadcast_vocab.value.decode(id_lists)

    return df.withColumn("decoded", arrow_udf(decode, "binary")("token_ids"))


def with_round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids`` and ``decoded`` in one pass, since chaining the UDFs would encode twice."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @in_slices
    def round_trip(texts: pa.Array) -> pa.Array:
        ids = broadcast_vocab.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, broadcast_vocab.value.decode(ids)], ["ids", "decoded"]
        )

    result = apply_text_udf(
        docs.sparkSession, round_trip, "struct<ids array<int>, decoded binary>"
    )
    return docs.withColumns({"token_ids": result["ids"], "decoded": result["decoded"]})


def find_pretoken_offsets(
    data: np.ndarray, offsets: np.ndarray, char_classes: np.ndarray
) -> np.ndarray:
    """Return the start offset of each pre-token in the concatenated texts, plus the end offset.

    The pattern splits at character class boundaries, with two exceptions applied afterwards.
    """
    byte_classes = _classify_bytes(data, char_classes)
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[offsets] = True
    is_start = is_text_start.copy()
    is_start[1:-1] |= byte_classes[1:] != byte_classes[:-1]

    # Split off the last whitespace character before other text. A space joins the next pre-token.
    is_space = byte_classes == _SPACE
    last_space = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_text_start[1:-1])
    is_start[last_space + 1] = data[last_space] != ord(" ")
    while (is_continuation := data[last_space] >> 6 == 0b10).any():
        last_space -= is_continuation
    is_start[last_space] = True

    # A leading apostrophe and a contraction suffix form one pre-token, which ends after the suffix.
    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for lookahead, letter in enumerate(suffix, 1):
            positions = positions[~is_text_start[positions + lookahead]]
            positions = positions[data[positions + lookahead] == letter]
        is_start[positions + 1], is_start[positions + 1 + len(suffix)] = False, True
    return np.flatnonzero(is_start)


@cache
def character_classes() -> np.ndarray:
    """Classify every code point using tiktoken, whose Unicode version differs from Python's."""
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in _CLASS_PATTERNS.items():
        encoding = tiktoken.Encoding(
            pattern, pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        char_classes[_code_points(bytes(encoding.encode_ordinary(all_chars)))] = (
            char_class
        )
    return char_classes


def _classify_bytes(data: np.ndarray, char_classes: np.ndarray) -> np.ndarray:
    """Return the class of the character each byte belongs to. The input must be valid UTF-8."""
    byte_classes = char_classes[data]
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    non_ascii_bytes = data[non_ascii_indices]
    char_indices = np.cumsum(non_ascii_bytes >= 0xC0) - 1
    byte_classes[non_ascii_indices] = char_classes[
        _code_points(non_ascii_bytes.tobytes())
    ][char_indices]
    return byte_classes


def _code_points(text: bytes) -> np.ndarray:
    return np.frombuffer(text.decode().encode("utf-32-le"), "<u4")
