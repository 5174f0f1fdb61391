"""Tokenizer adapters that split text into pre-tokens and encode each one independently.

No token spans two pre-tokens, so a text's token count is the sum of its pre-tokens' token counts.
"""

import re
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wattline.llm.workers import build_binary_array, flatten_binary_array

_WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


class PreTokenizer(Protocol):
    def split(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of UTF-8 pre-tokens and the n + 1 offsets delimiting the n texts."""

    def length(self, pretoken: bytes) -> int:
        """Return the number of tokens that a pre-token encodes to."""


def load_tokenizer(path: str) -> PreTokenizer:
    """Load a SentencePiece ``.model`` or tokenizers ``.json`` file. Workers don't need the file."""
    classes_by_suffix = {".model": SentencePieceModel, ".json": TokenizersModel}
    if Path(path).suffix not in classes_by_suffix:
        raise ValueError(f"{path} is neither a .model nor a .json tokenizer")
    return classes_by_suffix[Path(path).suffix](path)


class SentencePieceModel:
    """SentencePiece adapter. Pre-tokens are normalized words, including all leading spaces."""

    def __init__(self, path: str) -> None:
        self._model = model = SentencePieceProcessor(
            model_proto=Path(path).read_bytes()
        )
        pieces = [
            model.id_to_piece(piece_id) for piece_id in range(model.get_piece_size())
        ]
        spans_words = any(
            _WORD_BOUNDARY_MARKER in piece.lstrip(_WORD_BOUNDARY_MARKER)
            for piece in pieces
        )
        if (
            spans_words
            or _WORD_BOUNDARY_MARKER not in pieces
            or model.normalize("a") != f"{_WORD_BOUNDARY_MARKER}a"
        ):
            raise ValueError(f"{path} doesn't encode words separately")

    def split(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        normalized = [
            self._model.normalize(text).replace(_WORD_BOUNDARY_MARKER, " ")
            for text in texts
        ]
        data, offsets = flatten_binary_array(pa.array(normalized, pa.large_string()))
        is_space = data == ord(" ")
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_start[offsets] = True
        pretoken_offsets = np.flatnonzero(is_start)
        return build_binary_array(data, pretoken_offsets), np.searchsorted(
            pretoken_offsets, offsets
        )

    def length(self, pretoken: bytes) -> int:
        # The model re-adds the leading space, unless the remaining text is empty.
        return len(self._model.encode(pretoken[1:].decode())) or 1


class TokenizersModel:
    """Hugging Face tokenizers adapter. Splits on special tokens, then pre-tokenizes the rest."""

    # This byte never occurs in valid UTF-8, so it is a safe placeholder for any special token.
    _SPECIAL = b"\xff"

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        is_contextual = any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        if is_contextual or self._tokenizer.pre_tokenizer is None:
            raise ValueError(f"{path} doesn't encode words separately")
        self._raw_specials = _compile_alternation(
            [t.content for t in added_tokens if not t.normalized]
        )
        self._normal_specials = _compile_alternation(
            [self._normalize(t.content) for t in added_tokens if t.normalized]
        )

    def split(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        pretoken_lists = pa.array(
            map(self._pretokens, texts), pa.list_(pa.large_binary())
        )
        return pretoken_lists.values, pretoken_lists.offsets.to_numpy()

    def length(self, pretoken: bytes) -> int:
        if pretoken == self._SPECIAL:
            return 1
        return len(self._tokenizer.model.tokenize(pretoken.decode()))

    def _pretokens(self, text: str) -> list[bytes]:
        pretokens = []
        for raw_segment in self._raw_specials.split(text):
            for segment in self._normal_specials.split(self._normalize(raw_segment)):
                words = (
                    self._tokenizer.pre_tokenizer.pre_tokenize_str(segment)
                    if segment
                    else []
                )
                pretokens += [self._SPECIAL, *(word.encode() for word, _ in words)]
        return pretokens[1:]

    def _normalize(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        return text if normalizer is None else normalizer.normalize_str(text)


def _compile_alternation(strings: list[str]) -> re.Pattern:
    """Compile a regex matching any of the strings, longest first. An empty list never matches."""
    return re.compile(
        "|".join(map(re.escape, sorted(strings, key=len, reverse=True))) or "(?!)"
    )
