"""Tokenize text into an array of 64-bit word IDs without allocating a Python object per word."""

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np

_SPACE, _SYMBOL, _LETTER, _IDEOGRAPH = range(4)
# Kana and Han are written without spaces, so each character counts as a word.
_IDEOGRAPH_RANGES = (
    (0x3041, 0x3100),
    (0x3400, 0xA000),
    (0xF900, 0xFB00),
    (0x20000, 0x32400),
)
_CODE_POINT_LIMIT = 0x32400

_CHUNK_CHARS = 1 << 18
_HASH_BASE = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def word_ids(text: bytes) -> np.ndarray:
    """Hash each alphanumeric token in order, ignoring case and punctuation."""
    return _hash_tokens(text.decode().casefold(), _LETTER)


def token_ids(text: bytes) -> np.ndarray:
    """Hash each word and each run of punctuation in order. Hashes are case-sensitive."""
    return _hash_tokens(text.decode(), _SYMBOL)


def _hash_tokens(text: str, min_char_class: int) -> np.ndarray:
    powers, inverse_powers = _hash_base_powers()
    ids = [np.empty(0, np.uint64)]
    for chunk in _split_into_chunks(text):
        code_points = np.frombuffer(f" {chunk} ".encode("utf-32-le"), np.uint32)
        classes = _char_class_table().take(code_points, mode="clip")
        run_ends = np.flatnonzero(
            (classes[:-1] != classes[1:]) | (classes[1:] == _IDEOGRAPH)
        )
        token_indices = np.flatnonzero(classes[run_ends[1:]] >= min_char_class)
        prev_ends = run_ends[token_indices]
        token_ends = run_ends[token_indices + 1]
        # A run's polynomial hash is a difference of prefix sums, shifted back to position zero.
        sums = np.cumsum(code_points * powers[: len(code_points)])
        ids.append(
            mix64((sums[token_ends] - sums[prev_ends]) * inverse_powers[prev_ends])
        )
    return np.concatenate(ids)


def _split_into_chunks(text: str) -> Iterator[str]:
    """Yield chunks of bounded length, splitting at a space where possible."""
    start = 0
    while len(text) - start > _CHUNK_CHARS:
        end = text.rfind(" ", start, start + _CHUNK_CHARS) + 1 or start + _CHUNK_CHARS
        yield text[start:end]
        start = end
    yield text[start:]


@cache
def _hash_base_powers() -> tuple[np.ndarray, ...]:
    bases = (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    return tuple(
        np.cumprod(np.full(_CHUNK_CHARS + 2, base, np.uint64)) for base in bases
    )


@cache
def _char_class_table() -> np.ndarray:
    def classify(char: str) -> int:
        if char.isspace():
            return _SPACE
        return _LETTER if unicodedata.category(char)[0] in "LMN" else _SYMBOL

    classes = np.array(
        [classify(chr(code_point)) for code_point in range(_CODE_POINT_LIMIT + 1)],
        np.uint8,
    )
    for start, end in _IDEOGRAPH_RANGES:
        classes[start:end] = _IDEOGRAPH
    return classes
