"""Split texts into pre-tokens, the units within which byte-level BPE applies merges."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tokenizers

from fieldgauge.llm.arrays import (
    SLICE_BYTES,
    from_flat_bytes,
    to_flat_bytes,
    bytes_to_string_array,
)

# Suffixes that form a single pre-token with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

UNSEEN, LETTER, NUMBER, SYMBOL, WHITE = range(5)

_PROBE_BYTES = 4096


class PreTokens(NamedTuple):
    """The concatenated pre-tokens of a batch of texts."""

    pieces: pa.Array
    char_offsets: np.ndarray
    text_offsets: np.ndarray
    chars: np.ndarray


class PreTokenizer:
    """Vectorised implementation of the byte-level split pattern.

    The pattern matches runs of letters, numbers or other symbols, each with an optional leading space, and runs of
    whitespace. Contractions and special tokens are separate pre-tokens.
    """

    def __init__(self, special_tokens: Iterable[str]) -> None:
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._special_pairs = [
            ord(left) << 32 | ord(right)
            for token in longest_first
            for left, right in pairwise(token)
        ]
        self._kinds = None

    def split(self, texts: pa.Array) -> PreTokens:
        data, byte_offsets = to_flat_bytes(texts)
        joined = data.tobytes().decode()
        chars = _to_code_points(joined)
        char_to_byte = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        text_starts = np.searchsorted(char_to_byte, byte_offsets)
        special_spans = list(self._special_spans(joined, text_starts))
        is_hard_boundary = np.zeros(len(chars) + 1, bool)
        is_hard_boundary[text_starts] = True
        is_hard_boundary[np.array(special_spans, int).ravel()] = True

        char_classes = self._kinds_of(chars)
        is_whitespace = char_classes == WHITE
        is_boundary = is_hard_boundary.copy()
        is_boundary[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
            chars[:-1] != 0x20
        )
        is_boundary[:-2] |= (
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1:-1]
        )
        _split_contractions(chars, is_boundary, is_hard_boundary)
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False

        boundaries = np.flatnonzero(is_boundary)
        return PreTokens(
            from_flat_bytes(data, char_to_byte[boundaries]),
            boundaries,
            np.searchsorted(boundaries, text_starts),
            chars,
        )

    def is_firm_cut(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Return whether any text can be split between each character pair without changing its pre-tokens.

        A split is safe where the character class changes, except after whitespace, after an apostrophe that may start
        a contraction, and where the pair could be part of a special token.
        """
        left = self._kinds_of(before)
        right = self._kinds_of(after)
        may_be_special = np.isin(
            before.astype(np.int64) << 32 | after, self._special_pairs
        )
        return (
            (left != right)
            & (left != WHITE)
            & ((before != ord("'")) | (right != LETTER))
            & ~may_be_special
        )

    def parts(self, data: np.ndarray) -> Iterator[pa.Array]:
        """Split the bytes of one long text at safe split points into chunks of about ``SLICE_BYTES``."""
        start, pos = 0, SLICE_BYTES
        while pos < len(data):
            while data[pos] & 0xC0 == 0x80:
                pos -= 1
            probe = data[pos : pos + _PROBE_BYTES].tobytes().decode(errors="ignore")
            chars = _to_code_points(probe)
            safe_splits = np.flatnonzero(self.is_firm_cut(chars[:-1], chars[1:]))
            if not len(safe_splits):
                pos += _PROBE_BYTES
                continue
            end = pos + len(probe[: safe_splits[0] + 1].encode())
            yield bytes_to_string_array(data[start:end])
            start, pos = end, end + SLICE_BYTES
        yield bytes_to_string_array(data[start:])

    def _special_spans(
        self, joined: str, text_starts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        if self._special.search(joined):
            for start, end in pairwise(text_starts.tolist()):
                yield from (
                    match.span() for match in self._special.finditer(joined, start, end)
                )

    def _kinds_of(self, chars: np.ndarray) -> np.ndarray:
        """Look up character classes. Cache misses are classified by ``tokenizers`` to match its Unicode version."""
        if self._kinds is None:
            self._kinds = np.full(0x110000, UNSEEN, np.uint8)
        char_classes = self._kinds.take(chars)
        if char_classes.all():
            return char_classes
        split = tokenizers.pre_tokenizers.ByteLevel(
            add_prefix_space=False
        ).pre_tokenize_str
        for char in np.unique(chars[char_classes == UNSEEN]).tolist():
            examples = ((LETTER, "a"), (NUMBER, "1"), (SYMBOL, "!"))
            self._kinds[char] = next(
                (
                    char_class
                    for char_class, example in examples
                    if len(split(example + chr(char))) == 1
                ),
                WHITE,
            )
        return self._kinds.take(chars)


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _split_contractions(
    chars: np.ndarray, is_boundary: np.ndarray, is_hard_boundary: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((chars == ord("'")) & is_boundary[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[chars[matches + offset] == ord(letter)]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True
