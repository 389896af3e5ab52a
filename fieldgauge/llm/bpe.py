"""Byte-level BPE encoding and decoding, with merges vectorized across words in NumPy."""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from fieldgauge.frames import with_column_evaluated_once
from fieldgauge.llm.arrays import (
    SLICE_BYTES,
    from_flat_bytes,
    to_flat_bytes,
    lists,
    sizes_to_offsets,
    slice_by_size,
    make_text_udf,
)
from fieldgauge.llm.pre_tokens import PreTokenizer

# Bytes that map to their own code point in vocabulary files. The rest are mapped, in order, to U+0100 onwards.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_NO_MERGE = np.iinfo(np.int32).max
_IDS_AT_ONCE = SLICE_BYTES // 4


class Vocabulary:
    """A byte-level BPE vocabulary stored as sorted arrays. Tasks receive only this, about 30 bytes per token."""

    def __init__(
        self,
        tokens: dict[str, int],
        merges: list[list[str]],
        special_tokens: dict[str, int],
    ) -> None:
        escaped_bytes = sorted(set(range(256)).difference(PRINTABLE_BYTES))
        char_to_byte = {byte: byte for byte in PRINTABLE_BYTES} | {
            256 + i: byte for i, byte in enumerate(escaped_bytes)
        }
        id_to_bytes = {
            token_id: token.translate(char_to_byte).encode("latin-1")
            for token, token_id in tokens.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in special_tokens.items()
        }
        # The last entry is an empty placeholder for unknown ids.
        self._spellings = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.large_binary(),
        )
        self._longest_token = max(map(len, id_to_bytes.values()))
        self._byte_ids = np.array(
            [tokens[chr(char)] for char in sorted(char_to_byte, key=char_to_byte.get)],
            np.int32,
        )

        keys = np.array(
            [tokens[left] << 32 | tokens[right] for left, right in merges], np.int64
        )
        ranks = np.argsort(keys)
        self._pair_keys = np.append(keys[ranks], np.iinfo(np.int64).max)
        self._pair_ranks = np.append(ranks, _NO_MERGE).astype(np.int32)
        self._merged_ids = np.array(
            [tokens[left + right] for left, right in merges], np.int32
        )
        rank_by_token = {
            left + right: rank for rank, (left, right) in enumerate(merges)
        }
        if any(
            rank_by_token.get(part, -1) >= rank
            for rank, parts in enumerate(merges)
            for part in parts
        ):
            raise ValueError("every merge must rank after those that make its parts")
        self._special_tokens = pa.array(
            [token.encode() for token in special_tokens], pa.large_binary()
        )
        self._special_ids = pa.array(
            [[token_id] for token_id in special_tokens.values()], pa.list_(pa.int32())
        )
        self.pre_tokenizer = PreTokenizer(special_tokens)

    @classmethod
    def from_file(cls, path: str | Path | None = None) -> Vocabulary:
        """Read a file of the tokenizers library; by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
        spec = json.loads(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
            ).read_bytes()
        )
        _validate_byte_level_spec(spec)
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        ]
        return cls(
            spec["model"]["vocab"],
            merges,
            {added["content"]: added["id"] for added in spec["added_tokens"]},
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pre_tokens = self.pre_tokenizer.split(texts)
        tokens = self.encode_pieces(pre_tokens.pieces)
        return lists(tokens.values, tokens.offsets.to_numpy()[pre_tokens.text_offsets])

    def encode_long(self, data: np.ndarray) -> pa.ListArray:
        ids = pa.concat_arrays(
            [self.encode(chunk).flatten() for chunk in self.pre_tokenizer.parts(data)]
        )
        return lists(ids, [0, len(ids)])

    def encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each pre-token, running the merges only once per distinct pre-token."""
        words = pieces.dictionary_encode()
        data, offsets = to_flat_bytes(words.dictionary)
        merged = self._merge(self._byte_ids[data], offsets)
        special_indices = (
            pc.index_in(words.dictionary, self._special_tokens).fill_null(-1).to_numpy()
        )
        lookup_indices = np.where(
            special_indices < 0, np.arange(len(merged)), len(merged) + special_indices
        )
        return pa.concat_arrays([merged, self._special_ids]).take(
            lookup_indices[words.indices.to_numpy()]
        )

    def decode(self, tokens: pa.ListArray) -> pa.Array:
        ids = tokens.flatten()
        id_offsets = sizes_to_offsets(_list_lengths(tokens))
        unknown_id = len(self._spellings) - 1
        buffer = bytearray()
        offsets = np.zeros_like(id_offsets)
        for start in range(0, len(ids), _IDS_AT_ONCE):
            chunk = ids[start : start + _IDS_AT_ONCE].fill_null(-1).to_numpy()
            data, byte_offsets = to_flat_bytes(
                self._spellings.take(
                    np.where((chunk < 0) | (chunk > unknown_id), unknown_id, chunk)
                )
            )
            buffer += data.data
            offsets += byte_offsets[(id_offsets - start).clip(0, len(chunk))]
        texts = from_flat_bytes(np.frombuffer(buffer, np.uint8), offsets)
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )

    def _merge(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Apply BPE merges to a batch of words stored in one flat symbol array.

        Each pass merges all occurrences of each word's lowest-ranked pair and removes finished words from the array.
        ``ranks[i]`` is the rank of the pair (i, i + 1), and ``positions[i]`` is the byte offset of symbol i.
        """
        result = np.full(len(symbols), -1, np.int32)
        positions = np.arange(len(symbols), dtype=np.int32)
        is_last = np.zeros(len(symbols), bool)
        is_last[offsets[1:] - 1] = True
        ranks = np.full(len(symbols), _NO_MERGE, np.int32)
        is_stale = ~is_last
        while len(symbols):
            stale = np.flatnonzero(is_stale & ~is_last)
            ranks[stale] = self._rank(symbols[stale], symbols[stale + 1])
            ends = np.flatnonzero(is_last) + 1
            sizes = np.diff(ends, prepend=0)
            min_ranks = np.repeat(np.minimum.reduceat(ranks, ends - sizes), sizes)
            is_active = min_ranks != _NO_MERGE
            result[positions[~is_active]] = symbols[~is_active]

            if sizes.max() > self._longest_token:
                min_ranks = _min_rank_in_window(ranks, is_last, self._longest_token)
            left = _drop_overlapping_merges(
                np.flatnonzero((ranks == min_ranks) & (ranks != _NO_MERGE)), ranks
            )
            symbols[left] = self._merged_ids[ranks[left]]
            ranks[left], is_last[left], is_active[left + 1] = (
                _NO_MERGE,
                is_last[left + 1],
                False,
            )
            is_stale = np.zeros(len(symbols), bool)
            is_stale[left] = is_stale[left - 1] = True
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            ranks = ranks[active]
            positions = positions[active]
            is_last = is_last[active]
            is_stale = is_stale[active]
        starts = np.flatnonzero(result >= 0)
        return lists(result[starts], np.searchsorted(starts, offsets))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pair_keys, keys)
        return np.where(
            self._pair_keys[indices] == keys, self._pair_ranks[indices], _NO_MERGE
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row's full text independently into ``token_ids``. Null or empty text yields no tokens.

    No special tokens are added, but any that appear literally in the text are encoded as their ids.
    """
    encode_udf = make_text_udf(vocabulary.encode, vocabulary.encode_long, "array<int>")
    return with_column_evaluated_once(
        docs.drop("token_ids"), "token_ids", encode_udf("text")
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids``, including special tokens, into a ``decoded`` text column.

    Null lists, null ids and unknown ids decode to the empty string. Invalid UTF-8 is replaced with U+FFFD.
    """

    @arrow_udf("string")
    def decode_tokens(tokens: pa.Array) -> pa.Array:
        slices = slice_by_size(_list_lengths(tokens), _IDS_AT_ONCE)
        return pa.concat_arrays(
            [vocabulary.decode(tokens[row_slice]) for row_slice in slices]
        )

    return encoded.withColumn("decoded", decode_tokens("token_ids"))


def packed(token_ids: Column | str) -> Column:
    """Serialize token ids as little-endian uint32, the format that training jobs memory-map."""

    @arrow_udf("binary")
    def pack(tokens: pa.Array) -> pa.Array:
        data = tokens.flatten().to_numpy().astype("<u4").view(np.uint8)
        return from_flat_bytes(data, 4 * sizes_to_offsets(_list_lengths(tokens))).cast(
            pa.binary()
        )

    return pack(token_ids)


def _list_lengths(tokens: pa.ListArray) -> np.ndarray:
    return tokens.value_lengths().fill_null(0).to_numpy()


def _min_rank_in_window(
    ranks: np.ndarray, is_last: np.ndarray, radius: int
) -> np.ndarray:
    """Return each pair's minimum rank over a window of at least ``radius`` symbols on either side, within its word.

    A merge further away than the longest token cannot consume a pair's symbols first, so distant parts of a very long
    word can be merged in the same pass.
    """
    is_word_start = np.roll(is_last, 1)
    is_chunk_start = is_word_start.copy()
    is_chunk_start[::radius] = True
    starts = np.flatnonzero(is_chunk_start)
    chunk_min = np.minimum.reduceat(ranks, starts)
    window_min = chunk_min.copy()
    mid_word = np.flatnonzero(~is_word_start[starts])
    window_min[mid_word] = np.minimum(chunk_min[mid_word], chunk_min[mid_word - 1])
    window_min[mid_word - 1] = np.minimum(window_min[mid_word - 1], chunk_min[mid_word])
    return np.repeat(window_min, np.diff(starts, append=len(ranks)))


def _drop_overlapping_merges(positions: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Keep the first, third, etc. pair in each run of equal pairs, skipping runs whose start is not in ``positions``."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[
        ((positions - run_starts) & 1 == 0)
        & (ranks[run_starts - 1] != ranks[positions])
    ]


def _validate_byte_level_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model.get("type") != "BPE"
        or any(map(model.get, unsupported_options))
        or spec.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError(
            "only byte-level BPE without a normaliser or a prefix space is supported"
        )
    for added in spec["added_tokens"]:
        if any(map(added.get, ("single_word", "lstrip", "rstrip"))) or any(
            map(str.isspace, added["content"])
        ):
            raise ValueError(
                f"the added token {added['content']!r} involves its surroundings or white space"
            )
