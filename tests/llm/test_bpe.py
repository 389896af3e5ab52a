"""Tests that BPE encoding and decoding match the tokenizers library."""

import string
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldgauge.llm import bpe, pre_tokens
from tests.builders import frame
from tests.comparing import collect_dicts, collect_tuples
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    random_prose,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *" \n\t\xa0　\x1c'stmdrvelS1½!é日𝔸́",
    "  ",
    "'ll",
    "aaa",
    "<|endoftext|>",
    "<|end",
    "oftext|>",
]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
).map("".join)


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(TEXTS, max_size=6))
def test_encode_matches_library_for_arbitrary_batches(vocabulary, library, texts):
    encoded = vocabulary.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert vocabulary.decode(encoded).to_pylist() == texts


def test_encode_matches_library_for_edge_case_fragments(vocabulary, library):
    rng = Random(7)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 12)))
        for _ in range(20_000)
    ]
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == expected


def test_splitting_at_safe_boundaries_preserves_encoding(
    vocabulary, library, monkeypatch
):
    monkeypatch.setattr(pre_tokens, "SLICE_BYTES", 1)
    monkeypatch.setattr(pre_tokens, "_PROBE_BYTES", 16)
    text = "".join(Random(3).choices(TEXT_FRAGMENTS, k=20_000))
    chunks = [
        chunk[0].as_py()
        for chunk in vocabulary.pre_tokenizer.parts(
            np.frombuffer(text.encode(), np.uint8)
        )
    ]
    assert len(chunks) > 5000
    assert [
        token for chunk in chunks for token in library.encode(chunk).ids
    ] == library.encode(text).ids


def test_chunked_decode_does_not_split_multibyte_characters(vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "_IDS_AT_ONCE", 3)
    texts = ["".join(Random(n).choices(TEXT_FRAGMENTS, k=n % 9)) for n in range(200)]
    assert vocabulary.decode(vocabulary.encode(pa.array(texts))).to_pylist() == texts


def test_encode_matches_library_for_very_long_words(vocabulary, library):
    rng = Random(17)
    alphabets = [
        string.ascii_lowercase,
        "ACGT",
        "-=*",
        "01",
        "ÃÂ日",
        ["-" * 90, "=" * 37, "." * 200, "_", "-"],
    ]
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(100, 2000)))
        for alphabet in alphabets
        for _ in range(20)
    ]
    texts.append("".join(rng.choices(string.ascii_letters, k=300_000)))
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == expected


@settings(max_examples=200, deadline=None)
@given(ids=st.lists(st.integers(0, 300) | st.integers(0, 50_300), max_size=12))
def test_decode_matches_library_for_arbitrary_ids(vocabulary, library, ids):
    decoded = vocabulary.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_dataframe_encode_decode_round_trip(spark, vocabulary, library):
    rows = [
        *make_edge_case_rows(),
        (1, random_prose(Random(8), 450_000)),
        (2, "ab" * 20_000),
        (3, " " * 5000),
    ]
    encoded_df = bpe.encode(
        with_conflicting_columns(documents(spark, rows, 1)), vocabulary
    )
    result = collect_dicts(
        bpe.decode(encoded_df, vocabulary).withColumn("packed", bpe.packed("token_ids"))
    )
    assert len(result) == len(rows)
    for row in result:
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert (row["token_ids"], row["decoded"]) == (ids, row["text"] or "")
        assert row["packed"] == b"".join(
            token_id.to_bytes(4, "little") for token_id in ids
        )


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    encoded_df = frame(
        spark, "token_ids array<int>", [(None,), ([None, 64, -5, 10**6],)]
    )
    assert collect_tuples(bpe.decode(encoded_df, vocabulary), "decoded") == [
        ("",),
        ("a",),
    ]


def test_empty_dataframe_returns_no_rows(spark, vocabulary):
    assert (
        collect_tuples(
            bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary)
        )
        == []
    )


def test_rejects_non_byte_level_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.from_file(tokenizer_dir / "word_bpe_49k.json")
