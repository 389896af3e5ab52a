"""Test the secret scanner against a Python regex reference. All credentials are synthetic."""

import re
import string
from random import Random

import pytest
from pyspark.sql.functions import lit

from fieldgauge.llm.secret_scan import (
    RandomnessModel,
    build_training_samples,
    find_secrets,
)
from tests.builders import frame
from tests.comparing import collect_dicts, collect_tuples
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    random_prose,
    with_conflicting_columns,
)

SAMPLE_SCHEMA = "sample string, is_random boolean"
REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def reference_spans(text: str | None) -> list[dict]:
    spans = [
        {"start": match.start(), "end": match.end(), "kind": kind}
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span["start"])


@pytest.fixture(scope="module")
def model(spark) -> RandomnessModel:
    random = Random(11)
    rows = [
        *((doc_id, random_prose(random, 300)) for doc_id in range(300)),
        *make_edge_case_rows(),
    ]
    return RandomnessModel.fit(build_training_samples(documents(spark, rows)))


def test_pattern_spans_match_reference_with_and_without_model(spark, model):
    random = Random(12)
    fragments = [
        "token",
        "PassWD",
        "api_key",
        "apiKey",
        "ſecret",
        "toKen",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "\n",
        "𝔸é",
    ]
    fragments += [
        "token=",
        "AKIA",
        "AKIA1234567",
        "ABCDEFG",
        "0123abcd",
        "deadbee",
        "f",
        "a.b/c+d",
    ]
    texts = [
        "".join(random.choices(fragments, k=random.randint(1, 40))) for _ in range(1500)
    ]
    rows = [
        *enumerate(texts),
        (-1, "é 0123456789abcdef" * 20_000),
        (-2, "Qz" * 100_000),
        *make_edge_case_rows(),
    ]
    assert {span["kind"] for text in texts for span in reference_spans(text)} == set(
        REFERENCE_PATTERNS
    )
    for scan_model in (None, model):
        actual = collect_dicts(
            find_secrets(with_conflicting_columns(documents(spark, rows)), scan_model)
        )
        assert len(actual) == len(rows)
        for row in actual:
            assert [
                span for span in row["secrets"] if span["kind"] != "random"
            ] == reference_spans(row["text"])


def test_model_detects_unlabelled_keys_and_ignores_identifiers(spark, model):
    random = Random(13)
    alphabets = [
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + string.digits,
    ]
    keys = [
        "".join(random.choices(random.choice(alphabets), k=random.randint(20, 44)))
        for _ in range(300)
    ]
    non_secrets = [
        "getUserAccountName",
        "MAX_CONNECTION_COUNT",
        "internationalisation",
        "read_the_other_table_2024",
    ]
    non_secrets += [
        "src/main/resources/templates",
        "AbstractSingletonFactory",
        *(random_prose(random, 400) for _ in range(50)),
    ]
    rows = [(doc_id, f"é {text}.") for doc_id, text in enumerate(keys + non_secrets)]
    spans_by_doc = {
        row["doc_id"]: row["secrets"]
        for row in collect_dicts(find_secrets(documents(spark, rows), model))
    }
    detected = [
        {"start": 2, "end": 2 + len(key), "kind": "random"} in spans_by_doc[doc_id]
        for doc_id, key in enumerate(keys)
    ]
    assert sum(detected) >= 0.95 * len(keys)
    assert [
        text
        for doc_id, text in enumerate(non_secrets, len(keys))
        if spans_by_doc[doc_id]
    ] == []


def test_score_is_mean_log_ratio_of_character_bigrams(spark):
    samples = [("ab1", True), ("abab", False), (None, True), ("zz", None), ("é", False)]
    model = RandomnessModel.fit(frame(spark, SAMPLE_SCHEMA, samples))
    ratios = model.log_ratios
    assert ratios["b1"] > 0 > ratios["ba"]
    [(score,)] = collect_tuples(spark.range(1).select(model.score(lit("ab1"))))
    assert score == pytest.approx((ratios[" a"] + ratios["ab"] + ratios["b1"]) / 3)


def test_model_without_training_samples_detects_nothing(spark):
    empty_docs = documents(spark, [])
    model = RandomnessModel.fit(build_training_samples(empty_docs))
    assert collect_tuples(find_secrets(empty_docs, model)) == []
    assert collect_tuples(
        find_secrets(documents(spark, [(1, "x7Qp2ZkL9vB4nM8sT1wY")]), model), "secrets"
    ) == [([],)]
