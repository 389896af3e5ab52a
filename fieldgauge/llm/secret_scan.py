"""Secret detection using regexes and character-level Markov models that distinguish random strings from identifiers."""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    base64,
    concat,
    concat_ws,
    elt,
    exists,
    explode,
    initcap,
    inline,
    isnotnull,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    replace,
    reverse,
    sha1,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from fieldgauge.frames import with_column_evaluated_once
from fieldgauge.llm.expressions import (
    bind_once,
    literal_array,
    prefix_sums,
    text_or_empty,
)

# Patterns for a value assigned to a credential keyword, a cloud access key, and a long hexadecimal string.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{14,}"
HEX_PATTERN = r"[0-9a-f]{16,}"
MIN_ASSIGNED_CHARS = 12

PATTERN_KINDS = ("assign", "access", "hex")
MODEL_KIND = "random"

# Candidate strings for the models to score, and their character classes. A space is the start-of-string symbol.
CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{16,}"
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
    " ",
)

_CHAR_TO_CLASS = {
    char: char_class for char_class in CHARACTER_CLASSES for char in char_class
}


@dataclass(frozen=True)
class RandomnessModel:
    """The log-likelihood ratio of each character transition in random versus non-random strings."""

    log_ratios: Mapping[str, float]

    @classmethod
    def fit(cls, samples: DataFrame) -> RandomnessModel:
        """Train both first-order models on all rows of (sample, is_random). Rows with a null are ignored.

        Transitions are counted in Spark. Only the counts, at most two per bigram, are collected to the driver.
        """
        bigrams = regexp_extract_all(
            concat(lit(" "), "sample"), lit(r"(?=([ \w+/-][\w+/-]))"), 1
        )
        transitions = samples.filter("is_random IS NOT NULL").select(
            "is_random", explode(bigrams).alias("pair")
        )
        counts = {True: Counter(), False: Counter()}
        for is_random, bigram, count in (
            transitions.groupBy("is_random", "pair").count().collect()
        ):
            counts[bool(is_random)][bigram] = count
        if not (counts[True] and counts[False]):
            return cls({})
        random_probs = _estimate_transition_probs(counts[True])
        non_random_probs = _estimate_transition_probs(counts[False])
        return cls(
            {
                bigram: round(
                    math.log(random_probs[bigram] / non_random_probs[bigram]), 3
                )
                for bigram in random_probs
            }
        )

    def score(self, candidate: Column) -> Column:
        """Return the per-character log-likelihood ratio of a non-empty ASCII string; 0 if a model had no samples."""
        ratios = (
            self.log_ratios.get(chr(index >> 7) + chr(index & 127), 0)
            for index in range(128 * 128)
        )
        lookup_table = literal_array(ratios, "double")

        def make_state(prev_code: Column, total: Column) -> Column:
            return struct(prev_code.alias("last"), total.alias("total"))

        def add_transition(acc: Column, char: Column) -> Column:
            return make_state(
                F.ascii(char),
                acc["total"] + lookup_table[acc["last"] * 128 + F.ascii(char)],
            )

        final_state = aggregate(
            split(candidate, ""), make_state(lit(ord(" ")), lit(0.0)), add_transition
        )
        return final_state["total"] / length(candidate)


def build_training_samples(docs: DataFrame) -> DataFrame:
    """Derive labelled samples (sample, is_random) from a whole corpus, for users without their own training data.

    Positive samples are the values assigned to credential keywords, and each text's digest in common key encodings.
    Negative samples are the first three words of a line, joined using common identifier naming styles.
    """
    text = text_or_empty()
    assigned_values = F.filter(
        regexp_extract_all(text, lit(ASSIGNMENT_PATTERN), 2),
        lambda value: length(value) >= MIN_ASSIGNED_CHARS,
    )

    def make_synthetic_keys(digest: Column) -> Column:
        encoded = base64(unhex(digest))
        return array(
            left(digest, lit(20)),
            encoded,
            translate(reverse(encoded), "+/", "-_"),
            upper(encoded),
        )

    def add_label(samples: Column, is_random: bool) -> Column:
        return transform(
            samples,
            lambda sample: struct(
                sample.alias("sample"), lit(is_random).alias("is_random")
            ),
        )

    phrases = regexp_extract_all(
        text, lit(r"(?md)^[A-Za-z]++ [A-Za-z]++ [A-Za-z]++"), 0
    )
    positives = add_label(
        concat(assigned_values, bind_once(sha1(text), make_synthetic_keys)), True
    )
    return docs.select(
        inline(concat(positives, add_label(transform(phrases, _to_identifier), False)))
    )


def find_secrets(
    docs: DataFrame, model: RandomnessModel | None = None, min_score: float = 0.5
) -> DataFrame:
    """Add ``secrets``: structs of (start, end, kind) in code points, end exclusive, ordered by start and then kind.

    Each of ``PATTERN_KINDS`` reports its leftmost non-overlapping matches. An assignment is reported in full if its
    value has at least 12 characters. A ``model`` adds the kind ``random``: every run of 16 or more key characters whose
    score is at least ``min_score``. Spans of different kinds may overlap. A null or empty text has no spans, and rows
    are processed independently.
    """

    def has_long_value(match: Column) -> Column:
        return (
            length(regexp_extract(match, ASSIGNMENT_PATTERN, 2)) >= MIN_ASSIGNED_CHARS
        )

    detectors = [
        (ASSIGNMENT_PATTERN, has_long_value),
        (ACCESS_KEY_PATTERN, isnotnull),
        (HEX_PATTERN, isnotnull),
    ]
    if model:
        detectors.append(
            (CANDIDATE_PATTERN, lambda match: model.score(match) >= min_score)
        )
    spans = sort_array(
        concat(
            *(
                _find_match_spans(kind_index, *detector)
                for kind_index, detector in enumerate(detectors)
            )
        )
    )

    def resolve_kind_name(span: Column) -> Column:
        kind = lit([*PATTERN_KINDS, MODEL_KIND])[span["kind"]]
        return struct(
            span["start"].alias("start"), span["end"].alias("end"), kind.alias("kind")
        )

    return with_column_evaluated_once(
        docs.drop("secrets"), "secrets", transform(spans, resolve_kind_name)
    )


def _find_match_spans(
    kind_index: int, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return (start, kind, end) of the matches that pass ``predicate``. Offsets come from match and gap lengths."""
    text = text_or_empty()

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_sums(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        spans = F.filter(
            zip_with(matches, ends, make_span), lambda span: span.isNotNull()
        )
        return when(exists(matches, lambda match: predicate(match)), spans).otherwise(
            array()
        )

    def make_span(match: Column, end: Column) -> Column:
        start = (end - length(match)).alias("start")
        return when(
            predicate(match),
            struct(start, lit(kind_index).alias("kind"), end.alias("end")),
        )

    return bind_once(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _to_identifier(phrase: Column) -> Column:
    def join_words(words: Column, separator: str) -> Column:
        return replace(words, lit(" "), lit(separator))

    lower = F.lower(phrase)
    numeric_suffix = pmod(xxhash64(phrase), lit(3000)).cast("string")
    styles = [
        join_words(phrase, ""),
        join_words(initcap(phrase), ""),
        join_words(upper(phrase), "_"),
        *(join_words(lower, separator) for separator in "_-/"),
        *(
            join_words(
                concat_ws(" ", lower, numeric_suffix, length(phrase).cast("string")),
                separator,
            )
            for separator in "_-"
        ),
    ]
    return elt(pmod(F.hash(phrase), lit(len(styles))) + 1, *styles)


def _estimate_transition_probs(counts: Counter) -> dict[str, float]:
    """Estimate each transition probability as the mean of its character-level and class-level estimates.

    The class-level estimate provides smoothing, so transitions missing from the samples do not get zero probability.
    """
    char_totals = Counter()
    class_totals = Counter()
    class_pair_counts = Counter()
    for (first, second), count in counts.items():
        char_totals[first] += count
        class_totals[_CHAR_TO_CLASS[first]] += count
        class_pair_counts[_CHAR_TO_CLASS[first], _CHAR_TO_CLASS[second]] += count
    probs = {}
    for first, from_class in _CHAR_TO_CLASS.items():
        for second, to_class in _CHAR_TO_CLASS.items():
            backoff_prob = (
                (class_pair_counts[from_class, to_class] + 1)
                / (class_totals[from_class] + len(CHARACTER_CLASSES))
                / len(to_class)
            )
            probs[first + second] = (
                backoff_prob
                + (counts[first + second] + backoff_prob) / (char_totals[first] + 1)
            ) / 2
    return probs
