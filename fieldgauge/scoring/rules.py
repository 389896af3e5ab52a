"""Completeness rules: the paths to check, their mapping to fields, and the field weights."""

from __future__ import annotations

import json
import logging
from collections import Counter, defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

logger = logging.getLogger(__name__)

TD_STATUS_0 = "TDCompleteness_0"
TD_STATUS_1 = "TDCompleteness_1"
PROTOCOL = "ProtocolCompleteness"
TRIAL = "TrialCompleteness"

# Keys do not encode a region, so a document uses this region's weights unless another is specified for it.
DEFAULT_REGION = "TBD"

# Rules are compiled into expressions and broadcast tables, so larger configurations are rejected.
MAX_CONFIG_ROWS = 200_000


class RuleError(ValueError):
    """Raised when the rule configuration is invalid."""


class FieldWeight(NamedTuple):
    """The weight of a field in one profile. ``exception`` is an optional waiver code."""

    field: str
    weight: int
    section: str = "general"
    exception: str | None = None
    profile: tuple[str, ...] = ()


@dataclass(frozen=True, eq=False)
class Rule:
    """A named, versioned completeness check for the documents of one root.

    Paths are dot-separated and exclude the root and array indexes. In a map or in free-form JSON,
    ``*`` matches every key.
    """

    name: str
    version: str
    root: str
    selection: tuple[str, ...]
    mapping: Mapping[str, str]
    weights: tuple[FieldWeight, ...] = ()
    status: int = 0
    doc_type: str | None = None
    key_length: int | None = None

    def __post_init__(self) -> None:
        weight_counts = Counter(
            (weight.field, weight.profile) for weight in self.weights
        )
        duplicate_fields = sorted(
            {field for (field, _), count in weight_counts.items() if count > 1}
        )
        if duplicate_fields:
            raise RuleError(
                f"{self.name}: fields weighted twice in one profile: {duplicate_fields}"
            )

    @classmethod
    def from_path_weights(
        cls, name: str, version: str, root: str, weights: Mapping[str, int]
    ) -> Rule:
        """Create a rule with no profiles or waivers that maps each path to its own field."""
        field_weights = tuple(
            FieldWeight(path, weight) for path, weight in weights.items()
        )
        return cls(
            name,
            version,
            root,
            tuple(weights),
            {path: path for path in weights},
            field_weights,
        )

    @cached_property
    def mapped_leaves(self) -> list[str]:
        """The paths that are both selected and mapped."""
        return [path for path in self.selection if path in self.mapping]

    @cached_property
    def containers(self) -> set[str]:
        """The paths of the arrays and structs that are ancestors of a selected path."""
        split_paths = [path.split(".") for path in self.selection]
        return {
            ".".join(segments[:depth])
            for segments in split_paths
            for depth in range(1, len(segments))
        }

    @cached_property
    def mapped_containers(self) -> list[str]:
        return [path for path in self.mapping if path in self.containers]

    @cached_property
    def leaves_by_field(self) -> dict[str, list[str]]:
        leaves = defaultdict(list)
        for path in self.mapped_leaves:
            leaves[self.mapping[path]].append(path)
        return dict(leaves)

    @cached_property
    def weights_by_profile(self) -> dict[tuple[str, ...], list[FieldWeight]]:
        """The scorable fields of each profile: those with a positive weight and a selected path mapped to them."""
        profile_weights = defaultdict(list)
        for weight in sorted(self.weights, key=lambda weight: weight.field):
            if weight.weight > 0 and weight.field in self.leaves_by_field:
                profile_weights[weight.profile].append(weight)
        return dict(profile_weights)

    @cached_property
    def field_variants(self) -> list[tuple[str, str | None]]:
        """The distinct (field, exception code) pairs across all profiles."""
        profile_weights = self.weights_by_profile.values()
        pairs = {
            (weight.field, weight.exception)
            for weights in profile_weights
            for weight in weights
        }
        return sorted(pairs, key=repr)

    def without_exceptions(self) -> Rule:
        return replace(
            self,
            weights=tuple(weight._replace(exception=None) for weight in self.weights),
        )


def parse_mapping(rule_name: str, text: str) -> dict[str, str]:
    """Parse a mapping file's contents, which must be a single JSON object mapping unique paths to labels."""
    try:
        pairs = json.loads(text, object_pairs_hook=tuple)
    except (TypeError, ValueError) as error:
        raise RuleError(f"{rule_name}: the mapping is not JSON: {error}") from error
    if not isinstance(pairs, tuple) or not all(
        isinstance(label, str) for _, label in pairs
    ):
        raise RuleError(f"{rule_name}: the mapping is not one JSON object of texts")
    mapping = dict(pairs)
    if len(mapping) < len(pairs):
        raise RuleError(f"{rule_name}: the mapping names a path twice")
    return mapping


def load_rules(
    registry_df: DataFrame, rule_names: Collection[str] | None = None
) -> list[Rule]:
    """Load and validate rules from the registry, optionally filtered by name. Weights are not loaded."""
    rows = sorted(
        _collect_config_rows(registry_df, "rule registry"),
        key=lambda row: row.rule_name,
    )
    known_names = {row.rule_name for row in rows}
    if len(known_names) < len(rows):
        raise RuleError("the registry names a rule twice")
    unknown_names = sorted(set(rule_names or ()) - known_names)
    if unknown_names:
        raise RuleError(f"rules not in the registry: {unknown_names}")
    return [
        _parse_rule(row)
        for row in rows
        if rule_names is None or row.rule_name in rule_names
    ]


def with_weights(
    rules: Sequence[Rule],
    weights: DataFrame,
    version: str | None = None,
    region: str = DEFAULT_REGION,
    all_regions: bool = False,
) -> list[Rule]:
    """Attach to each rule the weights for its status and version. ``version`` overrides the rule's own version.

    Profiles for ``region`` are (indication, trial type) pairs. With ``all_regions``, profiles for the other regions
    are also included, with the region as a third element.
    """
    versions = sorted({version or rule.version for rule in rules})
    filtered_df = weights.filter(
        col("version").isin(versions) & ((col("region") == region) | all_regions)
    ).select(
        "version",
        "status",
        "indication",
        "trial",
        "region",
        "field",
        "weight",
        "section",
        "exception",
    )
    weights_by_version_status = defaultdict(list)
    for (
        row_version,
        status,
        indication,
        trial,
        row_region,
        *values,
    ) in _collect_config_rows(filtered_df, "weights table"):
        weight = FieldWeight(
            *values,
            profile=(indication, trial, row_region)[: 2 if row_region == region else 3],
        )
        if weight.field is None or weight.weight is None:
            raise RuleError(
                f"weights version {row_version} has a row without field or weight"
            )
        weights_by_version_status[row_version, status].append(weight)
    versioned_rules = [replace(rule, version=version or rule.version) for rule in rules]
    for rule in versioned_rules:
        if not weights_by_version_status[rule.version, rule.status]:
            logger.warning(
                "%s will score nothing: %s has no weights for it",
                rule.name,
                rule.version,
            )
    return [
        replace(
            rule, weights=tuple(weights_by_version_status[rule.version, rule.status])
        )
        for rule in versioned_rules
    ]


def _parse_rule(row: Row) -> Rule:
    prefix = f"{row.root}."
    invalid_paths = [
        path for path in row.selection if not path or not path.startswith(prefix)
    ]
    if invalid_paths:
        raise RuleError(
            f"{row.rule_name}: selected paths outside the root {row.root}: {invalid_paths}"
        )
    mapping = parse_mapping(row.rule_name, row.attribute_mapping)
    return Rule(
        name=row.rule_name,
        version=row.version,
        root=row.root,
        selection=tuple(path.removeprefix(prefix) for path in row.selection),
        mapping={
            path.removeprefix(prefix): mapping[path]
            for path in mapping
            if path.startswith(prefix)
        },
        status=row.status,
        doc_type=row.doc_type,
        key_length=row.key_length,
    )


def _collect_config_rows(df: DataFrame, description: str) -> list[Row]:
    rows = df.take(MAX_CONFIG_ROWS + 1)
    if len(rows) > MAX_CONFIG_ROWS:
        raise RuleError(f"the {description} has more than {MAX_CONFIG_ROWS} rows")
    return rows
