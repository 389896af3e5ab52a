"""Score documents from multiple regions together, looking up each key's weight profile in a table."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    get,
    lit,
    struct,
    when,
)

from fieldgauge.functions.keys import indication, trial_type
from fieldgauge.scoring.corpus import join_rule_data
from fieldgauge.scoring.rules import DEFAULT_REGION, Rule
from fieldgauge.scoring.slots import FIELD_TRIALS, Conventions

_AVAILABLE_PROFILES_SCHEMA = (
    "rule_name string, indication string, trial string, regions array<string>"
)


@dataclass(frozen=True, eq=False, kw_only=True)
class DeclaredProfiles(Conventions):
    """Field-trial conventions with a lookup table, ``stated``, that declares each key's region, trial and indication.

    A null or missing region falls back to the default region; a null or missing trial or indication is parsed from the
    key. Duplicate keys are resolved by keeping the maximum (region, trial, indication).

    A rule takes all its weights from one profile: that of the key's region if the rule has any weights for it,
    otherwise that of the default region, otherwise none. ``weights_region`` records the region used. ``rules`` must
    include the weights for all regions.
    """

    stated: DataFrame
    rules: Sequence[Rule]
    default_region: str

    profile_columns = ("region", "trial", "indication", "weights_region")

    @classmethod
    def of(
        cls,
        declared_df: DataFrame,
        rules: Sequence[Rule],
        default_region: str = DEFAULT_REGION,
    ) -> DeclaredProfiles:
        return cls(
            **vars(FIELD_TRIALS),
            stated=declared_df,
            rules=rules,
            default_region=default_region,
        )

    def with_profile(self, df: DataFrame) -> DataFrame:
        """Add the profile columns. The scorer calls this after aggregation, so the join shuffles no full documents."""
        if "weights_region" not in df.columns:
            candidates_df = join_rule_data(
                self._with_stated(df),
                self._regions_with_weights(),
                _AVAILABLE_PROFILES_SCHEMA,
                "left",
            )
            matching_regions = array_intersect(
                array("region", lit(self.default_region)), "regions"
            )
            df = candidates_df.withColumn(
                "weights_region", get(matching_regions, 0)
            ).drop("regions")
        profile = array("indication", "trial", "weights_region")
        is_default = col("weights_region") == self.default_region
        return df.withColumn(
            "profile", when(is_default, F.slice(profile, 1, 2)).otherwise(profile)
        )

    def _with_stated(self, df: DataFrame) -> DataFrame:
        key = self.key_column
        defaults = {
            "region": lit(self.default_region),
            "trial": trial_type(key),
            "indication": indication(key),
        }
        deduplicated_df = self.stated.groupBy(key).agg(
            F.max(struct(*defaults)).alias("stated")
        )
        resolved_cols = {
            name: coalesce(f"stated.{name}", default)
            for name, default in defaults.items()
        }
        return (
            df.join(deduplicated_df, key, "left")
            .withColumns(resolved_cols)
            .drop("stated")
        )

    def _regions_with_weights(self) -> list[dict]:
        regions = defaultdict(set)
        for rule in self.rules:
            for weight in rule.weights:
                regions[rule.name, *weight.profile[:2]].update(
                    weight.profile[2:] or [self.default_region]
                )
        return [
            dict(
                zip(("rule_name", "indication", "trial"), join_key),
                regions=sorted(regions[join_key]),
            )
            for join_key in regions
        ]
