"""Compare each row with its most specific peer group that meets a minimum sample size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnull,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from skyledger.operators.joins import lookup_join, materialize_with_size

PEER_GROUP = ["peer_level", "peer_group"]


@dataclass(frozen=True)
class PeerGroups:
    """A hierarchy of grouping levels, from most to least specific. Null is treated as a regular grouping value.

    Group the output of :meth:`memberships` by ``PEER_GROUP``, compute ``size`` and any other statistics, then pass
    the result to :meth:`attach`.
    """

    levels: Sequence[Sequence[str]]
    minimum_size: int

    def memberships(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per level, with its peer group at that level."""
        group_keys = array(*[self._group(level) for level in range(len(self.levels))])
        return df.select("*", posexplode(group_keys).alias(*PEER_GROUP))

    def attach(self, df: DataFrame, group_stats: DataFrame) -> DataFrame:
        """Add ``peer_level`` and the statistics of each row's first group that meets ``minimum_size``, or nulls if none does."""
        eligible_groups = materialize_with_size(
            group_stats.filter(col("size") >= self.minimum_size)
        )
        stat_cols = [name for name in eligible_groups.columns if name != "peer_group"]
        enriched = df
        for level in range(len(self.levels)):
            joined = lookup_join(
                enriched.withColumn("peer_group", self._group(level)),
                eligible_groups,
                ["peer_group"],
                "left",
            )
            level_stats = when(col("size").isNotNull(), struct(*stat_cols))
            enriched = joined.select(
                *enriched.columns, level_stats.alias(f"_level_{level}")
            )
        first_match = coalesce(
            *[f"_level_{level}" for level in range(len(self.levels))]
        )
        return enriched.select(
            *df.columns, *[first_match[name].alias(name) for name in stat_cols]
        )

    def _group(self, level: int) -> Column:
        key_parts = [
            part for name in self.levels[level] for part in (isnull(name), col(name))
        ]
        return xxhash64(lit(level), *key_parts)
