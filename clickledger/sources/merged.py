"""Merge-on-read tables with one row per key, whose write cost scales with the size of the changes.

A merge only appends. Rows that share a key are combined at read time, and the result is
persisted when their day partition is compacted.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from clickledger.sources.versioned import (
    VERSION,
    Day,
    Progress,
    VersionedTable,
    rebalance_by_day,
)

# Sign column for tables that use `retraction_rule`: 1 for an insert, -1 for a retraction.
SIGN = "sign"

_MERGE_RULE_KEY = "merge_rule"


@dataclass(frozen=True)
class MergeRule:
    """A rule for merging rows by key, written as SQL so the table can persist it for readers.

    `aggregate` applies to every non-key column not overridden in `exceptions`; `{}` is a
    placeholder for the column name. A key is visible only while its merged row satisfies the
    `keep` predicate, and `hidden` columns are excluded from reads.
    """

    keys: Sequence[str]
    aggregate: str
    exceptions: Mapping[str, str] = field(default_factory=dict)
    keep: str = "true"
    hidden: Sequence[str] = ()

    def combine(self, df: DataFrame) -> DataFrame:
        """Aggregate `df` to one row per key."""
        columns = df.drop(VERSION).columns
        agg_exprs = [
            expr(self.exceptions.get(name, self.aggregate).format(name)).alias(name)
            for name in columns
            if name not in self.keys
        ]
        return df.groupBy(*self.keys).agg(*agg_exprs).select(columns)


def additive_rule(
    keys: Sequence[str], keep: str = "true", **overrides: str
) -> MergeRule:
    """Build a rule that sums the changes for each key."""
    return MergeRule(keys, "sum({})", overrides, keep)


def upsert_rule(keys: Sequence[str]) -> MergeRule:
    """Build a rule that keeps the latest version of each key."""
    return MergeRule(keys, f"max_by({{}}, {VERSION})")


def retraction_rule(columns: Sequence[str]) -> MergeRule:
    """Build a rule that applies whole-row inserts and retractions, as produced by `difference`."""
    return MergeRule(columns, "sum({})", keep=f"{SIGN} > 0", hidden=[SIGN])


def difference(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    """Return the inserts and retractions that turn `old_df` into `new_df`."""
    one = lit(1).cast("long")
    signed_df = new_df.withColumn(SIGN, one).unionByName(old_df.withColumn(SIGN, -one))
    return retraction_rule(new_df.columns).combine(signed_df).filter(col(SIGN) != 0)


class MergedTable(VersionedTable):
    """A merge-on-read table partitioned by day. All rows for a key must be in one partition.

    Readers can omit `rule`. A table with no stored rule reads as a plain `VersionedTable`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rule: MergeRule | None = None,
        day: Column | str = "dates",
        order: str | None = None,
    ):
        super().__init__(spark, path, day, order=order)
        stored_rule = self.progress.get(_MERGE_RULE_KEY)
        self.rule = rule or stored_rule and MergeRule(**stored_rule)

    def merge(self, changes_df: DataFrame, progress: Progress | None = None) -> int:
        """Write `changes_df`, which must have at most one row per key, and return its row count."""
        rule_metadata = {_MERGE_RULE_KEY: asdict(self.rule)}
        row_count = self.append(
            rebalance_by_day(changes_df, self.day),
            {**rule_metadata, **(progress or {})},
        )
        self.fold()
        return row_count

    def read(
        self,
        days: Iterable[Day] | None = None,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the current rows, optionally limited to `days`.

        Only partitions with uncompacted changes are shuffled. `key_filter` can select a subset
        of keys before their rows are merged.
        """
        if not self.rule:
            return key_filter(super().read(days))
        groups = self._by_day(self._folders if days is None else self._folders_of(days))
        df = key_filter(self._scan([group[0] for group in groups if len(group) == 1]))
        if uncompacted := [
            folder for group in groups if len(group) > 1 for folder in group
        ]:
            changes_df = key_filter(self._scan(uncompacted, with_version=True))
            df = df.unionByName(self.rule.combine(changes_df))
        visible_columns = [
            name for name in self.schema.names if name not in self.rule.hidden
        ]
        return df.filter(self.rule.keep).select(visible_columns)

    def _folded(self, folders: list[str]) -> DataFrame:
        # Retractions must be retained until their entire day partition is compacted.
        day_groups = self._by_day(self._folders)
        full_day_folders = [
            folder
            for group in self._by_day(folders)
            if group in day_groups
            for folder in group
        ]
        full_df, partial_df = (
            self.rule.combine(self._scan(subset, with_version=True))
            for subset in (
                full_day_folders,
                [folder for folder in folders if folder not in full_day_folders],
            )
        )
        return full_df.filter(self.rule.keep).unionByName(partial_df)
