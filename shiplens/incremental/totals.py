"""Materialized aggregates that are updated with deltas instead of being recomputed."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from shiplens.operators.ranking import latest_per_key
from shiplens.sources.scratch import spill
from shiplens.sources.tables import KeyedTable, Table


@dataclass(frozen=True)
class IncrementalAggregate:
    """A table of ``sums`` per group, stored with the columns ``derived`` from them.

    The first sum is the group's row count. A group is dropped when its count reaches 0.
    """

    table: Table
    by: Sequence[str]
    sums: Sequence[str]
    derived: Mapping[str, Column] = field(default_factory=dict)

    def add(self, deltas: DataFrame, **metadata: Any) -> None:
        """Apply ``deltas``, which hold a signed value for each sum column, to the stored totals."""
        rows = deltas.select(*self.by, *self.sums)
        if self.table.exists():
            rows = rows.unionByName(self.table.read().select(*rows.columns))
        totals = rows.groupBy(*self.by).agg(
            *[F.sum(name).alias(name) for name in self.sums]
        )
        non_empty_groups = totals.filter(col(self.sums[0]) != 0)
        self.table.replace(non_empty_groups.withColumns(dict(self.derived)), **metadata)


@dataclass(frozen=True)
class ContributionLedger:
    """Keeps ``totals`` consistent as the underlying records are updated and deleted.

    For each record, ``entries`` holds its ``version`` columns, its current contribution (``entry``)
    and its previous one (``replaced``). Changes are written there before being applied to the
    totals, so a failure between the two steps neither loses nor double-counts them.
    """

    entries: KeyedTable
    version: Sequence[str]
    totals: IncrementalAggregate

    def post(self, records: DataFrame, **metadata: Any) -> None:
        """Upsert the ``records`` that are newer than their stored version and update the totals.

        The ``entry`` column is a struct of the aggregate's grouping and sum columns, or null for a
        record that contributes nothing.
        """
        self.settle()
        key_columns = self.entries.key
        incoming = latest_per_key(
            records.select(*key_columns, *self.version, "entry"),
            key_columns,
            self.version,
        )
        if self.entries.table.exists():
            changes = self._supersede(incoming)
        else:
            changes = incoming.withColumn("replaced", when(lit(False), col("entry")))
        self.entries.upsert(changes, **metadata)
        self.settle()

    def settle(self) -> None:
        """Apply the latest ledger upsert to the totals, unless it has already been applied."""
        ledger_version = self.entries.table.version()
        if self.totals.table.facts().get("settled", 0) == ledger_version:
            return
        changes = self.entries.last_upsert()
        added = changes.filter(col("entry").isNotNull()).select("entry.*")
        retracted = changes.filter(col("replaced").isNotNull()).select("replaced.*")
        negated = retracted.withColumns({name: -col(name) for name in self.totals.sums})
        self.totals.add(added.unionByName(negated), settled=ledger_version)

    def _supersede(self, incoming: DataFrame) -> DataFrame:
        key_columns = self.entries.key
        version = struct(*self.version)
        incoming = spill(incoming)
        existing = self.entries.get(incoming).select(
            *key_columns,
            version.alias("stored_version"),
            col("entry").alias("replaced")
        )
        is_newer = col("stored_version").isNull() | (version > col("stored_version"))
        return (
            incoming.join(existing, key_columns, "left")
            .filter(is_newer)
            .drop("stored_version")
        )
