"""Refresh the warehouse after its raw data has changed, and audit the resulting differences."""

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnull,
    least,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from shiplens.concurrency import run_concurrently
from shiplens.operators.frames import fingerprint, create_literal_df
from shiplens.operators.joins import lookup_join
from shiplens.operators.ranking import latest_per_key
from shiplens.plans.assets import ASSETS
from shiplens.plans.warehouse import Warehouse
from shiplens.sources.raw import RawTables, OverlayTables
from shiplens.sources.scratch import output_folder, spill
from shiplens.sources.tables import Table
from shiplens.staging.updates import VERSION_COLUMNS, is_delete

# Relative tolerance, well above the floating-point error caused by a different summation order.
TOLERANCE = 1e-9

_CHANGE_TYPES = ("added", "removed", "changed")


def warehouse_change_audit(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply the change feed to a copy of the orders, rebuild stale assets, and report the changes.

    A new ``target`` is first built from the unmodified source. Assets whose raw tables are
    unchanged are not rewritten. For each rebuilt asset, the table ``changes/ASSET`` lists the keys
    (values of its first column) that were added, removed or changed since the previous build.
    """
    target = output_folder(spark, target)
    raw = OverlayTables(RawTables(spark, source), f"{target}/revised")
    warehouse = Warehouse(spark, raw, target)
    warehouse.build([name for name in ASSETS if not warehouse.table(name).exists()])
    versions = {name: warehouse.table(name).version() for name in ASSETS}

    signatures = [
        raw.originals.signature(name) for name in ("raw_orders", "order_updates")
    ]
    if raw.facts().get("revised_from") != signatures:
        raw.replace(
            {"raw_orders": _apply_order_updates(raw.originals)}, revised_from=signatures
        )
    warehouse.build(resume=True)

    audits = run_concurrently(
        spark,
        (partial(_audit_asset_changes, warehouse, *pair) for pair in versions.items()),
    )
    return create_literal_df(
        spark,
        audits,
        "asset string, rebuilt boolean, rows_before bigint, rows_after bigint, "
        "keys_added bigint, keys_removed bigint, keys_changed bigint",
    )


def _apply_order_updates(raw: RawTables) -> DataFrame:
    orders = raw.read("raw_orders")
    latest_updates = latest_per_key(
        raw.read("order_updates"), ["order_id"], VERSION_COLUMNS
    )
    updated_ids = raw.read("order_updates").select("order_id")
    return orders.join(updated_ids, "order_id", "left_anti").unionByName(
        latest_updates.filter(~is_delete()).select(*orders.columns)
    )


def _audit_asset_changes(warehouse: Warehouse, name: str, version_before: int) -> tuple:
    table = warehouse.table(name)
    before = table.read(version=version_before)
    after = table.read()
    rebuilt, counts = table.version() != version_before, {}
    if rebuilt:
        changes_table = Table(warehouse.spark, f"{warehouse.target}/changes", name)
        changes = changes_table.replace(find_changed_keys(before, after))
        counts = dict(changes.groupBy("change").count().collect())
    return (
        name,
        rebuilt,
        before.count(),
        after.count(),
        *(counts.get(change_type, 0) for change_type in _CHANGE_TYPES),
    )


def find_changed_keys(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the keys (first column, including null) whose rows differ, with their ``change`` type.

    Row order is ignored but duplicate counts matter. Doubles are equal within ``TOLERANCE``.

    Row counts and checksums resolve most keys in a single shuffle of a few columns. Rows are
    compared individually only for keys that differ solely in double columns.
    """
    key, *value_cols = before.columns
    double_cols = [name for name, dtype in before.dtypes[1:] if dtype == "double"]
    is_after = col("is_after")
    combined = before.withColumn("is_after", lit(False)).union(
        after.select("*", lit(True))
    )
    before_count = count_if(~is_after)
    after_count = count_if(is_after)
    exact_cols_differ = _checksums_differ(
        [name for name in value_cols if name not in double_cols]
    )
    change_type = (
        when(before_count == 0, "added")
        .when(after_count == 0, "removed")
        .when((before_count != after_count) | exact_cols_differ, "changed")
    )
    if double_cols:
        change_type = change_type.when(_checksums_differ(value_cols), "unsettled")
    changes = (
        combined.groupBy(key).agg(change_type.alias("change")).dropna(subset="change")
    )
    if not double_cols:
        return changes
    changes = spill(changes)
    is_resolved = col("change").isin(*_CHANGE_TYPES)
    resolved = changes.filter(is_resolved)
    unresolved = changes.filter(~is_resolved).select(key)
    if unresolved.isEmpty():
        return resolved
    candidate_rows = lookup_join(
        combined, spill(unresolved), key, "left_semi", nulls_match=True
    )
    return resolved.union(_compare_rows(candidate_rows, key, double_cols))


def _checksums_differ(columns: list[str]) -> Column:
    """Build an aggregate that is true if the before and after checksums differ.

    A hash collision hides a change with a probability of 1 in 2 ** 64.
    """
    if not columns:
        return lit(False)
    # xxhash64 skips nulls, so include a null flag for each column.
    checksum = xxhash64(*map(isnull, columns), *columns).cast("decimal(20, 0)")
    return F.sum(when(col("is_after"), checksum).otherwise(-checksum)) != 0


def _compare_rows(combined: DataFrame, key: str, double_cols: list[str]) -> DataFrame:
    exact_fingerprint = fingerprint(combined.drop("is_after", *double_cols).columns)
    is_after = col("is_after")
    row_counts = combined.groupBy(
        key, exact_fingerprint, is_after, *double_cols
    ).count()
    # Pair before and after rows that match on all other columns, ordered by their double values.
    window = Window.partitionBy(key, "fingerprint").orderBy(is_after, *double_cols)
    pair_index = when(is_after, count_if(is_after).over(window)).otherwise(
        row_number().over(window)
    )
    values = struct("count", *double_cols)
    old = col("old")
    new = col("new")
    differences = [~old["count"].eqNullSafe(new["count"])]
    differences += [~_is_close(old[name], new[name]) for name in double_cols]
    return (
        row_counts.withColumn("turn", pair_index)
        .groupBy(key, "fingerprint", "turn")
        .agg(
            F.max(when(~is_after, values)).alias("old"),
            F.max(when(is_after, values)).alias("new"),
        )
        .filter(reduce(or_, differences))
        .select(key, lit("changed").alias("change"))
        .distinct()
    )


def _is_close(old: Column, new: Column) -> Column:
    within_tolerance = F.abs(old - new) <= TOLERANCE * least(F.abs(old), F.abs(new))
    return old.eqNullSafe(new) | within_tolerance.eqNullSafe(True)
