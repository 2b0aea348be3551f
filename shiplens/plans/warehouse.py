"""Build, validate and read the staging tables and marts.

Assets are stored under ``staging/ASSET`` and ``mart/ASSET`` in the target directory. Each is
published with its check results and the signatures of the raw tables it was built from.
"""

import logging
from collections.abc import Iterable, Mapping
from functools import cache, partial
from itertools import chain

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, lit, zeroifnull

from shiplens.concurrency import run_concurrently
from shiplens.functions.parsing import is_malformed
from shiplens.operators.frames import create_literal_df, union_all
from shiplens.plans.assets import ASSETS, Asset, build_stages, raw_tables_behind
from shiplens.quality.checks import (
    RESULT_COLUMNS,
    CheckResult,
    DataQualityError,
    format_failures,
    require_schema,
    run_checks,
)
from shiplens.sources.raw import RawTables
from shiplens.sources.scratch import output_folder, spill
from shiplens.sources.tables import Table

log = logging.getLogger(__name__)


class Warehouse:
    """Manages the assets in ``target`` that are derived from the raw tables in ``source``."""

    def __init__(
        self, spark: SparkSession, source: str | RawTables, target: str | None = None
    ) -> None:
        self.spark = spark
        self.raw = source if isinstance(source, RawTables) else RawTables(spark, source)
        self.target = output_folder(spark, target)
        self._signature = self.raw.signature
        self._tables = {
            name: Table(spark, f"{self.target}/{asset.layer}", name)
            for name, asset in ASSETS.items()
        }

    def table(self, name: str) -> Table:
        """Return the table that stores an asset."""
        return self._tables[name]

    def check_results(self, *names: str) -> list[CheckResult]:
        """Return the check results recorded when the given assets were published."""
        return [
            CheckResult(**result)
            for name in names
            for result in self._facts(name)["checks"]
        ]

    def unreadable_values(self, name: str) -> dict[str, int]:
        """Return the malformed value count per raw column for a materialized staging table."""
        return self._facts(name)["unreadable"]

    def is_current(self, name: str) -> bool:
        """Return whether the asset is published and up to date with its raw tables."""
        source_signatures = self._facts(name).get("built_from")
        return source_signatures is not None and source_signatures == self._signatures(
            name
        )

    def rows(self, name: str, held: Mapping[str, DataFrame] | None = None) -> DataFrame:
        """Return a raw table or an asset as a DataFrame.

        An asset resolves to its entry in ``held``, then to its stored table if up to date, and
        otherwise to a view over its inputs.
        """
        if name not in ASSETS:
            return self.raw.read(name)
        if held and name in held:
            return held[name]
        if self.is_current(name):
            return self.table(name).read()
        return _build_asset_df(
            ASSETS[name], [self.rows(source, held) for source in ASSETS[name].inputs]
        )

    def register_views(self, names: Iterable[str] = ASSETS) -> None:
        """Register assets or raw tables as temp views of the same name for ``spark.sql``."""
        for name in names:
            self.rows(name).createOrReplaceTempView(name)

    def audit(self, names: Iterable[str]) -> list[CheckResult]:
        """Run the declared checks on assets, materialized or not, without publishing anything.

        An unmaterialized mart and its inputs are computed once and reused across its checks.
        """
        names = list(names)
        spilled_dfs = self._hold(name for name in names if ASSETS[name].layer == "mart")
        catalog = partial(self.rows, held=spilled_dfs)

        def check_asset(name: str) -> list[CheckResult]:
            return run_checks(name, catalog(name), ASSETS[name].checks, catalog)

        return list(
            chain(
                *run_concurrently(
                    self.spark, (partial(check_asset, name) for name in names)
                )
            )
        )

    def store_report(self, name: str, results: Iterable[CheckResult]) -> DataFrame:
        """Overwrite the table ``checks/NAME`` with the check results and return it."""
        report_df = create_literal_df(self.spark, results, RESULT_COLUMNS)
        return Table(self.spark, f"{self.target}/checks", name).replace(report_df)

    def build(
        self,
        names: Iterable[str] = ASSETS,
        resume: bool = False,
        blocking: bool = False,
        strict: bool = False,
    ) -> None:
        """Rebuild and validate the given assets in dependency order.

        Upstream assets not in ``names`` are evaluated as views, unless materialized and up to date.

        Args:
            resume: Skip assets that are already published and up to date.
            blocking: Skip everything downstream of an asset with a failed check, and raise
                ``DataQualityError`` after building the remaining assets.
            strict: Raise ``DataQualityError`` instead of staging malformed values as null.
        """
        selected = {ASSETS[name].name for name in names}
        self.raw.require(
            table for name in selected for table in raw_tables_behind(name)
        )
        # Cache signatures so each raw table's files are listed only once per build.
        self._signature = cache(self.raw.signature)
        try:
            self._build_in_stages(selected, resume, blocking, strict)
        finally:
            self._signature = self.raw.signature

    def publish(self, name: str, strict: bool = False) -> DataFrame:
        """Rebuild one asset and return its published data."""
        self.build([name], strict=strict)
        return self.table(name).read()

    def inventory(self) -> DataFrame:
        """Return one row per asset of a completed build, with row counts from the stored files."""
        metadata_df = create_literal_df(
            self.spark,
            map(self._describe, ASSETS.values()),
            "asset string, layer string, built_in_run bigint, "
            "checks_run bigint, checks_failed bigint",
        )
        label_dfs = (
            self.table(name).read().select(lit(name).alias("asset")) for name in ASSETS
        )
        return metadata_df.join(
            union_all(label_dfs).groupBy("asset").count(), "asset", "left"
        ).select(
            "asset",
            "layer",
            "built_in_run",
            zeroifnull("count").alias("row_count"),
            "checks_run",
            "checks_failed",
        )

    def _facts(self, name: str) -> dict:
        return self.table(name).facts()

    def _signatures(self, name: str) -> dict[str, str]:
        return {
            table: self._signature(table) for table in sorted(raw_tables_behind(name))
        }

    def _hold(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Spill each missing or stale asset in ``names`` or upstream to scratch storage once."""
        required, spilled_dfs = set(names), {}
        for stage in reversed(build_stages()):
            required -= {
                name for name in stage if name in required and self.is_current(name)
            }
            required.update(
                *(ASSETS[name].inputs for name in stage if name in required)
            )

        def spill_asset(name: str) -> DataFrame:
            return spill(self.rows(name, spilled_dfs))

        for stage in build_stages():
            scheduled = [name for name in stage if name in required]
            stage_dfs = run_concurrently(
                self.spark, (partial(spill_asset, name) for name in scheduled)
            )
            spilled_dfs.update(zip(scheduled, stage_dfs))
        return spilled_dfs

    def _build_in_stages(
        self, selected: set[str], resume: bool, blocking: bool, strict: bool
    ) -> None:
        run = 1 + max(self._facts(name).get("run", 0) for name in ASSETS)
        results: list[CheckResult] = []
        failed_or_blocked: set[str] = set()
        for stage in build_stages():
            blocked = {
                name
                for name in stage
                if failed_or_blocked.intersection(ASSETS[name].depends_on)
            }
            scheduled = [name for name in stage if name in selected - blocked]
            to_build = [
                ASSETS[name]
                for name in scheduled
                if not (resume and self.is_current(name))
            ]
            run_concurrently(
                self.spark,
                (partial(self._build, asset, run, strict) for asset in to_build),
            )
            if blocking:
                results += self.check_results(*scheduled)
                failed_or_blocked |= blocked | {
                    result.asset for result in results if not result.passed
                }
        if failed_or_blocked:
            skipped = sorted(selected - {result.asset for result in results})
            raise DataQualityError(
                f"{format_failures(results)}. Not built because of that: {skipped}"
            )

    def _build(self, asset: Asset, run: int, strict: bool) -> None:
        """Build an asset using write-audit-publish, so checks always run before it is published."""
        source_signatures = self._signatures(asset.name)
        table = self.table(asset.name)
        catalog = partial(self.rows, held=self._hold(asset.reread))
        primary_df, *other_dfs = map(catalog, asset.inputs)
        # Count malformed values during the staging scan to avoid a second pass.
        metrics = [
            count_if(is_malformed(*pair)).alias(pair[0])
            for pair in asset.parsed.items()
        ]
        observation = Observation()
        observed_df = (
            primary_df.observe(observation, *metrics) if metrics else primary_df
        )
        draft = table.draft(_build_asset_df(asset, [observed_df, *other_dfs]))
        malformed_counts = observation.get if metrics else {}
        if any(malformed_counts.values()):
            message = f"{asset.inputs[0]} has unreadable values: {malformed_counts}"
            if strict:
                raise DataQualityError(message)
            log.warning(message)
        results = run_checks(
            asset.name, table.read_manifest(draft), asset.checks, catalog
        )
        checks = [result._asdict() for result in results]
        table.publish(
            draft,
            run=run,
            built_from=source_signatures,
            unreadable=malformed_counts,
            checks=checks,
        )
        log.info("Built %s in run %d", asset.name, run)
        if failure_message := format_failures(results):
            log.warning(failure_message)

    def _describe(self, asset: Asset) -> tuple:
        results = self.check_results(asset.name)
        failed_count = sum(not result.passed for result in results)
        return (
            asset.name,
            asset.layer,
            self._facts(asset.name)["run"],
            len(results),
            failed_count,
        )


def _build_asset_df(asset: Asset, inputs: Iterable[DataFrame]) -> DataFrame:
    df = asset.define(*inputs)
    require_schema(asset.name, df, asset.columns)
    return df


def warehouse_build(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    blocking: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Rebuild all staging tables and marts, and return their row counts and check results.

    Overwrites the table ``checks/build_report`` with the full results. Failed checks don't stop the
    build unless ``blocking`` is set.
    """
    warehouse = Warehouse(spark, source, target)
    warehouse.build(blocking=blocking, strict=strict)
    warehouse.store_report("build_report", warehouse.check_results(*ASSETS))
    return warehouse.inventory().drop("built_in_run")


def warehouse_build_resume(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Resume an interrupted build and report which run built each asset.

    Published assets are skipped unless their raw tables have changed, so nothing is written if the
    warehouse is complete and up to date.
    """
    warehouse = Warehouse(spark, source, target)
    warehouse.build(resume=True)
    return warehouse.inventory().select("asset", "built_in_run", "row_count")
