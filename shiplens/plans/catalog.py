"""Catalog views that give warehouse tables stable names for SQL users and BI tools."""

from pyspark.sql import SparkSession

from shiplens.plans.assets import ASSETS
from shiplens.plans.warehouse import Warehouse
from shiplens.sources.csv_feeds import MANIFEST
from shiplens.sources.tables import require_identifier


def register_in_catalog(warehouse: Warehouse, prefix: str = "") -> list[str]:
    """Register stored tables as views such as ``raw.orders``, ``staging.orders`` and ``mart.NAME``.

    Call this after each build to switch each view atomically to the new table version. ``prefix``
    is prepended to the three schema names. Returns the names of the views.
    """
    locations = {
        ("raw", feed.table.removeprefix("raw_")): warehouse.raw.location(feed.table)
        for feed in MANIFEST.values()
        if warehouse.raw.exists(feed.table)
    }
    for name, asset in ASSETS.items():
        if warehouse.table(name).exists():
            locations[asset.layer, name.removeprefix("stg_")] = warehouse.table(
                name
            ).location()
    return [
        _create_view(
            warehouse.spark, require_identifier(prefix + layer), name, location
        )
        for (layer, name), location in locations.items()
    ]


def _create_view(spark: SparkSession, schema: str, name: str, location: str) -> str:
    escaped_path = location.replace("`", "``")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {schema}.{name} AS SELECT * FROM parquet.`{escaped_path}`"
    )
    return f"{schema}.{name}"
