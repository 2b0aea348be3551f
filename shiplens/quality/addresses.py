"""Repair the state codes of customers and sellers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, trim, upper, when

from shiplens.operators.frames import union_all
from shiplens.operators.joins import lookup_join
from shiplens.sources.raw import RawTables
from shiplens.sources.scratch import output_folder, spill
from shiplens.sources.tables import Table

_PARTIES = {"customer": "raw_customers", "seller": "raw_sellers"}
_REPORT = ("party", "party_id", "raw_state", "zip_state", "state", "outcome")


def address_state_repair(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Normalize each address's state, or impute it from the zip prefix, and report the outcome.

    Without this, regional reports split ``SP`` from ``sp`` and drop addresses with no state. A
    well-formed state is never overridden; it is flagged as a conflict if it differs from the most
    frequent state for its zip prefix. Repaired tables are written to ``repaired/``, and conflicting
    or unresolved addresses to ``quarantine/addresses``.
    """
    raw = RawTables(spark, source)
    target = output_folder(spark, target)
    zip_states_df = spill(_most_frequent_state_per_zip(raw.read("raw_geolocation")))
    repaired_dfs, report_dfs = {}, []
    for party, table in _PARTIES.items():
        raw_state = col(f"{party}_state")
        zip_column = f"{party}_zip_code_prefix"
        joined_df = lookup_join(
            raw.read(table),
            zip_states_df.toDF(zip_column, "zip_state"),
            zip_column,
            "left",
        )
        state = coalesce(_parse_state(raw_state), "zip_state")
        outcome = (
            when(state.isNull(), "unresolved")
            .when(_parse_state(raw_state).isNull(), "filled")
            .when(col("zip_state") != state, "conflict")
            .when(raw_state != state, "tidied")
            .otherwise("unchanged")
        )
        repaired_dfs[table] = joined_df.withColumn(f"{party}_state", state).drop(
            "zip_state"
        )
        report_df = joined_df.select(
            lit(party), f"{party}_id", raw_state, "zip_state", state, outcome
        )
        report_dfs.append(report_df.toDF(*_REPORT))
    RawTables(spark, f"{target}/repaired").replace(repaired_dfs)
    quarantine_df = union_all(report_dfs).filter(
        col("outcome").isin("unresolved", "conflict")
    )
    Table(spark, f"{target}/quarantine", "addresses").replace(quarantine_df)
    return union_all(report_dfs)


def _parse_state(raw_state: Column) -> Column:
    return when(raw_state.rlike(r"\A *[A-Za-z]{2} *\z"), upper(trim(raw_state)))


def _most_frequent_state_per_zip(raw_geolocation_df: DataFrame) -> DataFrame:
    """Return the most frequent well-formed state per zip prefix, breaking ties alphabetically."""
    state = _parse_state(col("geolocation_state"))
    return (
        raw_geolocation_df.filter(state.isNotNull())
        .distinct()
        .groupBy("geolocation_zip_code_prefix", state.alias("state"))
        .count()
        .groupBy("geolocation_zip_code_prefix")
        .agg(min_by("state", struct(-col("count"), "state")).alias("state"))
    )
