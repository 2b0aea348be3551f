"""Batch and streaming access to a marketplace's raw input tables."""

from collections.abc import Iterable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shiplens.concurrency import run_concurrently
from shiplens.sources.files import FileInfo, exists, list_files, signature
from shiplens.sources.schemas import SCHEMAS
from shiplens.sources.tables import Manifest, MissingTableError, Table

# Metadata table that records each published table's version as of the last completed load.
_RELEASE = "release"


class RawTables:
    """The raw input tables in a folder.

    A table is either plain Parquet at ``NAME.parquet`` (a file or folder) or a versioned table
    ``NAME`` published by an ingest job. An ingest target is therefore a valid source for the other
    batch jobs.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def exists(self, name: str) -> bool:
        """Return whether the table exists, as plain Parquet or as a published table."""
        return self._is_plain(name) or self._version(name) > 0

    def require(self, names: Iterable[str]) -> None:
        """Fail fast if any tables are missing, listing them all in a ``MissingTableError``."""
        missing = sorted(name for name in set(names) if not self.exists(name))
        if missing:
            raise MissingTableError(f"Missing in {self.folder}: {', '.join(missing)}")

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        if self._is_plain(name):
            return self.spark.read.schema(SCHEMAS[name]).parquet(self._plain_path(name))
        self.require([name])
        return self._published(name).read(version=self._version(name))

    def replace(self, tables: Mapping[str, DataFrame], **metadata: Any) -> None:
        """Publish several tables atomically, so readers of this folder see all updates or none."""
        release = self._published(_RELEASE)
        versions = self.facts().get("versions", {})
        if not tables.keys() <= versions.keys():
            versions |= {name: self._version(name) for name in tables}
            release.publish(Manifest(), versions=versions)
        write_tasks = [
            partial(self._published(name).replace, df) for name, df in tables.items()
        ]
        run_concurrently(self.spark, write_tasks)
        versions |= {name: self._published(name).version() for name in tables}
        release.publish(Manifest(), versions=versions, **metadata)

    def facts(self) -> dict[str, Any]:
        """Return the metadata recorded by the last ``replace``."""
        return self._published(_RELEASE).facts()

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read ``NAME.parquet`` as a stream that processes each new file once."""
        if not self._is_plain(name):
            raise MissingTableError(f"Nothing to stream at {self._plain_path(name)}")
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source accepts a single file only if its path is a glob pattern.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def location(self, name: str) -> str:
        """Return the path of the table's current Parquet file or folder."""
        if self._is_plain(name):
            return self._plain_path(name)
        table = self._published(name)
        (part,) = table.manifest(self._version(name)).parts.values()
        return f"{table.path}/{part}"

    def files(self, name: str) -> list[FileInfo]:
        """List the table's current data files."""
        return list_files(self.spark, self.location(name))

    def signature(self, name: str) -> str:
        """Return a hash that changes whenever the table's files change."""
        return signature(self.files(name))

    def _version(self, name: str) -> int:
        versions = self.facts().get("versions", {})
        return versions[name] if name in versions else self._published(name).version()

    def _plain_path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _is_plain(self, name: str) -> bool:
        return exists(self.spark, self._plain_path(name))

    def _published(self, name: str) -> Table:
        return Table(self.spark, self.folder, name)


class OverlayTables(RawTables):
    """The tables published in ``folder``, falling back to ``originals`` for any not found there."""

    def __init__(self, originals: RawTables, folder: str) -> None:
        super().__init__(originals.spark, folder)
        self.originals = originals

    def exists(self, name: str) -> bool:
        return super().exists(name) or self.originals.exists(name)

    def read(self, name: str) -> DataFrame:
        return super().read(name) if super().exists(name) else self.originals.read(name)

    def location(self, name: str) -> str:
        return (
            super().location(name)
            if super().exists(name)
            else self.originals.location(name)
        )
