"""Versioned Parquet tables with atomic commits.

Spark's ``overwrite`` empties a folder before it writes, so a failed job leaves readers with no
data. Here every write goes to a new folder, and a small manifest, written last, lists the
folders that make up the table::

    orders/
        data/5f0c.../part-*.parquet
        data/a91e.../part-*.parquet
        versions/00000001.json
        versions/00000002.json

The manifest also stores commit metadata (``facts``), such as the last applied batch ID, so data
and progress are committed atomically. Concurrent writers are not supported. Files are never
deleted, so readers of older versions are unaffected; a retention job can use ``folders`` to
determine what to keep.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from shiplens.operators.ranking import latest_per_key
from shiplens.sources import files
from shiplens.sources.buckets import BUCKET_COLUMN, with_bucket, filter_by_keys

MAX_PARTS = 17

_IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


class MissingTableError(FileNotFoundError):
    """Raised when a required table has not been loaded or published."""


def require_identifier(name: str) -> str:
    """Reject a table name that would allow path traversal or need quoting in SQL."""
    if not _IDENTIFIER.fullmatch(name):
        raise ValueError(f"A table name must be a plain identifier, not {name!r}")
    return name


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version. ``parts`` maps part names to folders, oldest first."""

    schema: dict[str, Any] = field(default_factory=dict)
    parts: dict[str, str] = field(default_factory=dict)
    facts: dict[str, Any] = field(default_factory=dict)


class Table:
    """A versioned Parquet table stored at ``folder/name``."""

    def __init__(self, spark: SparkSession, folder: str, name: str) -> None:
        self.spark = spark
        self.path = f"{folder}/{require_identifier(name)}"
        self._version = 0

    def version(self) -> int:
        """Return the latest version number, or 0 if unpublished. Older manifests may be absent."""
        version = self._version
        if not files.exists(self.spark, self._manifest_path(version)):
            file_names = files.list_names(self.spark, f"{self.path}/versions")
            stems = [name.removesuffix(".json") for name in file_names]
            version = max(map(int, filter(str.isdigit, stems)), default=0)
        while files.exists(self.spark, self._manifest_path(version + 1)):
            version += 1
        self._version = version
        return self._version

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.version() > 0

    def manifest(self, version: int | None = None) -> Manifest:
        """Return the manifest of the given or current version; empty if the table doesn't exist."""
        version = version or self.version()
        if not version:
            return Manifest()
        return Manifest(
            **json.loads(files.read_text(self.spark, self._manifest_path(version)))
        )

    def facts(self) -> dict[str, Any]:
        """Return the commit metadata of the current version."""
        return self.manifest().facts

    def folders(self) -> dict[str, str]:
        """Return the Parquet folder of each part in the current version."""
        return {
            part: f"{self.path}/{folder}"
            for part, folder in self.manifest().parts.items()
        }

    def location(self) -> str:
        """Return the single Parquet folder of a table that is always fully overwritten."""
        (folder,) = self.folders().values()
        return folder

    def read(
        self, parts: Iterable[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the given or current version, optionally restricted to ``parts``."""
        manifest = self.manifest(version)
        if not manifest.schema:
            raise MissingTableError(f"No table has been published at {self.path}")
        return self.read_manifest(manifest, parts)

    def read_manifest(
        self, manifest: Manifest, parts: Iterable[str] | None = None
    ) -> DataFrame:
        """Read the data referenced by a manifest, which may be uncommitted."""
        selected_parts = set(manifest.parts if parts is None else parts)
        paths = [
            f"{self.path}/{folder}"
            for part, folder in manifest.parts.items()
            if part in selected_parts
        ]
        return self.spark.read.schema(StructType.fromJson(manifest.schema)).parquet(
            *paths
        )

    def draft(self, rows: DataFrame) -> Manifest:
        """Write rows to a new part and return its uncommitted manifest."""
        part = uuid.uuid4().hex
        # IDs make up most of a table and compress poorly with the default codec.
        rows.write.parquet(f"{self.path}/data/{part}", compression="zstd")
        return Manifest(rows.schema.jsonValue(), {part: f"data/{part}"})

    def publish(self, draft: Manifest, **facts: Any) -> None:
        """Commit a draft manifest as the next table version."""
        manifest_json = json.dumps(
            asdict(Manifest(draft.schema, draft.parts, facts)), indent=1
        )
        files.create_text(
            self.spark, self._manifest_path(self.version() + 1), manifest_json
        )

    def replace(self, rows: DataFrame, **facts: Any) -> DataFrame:
        """Atomically overwrite the table and return the stored rows."""
        draft = self.draft(rows)
        self.publish(draft, **facts)
        return self.read_manifest(draft)

    def append(
        self,
        rows: DataFrame,
        max_parts: int = MAX_PARTS,
        compact_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        **facts: Any,
    ) -> None:
        """Append rows as a new part, compacting as needed to stay within ``max_parts``.

        At the limit, the rows are unioned with the newest parts, passed through ``compact_fn`` and
        rewritten. To limit write amplification, an older part is included only if it is no larger
        than the combined size of the parts already selected.
        """
        retained_parts = dict(self.manifest().parts)
        parts_to_compact = []
        total_bytes = 0
        while retained_parts and (parts_to_compact or len(retained_parts) >= max_parts):
            part = next(reversed(retained_parts))
            part_bytes = files.size(self.spark, f"{self.path}/{retained_parts[part]}")
            if len(parts_to_compact) > 1 and part_bytes > total_bytes:
                break
            del retained_parts[part]
            parts_to_compact = [*parts_to_compact, part]
            total_bytes = total_bytes + part_bytes
        draft = self.draft(
            compact_fn(self.read(parts_to_compact).unionByName(rows))
            if parts_to_compact
            else rows
        )
        self.publish(Manifest(draft.schema, retained_parts | draft.parts), **facts)

    def replace_parts(
        self, rows: DataFrame, partition_column: str, parts: Sequence[str], **facts: Any
    ) -> None:
        """Overwrite the given parts with ``rows``, leaving all other parts unchanged.

        ``partition_column`` holds each row's part name (letters, digits and dashes) and is not
        stored. A listed part that receives no rows ends up empty.
        """
        folder = f"data/{uuid.uuid4().hex}"
        rebalanced = rows.hint("rebalance", partition_column)
        if BUCKET_COLUMN in rows.columns:
            rebalanced = rebalanced.sortWithinPartitions(
                partition_column, BUCKET_COLUMN
            )
        rebalanced.write.partitionBy(partition_column).parquet(f"{self.path}/{folder}")
        retained_parts = {
            part: path
            for part, path in self.manifest().parts.items()
            if part not in parts
        }
        written_parts = {
            name.removeprefix(f"{partition_column}="): f"{folder}/{name}"
            for name in files.list_subfolders(self.spark, f"{self.path}/{folder}")
        }
        if conflicting_parts := sorted(retained_parts.keys() & written_parts.keys()):
            raise ValueError(
                f"Rows belong to parts that are not being replaced: {conflicting_parts}"
            )
        self.publish(
            Manifest(
                rows.drop(partition_column).schema.jsonValue(),
                retained_parts | written_parts,
            ),
            **facts,
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/versions/{version:08d}.json"


class KeyedTable:
    """A merge-on-read table with one row per non-null key. Upserts write only the changed rows.

    Reads merge the upserts with the base part; exceeding ``max_upserts`` triggers compaction. The
    ``written_in`` column holds the version that last changed each row.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        key: Sequence[str],
        max_upserts: int = 16,
    ) -> None:
        self.table = Table(spark, folder, name)
        self.key = list(key)
        self.max_upserts = max_upserts

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        parts = list(self.table.folders())
        base = self.table.read(parts[:1]).drop(BUCKET_COLUMN)
        if len(parts) <= 1:
            return base
        upserts = self._newest(self.table.read(parts[1:]))
        return upserts.unionByName(base.join(upserts, self.key, "left_anti"))

    def get(self, keys: DataFrame) -> DataFrame:
        """Return the latest rows whose first key column is in ``keys``, using a pruned scan."""
        return self._newest(filter_by_keys(self.table.read(), keys, self.key[0]))

    def last_upsert(self) -> DataFrame:
        """Return the rows written by the latest upsert."""
        latest_part = self.table.read(list(self.table.folders())[-1:]).drop(
            BUCKET_COLUMN
        )
        return latest_part.filter(col("written_in") == self.table.version())

    def upsert(self, rows: DataFrame, **facts: Any) -> None:
        """Insert or replace ``rows``, which must be unique by key."""
        rows = self._clustered(
            rows.withColumn("written_in", lit(self.table.version() + 1))
        )
        self.table.append(
            rows,
            self.max_upserts + 1,
            lambda df: self._clustered(self._newest(df)),
            **facts,
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df.drop(BUCKET_COLUMN), self.key, ["written_in"])

    def _clustered(self, rows: DataFrame) -> DataFrame:
        return with_bucket(rows, self.key[0]).sortWithinPartitions(BUCKET_COLUMN)
