"""Fault injection helpers that simulate a node failure at a chosen point in a job."""

import shutil
from contextlib import contextmanager
from pathlib import Path

import pytest

from shiplens.sources.tables import Table


@contextmanager
def crash_before_publishing(name: str, version: int):
    """Inject a failure between writing and publishing a table version; assert the block raises."""
    original_publish = Table.publish

    def publish_or_raise(table, draft, **metadata):
        if table.path.endswith(f"/{name}") and table.version() + 1 == version:
            raise ConnectionError("lost the machine")
        original_publish(table, draft, **metadata)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="lost the machine"
    ):
        patch.setattr(Table, "publish", publish_or_raise)
        yield


def remove_checkpoint_commits(target: str, batch: int) -> int:
    """Delete a batch's checkpoint commit from each stream and return the number deleted.

    This simulates a crash after the batch was written but before it was committed.
    """
    commits = list(Path(target).glob(f"live/*/_checkpoint/commits/{batch}"))
    for commit in commits:
        commit.unlink()
        commit.with_name(f".{batch}.crc").unlink()
    return len(commits)


def remove_old_versions(table: Table) -> None:
    """Simulate a retention job by deleting all but the latest version of a test table."""
    *old_manifests, _ = sorted(Path(table.path).glob("versions/*.json"))
    for manifest in old_manifests:
        manifest.unlink()
    for data_dir in Path(table.path).glob("data/*"):
        if not any(
            Path(active_dir).is_relative_to(data_dir)
            for active_dir in table.folders().values()
        ):
            shutil.rmtree(data_dir)
