"""Read and write CSV exports with the standard library as a reference for the Spark readers."""

import csv
import io
from collections.abc import Iterable
from dataclasses import dataclass, field

from shiplens.sources.schemas import SCHEMAS
from tests.support.compare import query_duckdb, rows

MISSING = {"", "NA", "N/A", "NaN", "null", "NULL"}


@dataclass
class ExpectedLoad:
    """Expected result of loading one feed. The first field of each record is its source file ID."""

    files_loaded: int = 0
    files_rejected: int = 0
    rows_rejected: int = 0
    records: list[tuple] = field(default_factory=list)

    def rows(self) -> list[tuple]:
        return [record[1:] for record in self.records]

    def summary(self) -> tuple:
        null_count = sum(record.count(None) for record in self.records)
        file_counts = self.files_loaded, self.files_rejected
        return *file_counts, len(self.records), self.rows_rejected, null_count


def expected_load(source: str, feed: str) -> ExpectedLoad:
    """Compute the expected load result for a feed from the landed files in ``source``."""
    header = SCHEMAS[f"raw_{feed}"].names
    result = ExpectedLoad()
    files = query_duckdb(
        source, f"SELECT file_id, content FROM csv_drops WHERE file_name = '{feed}.csv'"
    )
    for file_id, content in rows(files):
        text = io.StringIO((content or "").removeprefix("\ufeff"), newline="")
        parsed_rows = [row for row in csv.reader(text) if row]
        if parsed_rows[:1] != [header]:
            result.files_rejected += 1
            continue
        valid_rows = [row for row in parsed_rows[1:] if len(row) == len(header)]
        result.files_loaded += 1
        result.rows_rejected += len(parsed_rows) - 1 - len(valid_rows)
        for row in valid_rows:
            result.records.append(
                (file_id, *(None if text in MISSING else text for text in row))
            )
    return result


def as_csv(feed: str, records: Iterable[tuple], **csv_options) -> str:
    """Serialize records as CSV text with the feed's header row."""
    buffer = io.StringIO()
    csv.writer(buffer, **csv_options).writerows(
        [SCHEMAS[f"raw_{feed}"].names, *records]
    )
    return buffer.getvalue()
