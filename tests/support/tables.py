"""Build input tables from a few hand-written rows.

Row factories provide valid defaults, so each test only specifies the fields relevant to it.
"""

import uuid
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shiplens.sources.schemas import SCHEMAS


def write_tables(base_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables to a directory. Tables not provided are written empty."""
    for table_name in SCHEMAS:
        add_file(base_dir, table_name, tables.get(table_name, []))
    return str(base_dir)


def add_file(base_dir: Path | str, table_name: str, rows: Iterable[tuple]) -> None:
    """Append rows to an input table as a new Parquet file, simulating a feed delivery."""
    table_dir = Path(base_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    _write(table_dir / f"{uuid.uuid4().hex}.parquet", table_name, rows)


def rewrite_file(base_dir: Path | str, table_name: str, rows: Iterable[tuple]) -> None:
    """Overwrite an input table's only Parquet file with the given rows."""
    (path,) = Path(base_dir).glob(f"{table_name}.parquet/*.parquet")
    _write(path, table_name, rows)


def _write(path: Path, table_name: str, rows: Iterable[tuple]) -> None:
    schema = to_arrow_schema(SCHEMAS[table_name])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def order(
    order_id,
    customer="c1",
    status="delivered",
    purchased="2018-01-01 10:00:00",
    approved=None,
    carrier=None,
    delivered="2018-01-06 10:00:00",
    estimate="2018-01-11 00:00:00",
) -> tuple:
    return order_id, customer, status, purchased, approved, carrier, delivered, estimate


def item(
    order_id, line="1", product="p1", seller="s1", limit=None, price="100", freight="10"
) -> tuple:
    return order_id, line, product, seller, limit, price, freight


def customer(
    customer_id, person="ana", state="SP", zip_prefix="01000", city="capital"
) -> tuple:
    return customer_id, person, zip_prefix, city, state


def seller(seller_id, state="SP", zip_prefix="01000", city="capital") -> tuple:
    return seller_id, zip_prefix, city, state


def product(product_id, category="livros", weight=500.0) -> tuple:
    return product_id, category, 40.0, 300.0, 2.0, weight, 20.0, 10.0, 15.0


def review(
    order_id, score, review_id="r1", message=None, created=None, answered=None
) -> tuple:
    return review_id, order_id, score, None, message, created, answered


def payment(order_id, value, sequence="1") -> tuple:
    return order_id, sequence, "card", "1", value


def point(zip_prefix, lat, lng, state="SP") -> tuple:
    return zip_prefix, lat, lng, "capital", state


def update(
    update_id, record, changed_at, received_at=None, operation="upsert"
) -> tuple:
    timestamps = (
        datetime.fromisoformat(ts) for ts in (changed_at, received_at or changed_at)
    )
    return update_id, operation, *timestamps, *record


def deletion(update_id, order_id, changed_at, received_at=None) -> tuple:
    return update(update_id, (order_id, *[None] * 7), changed_at, received_at, "delete")


def drop(file_id, file_name, content, batch=1) -> tuple:
    return file_id, batch, file_name, datetime(2019, 1, 1), content
