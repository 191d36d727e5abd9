"""Builders for small test tables. All names, text and addresses are synthetic."""

import csv
import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelftalk.schemas import TABLES

START = datetime(2024, 3, 1, tzinfo=timezone.utc)


class SimulatedCrash(Exception):
    """Raised by a test to interrupt a run."""


def at(**offset: float) -> datetime:
    """Return a timestamp relative to ``START``, e.g. ``at(hours=2)``."""
    return START + timedelta(**offset)


def review(review_id: int | None, sku: str | None = "1", **fields) -> dict:
    defaults = {
        "review_title": "Title",
        "review_comment": "Comment",
        "review_rating": 5.0,
        "reviewer_name": "Ann",
        "submission_time": "2024-03-03T10:00:00",
    }
    return {"review_id": review_id, "product_sku": sku, **defaults, **fields}


def product(sku: str | None, **fields) -> dict:
    defaults = {
        "name": "Acme Lamp",
        "customer_review_average": 4.0,
        "customer_review_count": 3,
        "regular_price": 10.0,
        "category_path": "Shop, Home, Lamps",
        "url": f"https://shop.example/p/{sku}",
    }
    return {"sku": sku, **defaults, **fields}


def product_item(
    sku: int | str, reviews: int = 1, category: str = "lamps", **fields
) -> dict:
    path = [{"id": "top", "name": "Shop"}, {"id": category, "name": category.title()}]
    return {"sku": sku, "customerReviewCount": reviews, "categoryPath": path, **fields}


def page(key: str, page_number: int, total_pages: int | None = 1, **payload) -> dict:
    """Build a successful response with ``payload`` in its JSON body, e.g. ``products=[...]``."""
    pagination = {} if total_pages is None else {"totalPages": total_pages}
    body = json.dumps({**pagination, **payload})
    return {"request_key": key, "page": page_number, "status": 200, "body": body}


def failed_response(key: str, page_number: int, **fields) -> dict:
    return {"request_key": key, "page": page_number, "status": 503, **fields}


def landed(*responses: dict) -> list[dict]:
    """Assign sequential IDs and fetch timestamps to responses in the order given."""
    return [
        {
            "response_id": response_id,
            "fetched_at": at(minutes=7 * response_id),
            **response,
        }
        for response_id, response in enumerate(responses, start=1)
    ]


def post(post_id: str, hour: float = 0, **fields) -> dict:
    defaults = {
        "score": 1,
        "num_comments": 1,
        "created_utc": START.timestamp(),
        "subreddit": "Lamps",
    }
    return {"id": post_id, "fetched_at": at(hours=hour), **defaults, **fields}


def entry(comment_id: str, *path: int, **fields) -> dict:
    defaults = {
        "kind": "comment",
        "tree_path": list(path),
        "author": "bo",
        "body": comment_id,
    }
    return {"comment_id": comment_id, **defaults, **fields}


def comment_thread(post_id: str, *entries: dict | None, hour: float = 0) -> dict:
    return {
        "submission_id": post_id,
        "comments": list(entries),
        "fetched_at": at(hours=hour),
    }


def live_comment(comment_id: str, post_id: str, seconds: float, **fields) -> dict:
    defaults = {
        "created_utc": START.timestamp() + seconds,
        "subreddit": "Lamps",
        "fetched_at": START,
    }
    return {"comment_id": comment_id, "submission_id": post_id, **defaults, **fields}


def _to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[name]))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema; missing fields are null."""
    return spark.createDataFrame(_to_arrow_table(name, rows))


def create_df(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow so that no Python worker is needed."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))


def add_table_file(data_dir: Path | str, name: str, rows: list[dict]) -> None:
    """Append rows to a table in ``data_dir`` as a new Parquet part file."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def create_data_dir(path: Path, **tables: list[dict]) -> str:
    """Create a data directory with all landing tables; unspecified tables are empty."""
    for name in TABLES.keys() - {"reviews_clean"}:
        add_table_file(path / "data", name, tables.get(name, []))
    return str(path / "data")


def read_csv_records(csv_dir: Path) -> list[dict[str, str]]:
    """Read a directory of CSV files with headers using Python's ``csv`` module."""
    records = []
    for path in sorted(csv_dir.glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            records += csv.DictReader(file)
    return records


def report(output_dir: Path, name: str) -> dict:
    """Load the metrics from a job's JSON report."""
    return json.loads((output_dir / "reports" / f"{name}.json").read_text())
