"""Builders for small test bulletins and tables. All vulnerabilities, products and people are fictional."""

import csv
import json
import uuid
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta, timezone
from io import StringIO
from pathlib import Path
from tempfile import TemporaryDirectory
from unittest.mock import patch

import duckdb
import pyarrow
import pyarrow.dataset
import pyarrow.parquet
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema

from patchloom import schema
from patchloom.equivalent_sql import get_query_sql, prepend_shared_ctes

SCHEMAS = {
    "bulletins": schema.archive_schema(),
    "bulletin_responses": schema.RESPONSES_SCHEMA,
    "vuln_updates": schema.update_schema(),
    "report_requests": schema.REQUESTS,
    "type_codes": schema.TYPE_CODES_SCHEMA,
}


def at(hours: float = 0) -> datetime:
    """Return the timestamp ``hours`` after 2022-05-01 00:00 UTC."""
    return datetime(2022, 5, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def tree(**families: dict) -> dict:
    """Build a product tree from family names and their ``{id: name}`` mappings."""
    items = [
        {
            "Name": family,
            "Items": [
                {"ProductID": product_id, "Value": name}
                for product_id, name in products.items()
            ],
        }
        for family, products in families.items()
    ]
    return {"Branch": [{"Items": items}]}


DEFAULT_PRODUCT_TREE = tree(
    Windows={"100": "OS A", "200": "OS B"}, Tools={"900": "Editor"}
)


def make_remediation(fix_id, products=("100",), supersedes=None) -> dict:
    return {
        "ProductID": list(products),
        "Type": 2,
        "Description": {"Value": fix_id},
        "Supercedence": supersedes,
    }


def entry(cve, products=("100",), score=5.0, **fields) -> dict:
    """Build a vulnerability entry that produces one report row per product."""
    return {
        "CVE": cve,
        "CVSSScoreSets": [
            {"ProductID": [product], "BaseScore": score} for product in products
        ],
        "Threats": [{"ProductID": [product], "Type": 0} for product in products],
        "Remediations": [make_remediation("FX1", products)],
        **fields,
    }


def make_bulletin(
    doc_id,
    entries,
    feed_id=1,
    doc_key="2022-Apr",
    hours=0,
    products=DEFAULT_PRODUCT_TREE,
) -> dict:
    metadata = {
        "doc_id": doc_id,
        "feed_id": feed_id,
        "doc_key": doc_key,
        "fetched_at": at(hours),
    }
    return {**metadata, "producttree": products, "vulnerability": entries}


def body(entries, products=DEFAULT_PRODUCT_TREE, **json_options) -> str:
    return json.dumps(
        {"ProductTree": products, "Vulnerability": entries}, **json_options
    )


def make_response(
    fetch_id, response_body, feed_id=1, doc_key="2022-Apr", hours=0, status=200
) -> dict:
    metadata = {
        "fetch_id": fetch_id,
        "feed_id": feed_id,
        "doc_key": doc_key,
        "fetched_at": at(hours),
    }
    return {**metadata, "http_status": status, "body": response_body}


def update(update_id, cve, hours, score=5.0, feed_id=1, change_type="upsert") -> dict:
    metadata = {
        "update_id": update_id,
        "feed_id": feed_id,
        "doc_key": "2022-Apr",
        "cve": cve,
    }
    timestamps = {"published_at": at(hours), "received_at": at(hours + 1)}
    return {
        **metadata,
        **timestamps,
        "change_type": change_type,
        "entry": entry(cve, score=score),
    }


def make_arrow_table(table: str, rows) -> pyarrow.Table:
    return pyarrow.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table]))


def make_input_df(spark, table: str, rows) -> DataFrame:
    """Create a DataFrame from ``rows`` with the schema of the given input table."""
    return spark.createDataFrame(make_arrow_table(table, rows), SCHEMAS[table])


def append_rows(data_dir, table: str, rows) -> None:
    """Atomically add one file to a table, as an upstream delivery would, so readers never see a partial file."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"{uuid.uuid4().hex}.parquet"
    pyarrow.parquet.write_table(
        make_arrow_table(table, rows), table_dir / f".{file_name}"
    )
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def write_tables(data_dir, **tables) -> str:
    """Write all input tables to ``data_dir``. Tables that are not provided are written empty."""
    for table in SCHEMAS:
        append_rows(data_dir, table, tables.get(table, ()))
    return str(data_dir)


def read_rows(data_dir, table: str) -> list[dict]:
    return pyarrow.parquet.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_csv_rows(folder) -> list[dict]:
    rows = []
    for file in Path(folder).glob("*.csv"):
        with file.open(encoding="utf-8", newline="") as stream:
            rows.extend(csv.DictReader(stream))
    return rows


def to_multiset(rows: DataFrame | pyarrow.Table, *columns: str) -> Counter:
    """Convert rows to a multiset of tuples, rounding floats to ten significant digits."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).toArrow()
    column_values = (
        [float(f"{v:.10g}") if isinstance(v, float) else v for v in column.to_pylist()]
        for column in rows.columns
    )
    return Counter(zip(*column_values))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def stored_rows():
    """Yield a list that records the row count of every Parquet table written within the block."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path, **options):
        original_write(writer, path, **options)
        row_counts.append(pyarrow.dataset.dataset(path).count_rows())

    with patch.object(DataFrameWriter, "parquet", write_and_count):
        yield row_counts


@contextmanager
def finished_tasks(spark):
    """Yield a list that is filled on exit with the event log metrics of every task that ended within the block."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = []
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "tasks", jvm.scala.Option.empty(), log_uri, conf
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield metrics
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "tasks").read_bytes().splitlines())
        metrics.extend(
            event["Task Metrics"]
            for event in events
            if event["Event"] == "SparkListenerTaskEnd"
        )


def run_sql(data_dir, statement: str) -> pyarrow.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


def query_shared_relations(data_dir, statement: str) -> list[tuple]:
    """Run a SQL statement against the shared CTEs and return its rows."""
    return list(
        to_multiset(run_sql(data_dir, prepend_shared_ctes(statement))).elements()
    )


def assert_matches_sql(result: DataFrame, query, data_dir) -> None:
    actual = result.toArrow()
    expected = run_sql(data_dir, get_query_sql(query))
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert to_multiset(actual) == to_multiset(expected)
