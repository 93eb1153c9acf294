"""Helpers for building small test inputs. All IDs, names and texts in the tests are synthetic."""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcast.plans.catalog import get_named_queries
from starcast.sources.schemas import INTEGER, USERS, Table
from starcast.workspace import materialize

# Disable broadcast joins and partition coalescing so small test data gets large-scale query plans.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def user(user_id: str, **fields) -> dict:
    counts = {field.name: 0 for field in USERS.fields if field.kind == INTEGER}
    optional_fields = {"elite": None, "member_since": None, "friends": None}
    return {
        "user_id": user_id,
        "average_stars": 3.0,
        **counts,
        **optional_fields,
        **fields,
    }


def business(business_id: str, **fields) -> dict:
    defaults = {"review_count": 1, "stars": 3.0, "is_open": 1, "attributes": None}
    return {"business_id": business_id, **defaults, **fields}


def tip(business_id: str, user_id: str | None = None, **fields) -> dict:
    return {
        "business_id": business_id,
        "user_id": user_id,
        "likes": 0,
        "text": "",
        **fields,
    }


def pair(user_id: str | None, business_id: str | None, stars=None) -> dict:
    stars_text = None if stars is None else str(stars)
    return {"user_id": user_id, "business_id": business_id, "stars": stars_text}


def make_arrow_table(rows: Iterable[Mapping | tuple], schema: str) -> pa.Table:
    """Build an Arrow table from dicts or tuples. Dicts without a ``line_no`` are numbered from 1."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            {"line_no": line_no, **row}
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row))
        )
        for line_no, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema: str | Table
) -> DataFrame:
    ddl = schema.schema if isinstance(schema, Table) else schema
    return spark.createDataFrame(make_arrow_table(rows, ddl), StructType.fromDDL(ddl))


def write_parquet(path: Path, rows: Iterable[Mapping | tuple], table: Table) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, table.schema), path)


def write_lines(path: Path, lines: Iterable[str | Mapping]) -> str:
    texts = [line if isinstance(line, str) else json.dumps(line) for line in lines]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{text}\n" for text in texts), encoding="utf-8")
    return str(path)


def make_raw_line(file_name: str, line: str | Mapping) -> dict:
    return {
        "file_name": file_name,
        "raw_line": line if isinstance(line, str) else json.dumps(line),
    }


def apply_column_function(
    spark: SparkSession, function, values: Iterable, sql_type: str = "string"
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = make_df(
        spark, [{"value": value} for value in values], f"line_no int, value {sql_type}"
    )
    result_col: Column = function(F.col("value"))
    return [
        row[1]
        for row in sorted(df.repartition(2).select("line_no", result_col).collect())
    ]


def open_database(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB database with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def run_queries_concurrently(
    spark: SparkSession, names: Iterable[str], data_dir: str
) -> dict[str, Future]:
    """Materialize named queries concurrently to overlap their many small jobs. Each fails independently."""
    queries = get_named_queries()
    with ThreadPoolExecutor(6) as pool:
        return {
            n: pool.submit(lambda n=n: materialize(queries[n](spark, data_dir)))
            for n in names
        }


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffle_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the number of shuffle records written."""

    def count_in_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_count = metric.get().value() if metric.isDefined() else 0
        return node_count + sum(
            count_in_subtree(children.apply(index)) for index in range(children.size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the shuffle bytes written across all of its jobs."""
    spark_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in overrides:
            spark.conf.unset(key)
