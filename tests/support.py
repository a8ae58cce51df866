"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from opslens.sources.schemas import API_RECORDS
from opslens.sources.topics import FolderSource

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

START = datetime(2024, 2, 28, 10)


def at(seconds: float) -> datetime:
    """Return the naive timestamp ``seconds`` after :data:`START`."""
    return START + timedelta(seconds=seconds)


def arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    columns = [column.split() for column in schema.split(",")]
    arrow_schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns])
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def add_parquet_file(folder: Path, schema: str, rows: Iterable[Sequence]) -> str:
    """Atomically add a Parquet file to ``folder`` and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(schema, rows), folder / "_incomplete")
    (folder / "_incomplete").rename(folder / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def api_records(lines: Iterable[str | None], first_id: int = 0) -> list[tuple]:
    """Build API log records for a single shard, with arrival times one second apart."""
    return [(n, 0, n, "host", at(n), line) for n, line in enumerate(lines, first_id)]


def api_source(
    tmp_path: Path, lines: list[str | None], first_id: int = 0
) -> FolderSource:
    """Add a file of API log lines to the ``in`` folder and return that folder as a source."""
    return FolderSource(
        add_parquet_file(tmp_path / "in", API_RECORDS, api_records(lines, first_id))
    )


class ContinuousJobRunner(ThreadPoolExecutor):
    """Run continuous jobs in background threads and stop the session's streams on exit."""

    def __init__(self, spark: SparkSession):
        super().__init__()
        self._session, self._jobs = spark, []

    def start(self, job: Callable, *args: object, **kwargs: object) -> Future:
        self._jobs.append(self.submit(job, self._session, *args, **kwargs))
        return self._jobs[-1]

    def wait_until(self, condition: Callable[[], object]) -> None:
        deadline = time.monotonic() + 120
        while not condition():
            assert not [job.result() for job in self._jobs if job.done()]
            assert time.monotonic() < deadline
            time.sleep(0.2)

    def __exit__(self, *exc_info: object) -> None:
        for query in self._session.streams.active:
            if not exc_info[0]:
                query.processAllAvailable()
        for query in self._session.streams.active:
            query.stop()
        super().__exit__(*exc_info)


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return _sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Query the Parquet tables in ``data_dir`` with DuckDB; return column names and sorted rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'"
            )
        result = connection.sql(sql)
        return list(result.columns), _sort_rows(result.fetchall())


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected_columns, expected_rows = run_sql(data_dir, sql)
    assert df.columns == expected_columns
    approx_rows = [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in expected_rows
    ]
    assert collect_sorted(df) == approx_rows


@contextmanager
def checked_ahead(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[dict[str, Future]]:
    """Run ``check`` with the parameters of every selected test that uses the calling fixture.

    Spark scheduling overhead dominates on small tables, so the checks run concurrently.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    try:
        yield {
            test.nodeid: pool.submit(check, **test.callspec.params) for test in tests
        }
    finally:
        pool.shutdown(cancel_futures=True)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        values = (
            round(value, 6) if isinstance(value, float) else value for value in row
        )
        return [(value is not None, value) for value in values]

    return sorted(rows, key=sort_key)
