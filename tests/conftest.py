"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from quayside.session import build_session

PROJECT_TABLES = ["campaign_messages", "subscribers_restaurants", "order_messages", "cache_entries",
                  "transactions", "currencies", "srv_wf_settings"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", "quayside-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quayside-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


def duck_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per project table of ``tables_dir``."""
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def duck_rows(con, sql: str, columns: list[str]):
    quoted = ", ".join(f'"{c}"' for c in columns)
    return con.execute(f"SELECT {quoted} FROM ({sql})").fetchall()


@pytest.fixture()
def tables_dir(tmp_path):
    """A folder for tables a test builds itself."""
    return str(tmp_path / "tables")


def write_table(spark, folder: str, name: str, rows, schema: str) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
