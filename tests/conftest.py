"""Shared fixtures: a local Spark session, DuckDB views over the test tables, and row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from ledgerlake.session import build_session

TABLES = ["blocks", "txs", "traces", "token_transfers", "pair_swaps", "pool_swaps", "pools", "erc20_tokens",
          "minute_prices", "nft_trades", "nft_transfer_events", "lending_events", "logs", "protocol_events"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="ledgerlake-tests-")
    session = build_session("local[4]", "ledgerlake-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": checkpoints})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, decimal.Decimal):
        return str(int(v)) if v == v.to_integral_value() else str(v.normalize())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalise(rows, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in rows), key=_key)


def assert_same_rows(spark_df, duck_rel, columns=None):
    """Compare a Spark result and a DuckDB result as bags of rows (doubles to 9 digits)."""
    columns = columns or spark_df.columns
    left = normalise([r.asDict() for r in spark_df.collect()], columns)
    names = [d[0] for d in duck_rel.description]
    right = normalise([dict(zip(names, r)) for r in duck_rel.fetchall()], columns)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    for a, b in zip(left, right):
        for x, y, c in zip(a, b, columns):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-12), f"{c}: {x} != {y}"
            else:
                assert x == y, f"{c}: {x!r} != {y!r}\n spark {a}\n sql   {b}"
