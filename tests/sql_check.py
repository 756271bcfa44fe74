"""Compare a Spark result with DuckDB SQL over the same Parquet tables.

Both sides are fetched as Arrow tables; timestamps and dates are compared as
integer microseconds and days, since decoded times can lie far beyond the
years a Python datetime can hold.
"""

from __future__ import annotations

import math
import os

import duckdb
import pyarrow as pa
import pyarrow.compute as pc

TABLES = ["device_messages", "reading_archive", "minute_stats", "query_progress", "schema_rules"]


def _plain(arr: pa.ChunkedArray | pa.Array):
    t = arr.type
    if pa.types.is_timestamp(t):
        return pc.cast(pc.cast(arr, pa.timestamp("us", tz=t.tz)), pa.int64()).to_pylist()
    if pa.types.is_date(t):
        return pc.cast(arr, pa.int32()).to_pylist()
    if pa.types.is_struct(t):
        if isinstance(arr, pa.ChunkedArray):
            arr = arr.combine_chunks()
        fields = [_plain(arr.field(i)) for i in range(t.num_fields)]
        valid = arr.is_valid().to_pylist()
        return [tuple(f[j] for f in fields) if valid[j] else None for j in range(len(arr))]
    return arr.to_pylist()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_arrow(table: pa.Table) -> list[tuple]:
    cols = [_plain(table.column(i)) for i in range(table.num_columns)]
    return [tuple(_norm(c[j]) for c in cols) for j in range(table.num_rows)]


def rows_of_spark(df) -> list[tuple]:
    return rows_of_arrow(df.toArrow())


def duckdb_result(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    table = con.sql(sql).to_arrow_table()
    if isinstance(table, pa.RecordBatchReader):
        table = table.read_all()
    return list(table.column_names), rows_of_arrow(table)


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-7, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_rows: list[tuple], expected_rows: list[tuple]) -> None:
    assert len(spark_rows) == len(expected_rows), (len(spark_rows), len(expected_rows))
    left = sorted(spark_rows, key=_key)
    right = sorted(expected_rows, key=_key)
    bad = [(a, b) for a, b in zip(left, right) if not _close(a, b)]
    assert not bad, bad[:5]


def assert_matches_sql(df, sql: str, folder: str) -> None:
    columns, rows = duckdb_result(sql, folder)
    assert list(df.columns) == columns, (df.columns, columns)
    assert_same_rows(rows_of_spark(df), rows)
