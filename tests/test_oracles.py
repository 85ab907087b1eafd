"""Queries with a plain-SQL statement, compared with DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pandas as pd
import pytest

from tests.conftest import table_dir
from tracefold.plans import core
from tracefold.plans.oracles import ORACLE_SQL

TABLES = ["span_messages", "consumer_commits", "stored_traces", "span_detail_store"]


def _duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_dir(folder)}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            s = out[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif pd.api.types.is_float_dtype(out[c]):
            out[c] = out[c].round(9)
        elif pd.api.types.is_integer_dtype(out[c]):
            out[c] = out[c].astype("int64")
    out = out.astype(object).where(out.notna(), None)
    return out.sort_values(list(out.columns)).reset_index(drop=True)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_sql(spark, folder, name):
    got = getattr(core, name)(spark, table_dir(folder)).toPandas()
    want = _duck(folder, ORACLE_SQL[name])
    want = want[list(got.columns)]
    pd.testing.assert_frame_equal(_norm(got), _norm(want), check_dtype=False)
