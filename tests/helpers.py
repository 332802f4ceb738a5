"""Helpers shared by the tests: DuckDB reference runs and frame comparison."""

from __future__ import annotations

TABLES = ["market_raw", "market_updates", "indicator_raw", "production_lines", "market_events", "run_log"]


def duck(folder: str, sql: str):
    """Run reference SQL in DuckDB over the landed tables of ``folder``."""
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _places(v: float) -> int:
    text = repr(float(v))
    return len(text.split(".")[1]) if "." in text and "e" not in text else 99


def assert_frames_match(spark_df, expected, keys: list[str]) -> None:
    """Same rows by key; doubles equal to 1e-9, or within one unit of a rounded last place (ties)."""
    import numpy as np
    import pandas as pd

    got = spark_df.toPandas()
    assert len(got) == len(expected), (len(got), len(expected))
    exp = expected[list(got.columns)]
    got = got.sort_values(keys, na_position="first").reset_index(drop=True)
    exp = exp.sort_values(keys, na_position="first").reset_index(drop=True)
    for c in got.columns:
        a, b = got[c], exp[c]
        if a.dtype.kind in "fc" or b.dtype.kind in "fc" or a.dtype == object and len(a.dropna()) and hasattr(a.dropna().iloc[0], "as_tuple"):
            x = pd.to_numeric(a, errors="coerce").astype(float).to_numpy()
            y = pd.to_numeric(b, errors="coerce").astype(float).to_numpy()
            same = np.isclose(x, y, rtol=1e-9, atol=1e-9, equal_nan=True)
            for i in np.where(~same)[0]:
                d = _places(x[i])
                assert d <= 4 and abs(x[i] - y[i]) <= 1.01 * 10 ** -d, (c, got.iloc[i].to_dict(), y[i])
        else:
            sa = a.astype(str).where(a.notna(), None)
            sb = b.astype(str).where(b.notna(), None)
            mism = [(i, sa[i], sb[i]) for i in range(len(sa)) if sa[i] != sb[i]]
            assert not mism, (c, mism[:5])
