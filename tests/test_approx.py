"""The approximate profiles stay inside their stated error against exact counts."""

from __future__ import annotations

import duckdb

from aerowx.plans import profile_jobs
from conftest import data_dir


def _con(folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW f AS SELECT * FROM read_parquet('{folder}/flights_raw.parquet')")
    return con


def test_approx_quantile_rank_error_within_one_percent(spark):
    folder = data_dir("odd")
    con = _con(folder)
    for r in profile_jobs.approx_delay_quantiles(spark, folder).collect():
        c, p, v = r["column_name"], r["p"], r["value"]
        n, below, upto = con.execute(
            f"SELECT count({c}), count(*) FILTER (WHERE {c} < ?), count(*) FILTER (WHERE {c} <= ?) FROM f",
            [v, v]).fetchone()
        lo, hi = p * n - 0.01 * n, p * n + 0.01 * n
        assert below + 1 <= hi and upto >= lo, (c, p, v)


def test_approx_distinct_within_five_percent(spark):
    folder = data_dir("odd")
    con = _con(folder)
    got = {r["column_name"]: r["estimate"] for r in profile_jobs.approx_distinct_profile(spark, folder).collect()}
    for c, est in got.items():
        if c == "route":
            exact = con.execute("SELECT count(*) FROM (SELECT DISTINCT origin, dest FROM f "
                                "WHERE origin IS NOT NULL AND dest IS NOT NULL)").fetchone()[0]
        else:
            exact = con.execute(f"SELECT count(DISTINCT {c}) FROM f").fetchone()[0]
        assert abs(est - exact) <= 0.05 * exact, (c, est, exact)
