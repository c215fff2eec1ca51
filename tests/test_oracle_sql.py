"""Every job that has a SQL statement returns exactly what DuckDB computes from it."""

import duckdb
import pytest

from plyframe.oracle import load_all
from plyframe.plans import jobs
from plyframe.sources.tables import table_path

from compare import assert_same
from conftest import data_root


TABLES = ["games", "players", "archive_index", "archive_payloads", "ply_scores"]
STATEMENTS = load_all()


def duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(root, t)}')")
    return con


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, name, sf):
    root = data_root(sf)
    job = getattr(jobs, f"{name}_job")
    expected = duck(root).execute(STATEMENTS[name]).df()
    assert_same(job(spark, root), expected)
