"""Every job with reference SQL returns the same rows as that SQL in DuckDB."""

import os

import pytest

from storepulse import jobs
from storepulse.checks import reference_sql, reference_sql_names
from tests.compare import assert_same_rows, duckdb_rows

FOLDERS = ["sf0.001", "odd"]

# Window columns computed independently: between exact repeated rows each may
# take its tied values in a different order, so each is compared on its own.
INDEPENDENT = {"window_analytics": ["revenue_rank", "running_revenue", "revenue_quartile",
                                    "prev_revenue"]}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    df = getattr(jobs, name)(spark, path)
    rows = df.collect()
    sql_names, sql_rows = duckdb_rows(path, reference_sql(name))
    separate = INDEPENDENT.get(name)
    if not separate:
        assert_same_rows(df.columns, rows, sql_names, sql_rows, f"{name}@{folder}")
        return
    base = [i for i, c in enumerate(df.columns) if c not in separate]
    for col in separate:
        keep = base + [df.columns.index(col)]
        assert_same_rows([df.columns[i] for i in keep], [tuple(r[i] for i in keep) for r in rows],
                         [sql_names[i] for i in keep], [tuple(r[i] for i in keep) for r in sql_rows],
                         f"{name}.{col}@{folder}")
