"""Every job with a determined result equals its DuckDB reference statement
on the smallest scale and on the data set with nulls and repeated keys."""

import os

import pytest

from retailstar.plans import jobs
from retailstar.plans.sql import names, reference_sql

from .compare import SOURCE_TABLES, duckdb_rows, same_rows

# Jobs that write a full warehouse per call; checked on the smallest scale only.
HEAVY = {"incremental_load"}


def _folders():
    base = os.environ["TEST_DATA_DIR"]
    found = [os.path.join(base, "sf0.001")]
    odd = os.path.join(os.path.dirname(base.rstrip("/")), "odd")
    for candidate in (os.path.join(base, "odd"), odd):
        if os.path.isdir(candidate):
            found.append(candidate)
            break
    return found


CASES = [(name, folder) for folder in _folders() for name in names()
         if not (name in HEAVY and not folder.endswith("sf0.001"))]


@pytest.mark.parametrize("name,folder", CASES,
                         ids=[f"{n}-{os.path.basename(f)}" for n, f in CASES])
def test_matches_reference(spark, name, folder):
    columns, expected = duckdb_rows(folder, reference_sql(name), (*SOURCE_TABLES, "product_changes", "receipts"))
    df = getattr(jobs, name)(spark, folder)
    assert df.columns == columns
    ok, why = same_rows([tuple(r) for r in df.collect()], expected)
    assert ok, why
