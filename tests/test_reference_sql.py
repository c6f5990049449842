"""Each query against its reference SQL, run by DuckDB over the same stored tables."""

import os

import pytest

from sqlcheck import duck, same_rows
from vigilant.functions.common import OBS_END
from vigilant.operators import rules
from vigilant.plans import ( jobs, purge
                            )
from vigilant.sources.tables import load_tables

AS_OF = OBS_END
OBS = OBS_END.isoformat()

@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    return load_tables(spark, folder), duck(folder)


def test_ingest_summary_matches_sql(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    ok, a, b = same_rows(jobs.ingest_raw_tables(spark, folder, scratch), duck(folder),
                         jobs.ingest_raw_tables_sql())
    assert ok, (a, b)


def test_purge_summary_matches_sql(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    ok, a, b = same_rows(purge.purge_former_customers(load_tables(spark, folder), scratch), duck(folder),
                         purge.PURGE_FORMER_CUSTOMERS_SQL.format(as_of=OBS, keep_days=365))
    assert ok, (a, b)
