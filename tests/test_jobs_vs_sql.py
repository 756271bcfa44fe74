"""Every job that has reference SQL returns the same rows as DuckDB over the same tables.

Run on the small copy of the tables that holds NULLs, repeated rows and
repeated keys; jobs that write one folder per device-minute run on the
smallest scale instead, to keep the suite quick.
"""

import pytest

from telemetra.plans import archive_jobs
from tests.conftest import sf_dir
from tests.sql_check import assert_matches_sql


def test_busy_days_exist_at_moderate_scale(spark):
    folder = sf_dir("sf0.01")
    df = archive_jobs.busy_device_days(spark, folder)
    assert df.count() > 0
    assert_matches_sql(df, archive_jobs.BUSY_DEVICE_DAYS_SQL, folder)
