"""Event times near the ends of what a timestamp holds must not stop any job over the topic."""

import inspect

import pyarrow.parquet as pq
import pytest

from telemetra.functions.codec import MESSAGE_SCHEMA
from telemetra.plans import topic_jobs
from telemetra.sources import tables
from tests.conftest import sf_dir
from tests.sql_check import rows_of_spark
from tests.test_upkeep import record

FAR = [-9.2233720368e12, -9.2e12, 0, 1.7e9, 9.2e12, 9.2233720368e12, 9.3e12]

JOBS = [job for name, job in inspect.getmembers(topic_jobs, inspect.isfunction)
        if job.__module__ == topic_jobs.__name__ and not name.startswith("_")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("far"))
    records = [record(i, timestamp=time, temperature=1, event_duration=i, status=status)
               for i, (time, status) in enumerate((time, status) for time in FAR for status in ("ok", "error"))]
    pq.write_table(spark.createDataFrame(records, MESSAGE_SCHEMA).toArrow(), f"{path}/device_messages.parquet")
    tables.schema_rules(spark, sf_dir("odd")).write.parquet(f"{path}/schema_rules.parquet")
    return path


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_runs(spark, folder, job):
    rows_of_spark(job(spark, folder))
