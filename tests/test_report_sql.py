"""Spark jobs against the SQL statements of what they compute, run by DuckDB over the same tables."""

import pytest

from clipstats.plans import pipeline, report_sql, reports, streams

from compare import diff, duckdb_rows, spark_rows
from helpers import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(report_sql.BY_QUERY))
def test_matches_report_sql(spark, name, scale):
    folder = data_dir(scale)
    jobs = {"extract_and_land_run": pipeline.extract_and_land_run_job}
    job = jobs.get(name) or getattr(reports, name, None) or getattr(pipeline, name, None) or getattr(streams, name)
    got = spark_rows(job(spark, folder))
    want = duckdb_rows(folder, report_sql.BY_QUERY[name])
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, f"spark-only {only_spark}\nsql-only {only_sql}"
