"""The analysis report and the end-to-end dump-to-report run."""

from __future__ import annotations

from postlens import jobs
from postlens.plans import report
from postlens.schema import APPLY_POST_SCHEMA_SQL, POSTS_SCHEMA_SQL, WRITE_POSTS_PARTITIONED_SQL
from tests.conftest import assert_same, rows_of_spark


def test_report_outputs_equal_the_analyses(spark, sf001, tmp_path):
    index = report.analysis_report(jobs.read_post_fields(spark, sf001), str(tmp_path / "r"))
    got = {r["name"]: (r["path"], r["rows"]) for r in index.collect()}
    assert set(got) == set(report.REPORT) | {"posts_schema"}
    for name in report.REPORT:
        path, n = got[name]
        saved = spark.read.parquet(path)
        direct = getattr(jobs, name)(spark, sf001)
        assert saved.count() == n
        assert sorted(rows_of_spark(saved), key=str) == sorted(rows_of_spark(direct), key=str)
    saved = spark.read.parquet(got["posts_schema"][0])
    assert sorted(rows_of_spark(saved)) == sorted(rows_of_spark(jobs.posts_schema(spark, sf001)))


def test_dump_to_report(spark, sf0001, tmp_path):
    index = report.dump_to_report(
        spark.read.parquet(f"{sf0001}/dump_lines.parquet"), "line_id", str(tmp_path / "e2e")
    )
    rows = {r["name"]: r["rows"] for r in index.collect()}
    assert rows["question_count"] == 1 and rows["posts_schema"] == 15
    assert spark.read.parquet(str(tmp_path / "e2e" / "posts")).count() > 0


def test_schema_queries(spark, odd):
    assert_same(jobs.apply_post_schema(spark, odd), APPLY_POST_SCHEMA_SQL, odd)
    assert_same(jobs.posts_schema(spark, odd), POSTS_SCHEMA_SQL, odd, ordered=True)
    assert_same(jobs.write_posts_partitioned(spark, odd), WRITE_POSTS_PARTITIONED_SQL, odd)
