"""Physical-plan properties that the jobs rely on for speed at scale."""

import re

import pytest

from nxguard.plans import labelled, logs
from nxguard.plans.common import log_lines


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagged_domains_is_one_aggregate_without_joins_or_windows(spark, sf_small):
    p = plan(logs.flagged_domains_per_minute(spark, sf_small))
    assert "Join" not in p and "Window" not in p
    assert "HashAggregate" in p


def test_lines_are_split_once(spark, sf_small):
    p = plan(logs.domain_query_rate(spark, sf_small))
    assert "Generate explode(array(split(" in p
    filters = [line for line in p.splitlines() if "Filter" in line]
    assert filters and all("split(" not in f for f in filters)


def test_scans_read_only_needed_columns(spark, sf_small):
    p = plan(labelled.feature_rows(spark, sf_small))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", p)
    assert schemas and all("tld:" not in s for s in schemas)


def test_approximate_spaces_use_mergeable_sketches(spark, sf_small):
    p = plan(logs.level_spaces_approx(spark, sf_small))
    assert "hll_sketch_agg" in p
    assert "count(distinct" not in p.lower()


@pytest.mark.parametrize("job", [logs.level_spaces, logs.level_spaces_approx])
def test_jobs_by_level_deal_lines_into_tasks_by_number(spark, sf_small, monkeypatch, job):
    monkeypatch.setattr(logs, "LINES_PER_TASK", 100)
    tasks = -(-log_lines(spark, sf_small).count() // 100)
    p = plan(job(spark, sf_small))
    assert tasks > 8
    assert re.search(rf"hashpartitioning\(log_file#\d+, line_no#\d+L?, {tasks}\), REPARTITION_BY_NUM", p)
