"""Physical plan properties of the main jobs."""

import numpy as np

from clickstrata.operators import features as feat
from clickstrata.operators.hits import section_hits
from clickstrata.plans import analysis
from clickstrata.plans.analysis import AnalysisOptions
from conftest import line, log_frame


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def small_lines(spark):
    hosts = {"a": ["/x/1", "/x/2", "/y/1"], "b": ["/y/2", "/y/3"], "c": ["/z/1"] * 7}
    return log_frame(spark, [line(h, u) for h, urls in hosts.items() for u in urls])


def test_counts_use_two_hash_shuffles_and_no_python(spark):
    plan = plan_of(feat.host_section_counts(section_hits(small_lines(spark))))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "SortAggregate" not in plan
    assert "Python" not in plan and "ArrowEvalPython" not in plan


def test_stored_reports_prune_and_push_down(spark, scratch):
    analysis.analyze_log(spark, small_lines(spark), scratch, "table_3", AnalysisOptions())
    report = analysis.stored_section_report(spark, scratch, "table_3", 5)
    assert "PushedFilters: [IsNotNull(hits), GreaterThan(hits,5)]" in plan_of(report)
    members = analysis.read_members(spark, scratch, "table_3", 2)
    assert "PartitionFilters: [isnotnull(cluster_id" in plan_of(members)


def test_no_cross_joins_in_the_whole_run(spark, scratch):
    report = analysis.analyze_log(spark, small_lines(spark), scratch, "table_4", AnalysisOptions())
    plan = plan_of(report)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
