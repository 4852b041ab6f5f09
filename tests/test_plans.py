"""Plan shape: no cartesian joins, rule columns stay in the JVM, results independent of partitioning."""

import re

import pytest

from leadmill.plans import dashboard as D, import_jobs as IJ, intake_jobs as J, lifecycle_jobs as LJ

JOBS = [J.json_lead_intake, J.priority_worklist, J.dedup_reject, LJ.lead_command_apply, LJ.apply_assignment,
        D.kpis_per_agent, D.analytics_overview, D.lead_feed, D.daily_report, IJ.csv_lead_import]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cartesian_or_nested_loop_join(spark, root, job):
    plan = plan_of(job(spark, root))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_rule_columns_have_no_python(spark, root):
    for job in (J.lead_text_signals, J.draft_outreach, J.validate_leads, IJ.feed_items):
        plan = plan_of(job(spark, root))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, root):
    plan = plan_of(D.lead_kpis(spark, root))
    assert "context" not in plan and "explanation" not in plan


@pytest.mark.parametrize("job", [J.dedup_reject, LJ.apply_status, D.lead_feed], ids=lambda j: j.__name__)
def test_results_do_not_depend_on_partitioning(spark, root, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = job(spark, root).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = job(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))


def test_prefix_sum_runs_over_ranges(spark):
    import pyspark.sql.functions as F
    from leadmill.operators import ordering

    rows = [(i, (i * 7) % 5) for i in range(200)]
    df = spark.createDataFrame(rows, "k long, v long")
    got = {r["k"]: r["p"] for r in ordering.exclusive_prefix_sum(df, [F.col("k")], "v", "p", 7).collect()}
    running = 0
    for k, v in rows:
        assert got[k] == running
        running += v


@pytest.mark.parametrize("job", [LJ.apply_approval, LJ.close_tasks, LJ.reschedule_tasks, LJ.apply_attachments], ids=lambda j: j.__name__)
def test_commands_are_summed_up_before_they_meet_by_target(spark, root, job):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = plan_of(job(spark, root)).splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    steps = [line for line in plan if "Aggregate(" in line or "Exchange" in line]
    folds = [i for i, line in enumerate(steps) if re.search(r"keys?=\[(target_id|lead_id)#", line) and "partial_" not in line]
    assert folds and all("Exchange" in steps[i + 1] and "partial_" in steps[i + 2] for i in folds)
