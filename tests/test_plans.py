"""Plan shape: pushed filters, pruned columns, one scan, no Python in the hot path."""

from mailpulse.plans import jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_bounce_metrics_single_scan_without_expand(spark, sf_small):
    plan = plan_text(jobs.bounce_metrics(spark, sf_small))
    assert "Expand" not in plan
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "mail_events" in line]
    assert len(scans) == 1
    assert "PushedFilters: [In(name, [email.bounce,email.sent]), IsNotNull(email_id)]" in scans[0]
    assert "ReadSchema: struct<name:string,email_id:string,timestamp:timestamp>" in scans[0]


def test_core_jobs_have_no_python_udfs(spark, sf_small):
    for job in (jobs.bounce_metrics, jobs.project_bounce_metrics, jobs.alert_report, jobs.monitor_runs_replay,
                jobs.folded_polls, jobs.merge_update_matched):
        plan = plan_text(job(spark, sf_small))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__
