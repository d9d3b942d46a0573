"""Plan shape of metadata jobs: no Python in the plan and no exchange into
a single partition except above a bounded top-n."""

from __future__ import annotations

import pytest

from crawlframe.plans import reports, selection

METADATA_JOBS = [
    selection.url_exact, selection.url_domain, selection.status_filter, selection.time_range,
    selection.distinct_on, selection.distinct_on_period, selection.collapse_adjacent, selection.next_capture,
    selection.first_captures, selection.page_captures, selection.top_captures, selection.per_crawl_quota,
    reports.capture_counts, reports.content_versions_per_url, reports.capture_intervals,
    reports.shared_content_digests, reports.revisit_originals, reports.top_sites, reports.archive_coverage_compare,
    reports.capture_volume_by_month, reports.status_transitions,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", METADATA_JOBS, ids=[j.__name__ for j in METADATA_JOBS])
def test_metadata_jobs_stay_in_the_jvm(spark, root, job):
    plan = _plan(job(spark, root))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "MapInPandas" not in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            above = "\n".join(lines[max(0, i - 6):i])
            assert "TakeOrderedAndProject" in above or "Window" in above and "limit" in plan.lower(), plan
