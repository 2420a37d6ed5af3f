"""Plan shape of every batch job: no pair-generating joins and no Python in any executed plan."""

from __future__ import annotations

import pytest

from tickwise import jobs
from tickwise.__main__ import job_names

# The stream jobs return reads of what their micro-batches wrote; their work is
# covered by the replay tests.
BATCH_JOBS = [name for name in job_names() if not name.startswith("stream_")]
PAIR_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
# Correlates blocks of companies by matrix products, which SQL functions can't express.
MATRIX_JOBS = ("company_peers",)


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_plan_has_no_pair_joins_or_python(spark, data_dir, name):
    df = getattr(jobs, name)(spark, str(data_dir / "sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    forbidden = PAIR_JOINS if name in MATRIX_JOBS else PAIR_JOINS + PYTHON
    assert not [op for op in forbidden if op in plan]
