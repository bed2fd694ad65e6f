"""Physical plans: where Python runs and where windows have no partition.

Python may evaluate only in the user-function queries and in correlation
(numpy over Arrow batches), never row by row; a window without a partition
is allowed only over the per-period report rows, which the calendar bounds,
over per-partition offset tables (one row per range partition) and over the
k rows of a top-k.
"""

from __future__ import annotations

import importlib
import re

import pytest

JOB_MODULES = {m: importlib.import_module(f"tessera.jobs.{m}")
               for m in ("rental", "reports", "houses", "churn")}
ARROW_PYTHON = {"apply_rows_user_function", "apply_groups_user_function",
                "house_correlation_matrix", "price_correlation_with_target"}
PERIOD_WINDOWS = {"report_daily", "report_monthly", "report_yearly"}
# A window spec whose first argument is an ordering or the frame has no partition.
UNPARTITIONED = re.compile(
    r"windowspecdefinition\((?:[^,()]+ (?:ASC|DESC) NULLS (?:FIRST|LAST)|specifiedwindowframe)")
WRITERS = {"report_daily", "report_monthly", "report_yearly", "houses_ingest",
           "subscribers_ingest"}


def _jobs():
    for module in JOB_MODULES.values():
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "")
                    == module.__name__ and name not in WRITERS):
                yield name, fn


@pytest.mark.parametrize("name,job", sorted(_jobs()))
def test_python_and_window_placement(spark, small_dir, name, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan
    uses_arrow = any(op in plan for op in ("ArrowEvalPython", "MapInPandas",
                                             "FlatMapGroupsInPandas"))
    assert uses_arrow == (name in ARROW_PYTHON)
    if name not in PERIOD_WINDOWS:
        unbounded = _unbounded_windows(plan)
        assert not unbounded, unbounded[0][:200]


def _unbounded_windows(plan: str) -> list[str]:
    """Unpartitioned windows whose input has no proven bound.

    Bounded inputs: offsets with one row per range partition (ordered by
    ``_pid``) and the output of a take-ordered or limit just below.
    """
    lines = plan.split("\n")
    found = []
    for i, line in enumerate(lines):
        match = UNPARTITIONED.search(line)
        if not match or match.group(0).startswith("windowspecdefinition(_pid"):
            continue
        below = "\n".join(lines[i + 1:i + 5])
        if "TakeOrderedAndProject" in below or "Limit" in below:
            continue
        found.append(line.strip())
    return found


def test_period_reports_use_one_window_over_period_rows(spark, small_dir):
    from tessera.plans import reports
    from tessera.sources.readers import TableSet

    t = TableSet(spark, small_dir)
    plan = reports.daily_report(t.rental, t.payment, t.renter, t.address) \
        ._jdf.queryExecution().executedPlan().toString()
    assert UNPARTITIONED.findall(plan)
