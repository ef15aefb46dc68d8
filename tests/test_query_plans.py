"""Check physical plans for performance regressions that would only show up on large tables."""

import re
from datetime import date

import pytest

from spendcast.commands import REPORTS
from spendcast.sources.tables import load
from spendcast.store.history import latest_feature_view
from tests.compare import get_physical_plan

pytestmark = pytest.mark.usefixtures("no_broadcasts")


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_reports_avoid_cartesian_joins_and_row_at_a_time_udfs(spark, awkward, report):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython",
        get_physical_plan(report(spark, awkward)),
    )


def test_latest_feature_view_uses_partial_aggregation_before_shuffle(spark, tiny):
    plan = get_physical_plan(latest_feature_view(spark, tiny))
    assert "partial_max_by" in plan and "Window" not in plan
