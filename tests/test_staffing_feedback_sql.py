"""Staffing and survey reports, compared with the SQL that states their results, run in DuckDB."""

import pytest

from tessera.plans import feedback, staffing
from tests.compare import assert_same_rows, duckdb_result

PAIRS = {
    "staffing_current_plan": (staffing.staffing_current_plan, staffing.STAFFING_CURRENT_PLAN_SQL),
    "staffing_hours_long": (staffing.staffing_hours_long, staffing.STAFFING_HOURS_LONG_SQL),
    "staffing_stack": (staffing.staffing_stack, staffing.STAFFING_STACK_SQL),
    "covers_per_staff_hour": (staffing.covers_per_staff_hour, staffing.COVERS_PER_STAFF_HOUR_SQL),
    "feedback_reset_index": (feedback.feedback_reset_index, feedback.FEEDBACK_RESET_INDEX_SQL),
    "feedback_scores_wide": (feedback.feedback_scores_wide, feedback.FEEDBACK_SCORES_WIDE_SQL),
    "feedback_latest_wide": (feedback.feedback_latest_wide, feedback.FEEDBACK_LATEST_WIDE_SQL),
    "region_question_unstack": (feedback.region_question_unstack, feedback.REGION_QUESTION_UNSTACK_SQL),
    "bills_feedback_indicator": (feedback.bills_feedback_indicator, feedback.BILLS_FEEDBACK_INDICATOR_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, scale):
    job, sql = PAIRS[name]
    data_dir = f"{data_root}/{scale}"
    assert_same_rows(job(spark, data_dir), duckdb_result(data_dir, sql))
