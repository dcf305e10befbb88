"""The stacked report tables hold what each report returns by itself."""

import pytest

from citypulse.plans import records, report_set, reports
from row_checks import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def stacked(spark, small_tables):
    return report_set.report_tables_all(spark, small_tables).cache()


@pytest.mark.parametrize(
    "job", [records.cases_trend, reports.ridership_yoy, reports.ridership_weekday_profile, reports.taxi_vs_cases, reports.passengers_yoy]
)
def test_values_equal_the_single_report(spark, small_tables, stacked, job):
    want = report_set.stacked(job(spark, small_tables), job.__name__)
    assert_same_rows(rows_of(stacked.where(stacked.report == job.__name__)), rows_of(want))


def test_all_reports_are_there_once(stacked):
    assert stacked.select("report").distinct().count() == 12
    assert stacked.groupBy("report", "item", "series").count().where("count > 1").count() == 0
