"""Calendar jobs agree with plain SQL (window running sums, ISO functions) on DuckDB."""

import pytest

from ledgerlens.plans import calendar_jobs as J

CASES = {
    "date_spine": J.DATE_SPINE_SQL,
    "calendar_year_quarter": J.CALENDAR_YEAR_QUARTER_SQL,
    "calendar_month": J.CALENDAR_MONTH_SQL,
    "calendar_iso_week": J.CALENDAR_ISO_WEEK_SQL,
    "calendar_day": J.CALENDAR_DAY_SQL,
    "business_days": J.BUSINESS_DAYS_SQL,
    "calendar_iso_year_quarter": J.CALENDAR_ISO_YEAR_QUARTER_SQL,
    "fiscal_periods": J.FISCAL_PERIODS_SQL,
    "fiscal_weeks": J.FISCAL_WEEKS_SQL,
    "current_period_flags": J.CURRENT_PERIOD_FLAGS_SQL,
    "prior_ytd_flag": J.PRIOR_YTD_FLAG_SQL,
    "prior_fiscal_ytd_flag": J.PRIOR_FISCAL_YTD_FLAG_SQL,
    "network_days": J.NETWORK_DAYS_SQL,
    "reporting_dates": J.REPORTING_DATES_SQL,
    "has_actuals": J.HAS_ACTUALS_SQL,
    "full_calendar": J.FULL_CALENDAR_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, name, folder):
    from tests.sqlcheck import check

    base = request.getfixturevalue(folder)
    check(getattr(J, name)(spark, base), CASES[name], base)
