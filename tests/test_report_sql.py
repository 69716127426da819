"""Star schema and dashboard measures agree with plain SQL on DuckDB."""

import pytest

from ledgerlens.plans import report_jobs as J

CASES = {
    "total_value": J.TOTAL_VALUE_SQL,
    "actual_vs_forecast": J.ACTUAL_VS_FORECAST_SQL,
    "prior_year": J.PRIOR_YEAR_SQL,
    "completed_years": J.COMPLETED_YEARS_SQL,
    "previous_years": J.PREVIOUS_YEARS_SQL,
    "year_basis": J.YEAR_BASIS_SQL,
    "kpi_overview": J.KPI_OVERVIEW_SQL,
    "kpi_variance": J.KPI_VARIANCE_SQL,
    "measures_by_level": J.MEASURES_BY_LEVEL_SQL,
    "monthly_trend": J.MONTHLY_TREND_SQL,
    "component_drilldown": J.COMPONENT_DRILLDOWN_SQL,
    "actuals_span": J.ACTUALS_SPAN_SQL,
    "series_dimension": J.SERIES_DIMENSION_SQL,
    "fact_table": J.FACT_TABLE_SQL,
    "display_sort_keys": J.DISPLAY_SORT_KEYS_SQL,
    "dimension_key_check": J.DIMENSION_KEY_CHECK_SQL,
    "actuals_exist": J.ACTUALS_EXIST_SQL,
    "star_join": J.STAR_JOIN_SQL,
    "selection_labels": J.SELECTION_LABELS_SQL,
    "display_order": J.DISPLAY_ORDER_SQL,
    "refresh_audit": J.REFRESH_AUDIT_SQL,
    "fiscal_week_totals": J.FISCAL_WEEK_TOTALS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, name, folder):
    from tests.sqlcheck import check

    base = request.getfixturevalue(folder)
    check(getattr(J, name)(spark, base), CASES[name], base)
