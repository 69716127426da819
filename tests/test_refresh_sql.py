"""Jobs that refresh stored tables end with what plain SQL makes of all rows at once."""

import pytest

from ledgerlens.plans import incremental as I
from ledgerlens.plans import model_jobs as J
from tests.sqlcheck import check


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (J.csv_model_refresh, J.CSV_MODEL_REFRESH_SQL),
    (I.forecast_incremental_merge, I.FORECAST_INCREMENTAL_MERGE_SQL),
    (I.model_incremental_refresh, I.MODEL_INCREMENTAL_REFRESH_SQL),
])
def test_matches_sql(spark, request, job, sql, folder):
    base = request.getfixturevalue(folder)
    check(job(spark, base), sql, base)


def test_any_watermark_and_a_second_run_give_the_same_model(spark, odd, tmp_path):
    rows = lambda df: sorted(map(str, df.collect()))
    folder = str(tmp_path / "model")
    first = rows(I.model_incremental_refresh(spark, odd, "2023-03-01T00:00:00Z", folder=folder))
    assert rows(I.model_incremental_refresh(spark, odd, folder=folder)) == first
    assert rows(I.model_incremental_refresh(spark, odd, "2020-01-01T00:00:00Z")) == first
