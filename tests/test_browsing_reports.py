"""Reports that set browsing against orders, compared with their reference SQL."""

import pytest

from tourlens import jobs
from tourlens.plans import preference_sql as ref

from .conftest import assert_same

CASES = [
    (jobs.preference_by_order_status, ref.PREFERENCE_BY_ORDER_STATUS_SQL),
    (jobs.browsed_bought_lift, ref.BROWSED_BOUGHT_LIFT_SQL),
    (jobs.view_to_order_conversion_by_lag, ref.CONVERSION_BY_LAG_SQL),
    (jobs.fraud_user_view_profile, ref.FRAUD_USER_VIEWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), tables, sql)
