import pytest

from clinicflow.operators import authorizations as au
from clinicflow.operators import legacy as lg
from tests.oracle import assert_same, duck

CASES = [
    (au.run_pending_requests, au.PENDING_REQUESTS_SQL),
    (au.run_referral_worklist, au.REFERRAL_WORKLIST_SQL),
    (au.run_authorization_balance, au.AUTHORIZATION_BALANCE_SQL),
    (au.run_authorization_divergence, au.AUTHORIZATION_DIVERGENCE_SQL),
    (au.run_refresh_authorizations, au.REFRESH_AUTHORIZATIONS_SQL),
    (au.run_expire_request_authorizations, au.EXPIRE_REQUEST_AUTHORIZATIONS_SQL),
    (au.run_prepare_requests, au.PREPARE_REQUESTS_SQL),
    (au.run_nightly_authorization_refresh, au.NIGHTLY_AUTHORIZATION_REFRESH_SQL),
    (lg.run_legacy_weekly_pattern, lg.LEGACY_WEEKLY_PATTERN_SQL),
    (lg.run_legacy_daily_occupancy, lg.LEGACY_DAILY_OCCUPANCY_SQL),
    (lg.run_legacy_lead_time, lg.LEGACY_LEAD_TIME_SQL),
    (lg.run_legacy_stairs_demand, lg.LEGACY_STAIRS_DEMAND_SQL),
    (lg.run_profile_legacy_codes, lg.PROFILE_LEGACY_CODES_SQL),
    (lg.run_detect_extra_slots, lg.DETECT_EXTRA_SLOTS_SQL),
    (lg.run_reconcile_counts, lg.RECONCILE_COUNTS_SQL),
    (lg.run_legacy_daily_mirror, lg.LEGACY_DAILY_MIRROR_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, run, sql):
    base = request.getfixturevalue(folder)
    assert_same(run(spark, base), duck(base), sql)
