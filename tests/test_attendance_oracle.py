import pytest

from clinicflow.operators import attendance as a
from tests.oracle import assert_same, duck

CASES = [
    (a.run_attendance_quality, a.ATTENDANCE_QUALITY_SQL),
    (a.run_no_show_inflation, a.NO_SHOW_INFLATION_SQL),
    (a.run_lapsed_patients, a.LAPSED_PATIENTS_SQL),
    (a.run_patient_visits, a.PATIENT_VISITS_SQL),
    (a.run_payout_by_appointment, a.PAYOUT_BY_APPOINTMENT_SQL),
    (a.run_production_summary, a.PRODUCTION_SUMMARY_SQL),
    (a.run_daily_production, a.DAILY_PRODUCTION_SQL),
    (a.run_no_show_by_lead_time, a.NO_SHOW_BY_LEAD_TIME_SQL),
    (a.run_patient_timeline, a.PATIENT_TIMELINE_SQL),
    (a.run_booking_history_checks, a.BOOKING_HISTORY_CHECKS_SQL),
    (a.run_preclose_exceptions, a.PRECLOSE_EXCEPTIONS_SQL),
    (a.run_day_agenda, a.DAY_AGENDA_SQL),
    (a.run_reception_kpis, a.RECEPTION_KPIS_SQL),
    (a.run_active_agendas, a.ACTIVE_AGENDAS_SQL),
    (a.run_surgery_board, a.SURGERY_BOARD_SQL),
    (a.run_surgery_kpis, a.SURGERY_KPIS_SQL),
    (a.run_freeze_payouts, a.FREEZE_PAYOUTS_SQL),
    (a.run_register_visits, a.REGISTER_VISITS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, run, sql):
    base = request.getfixturevalue(folder)
    assert_same(run(spark, base), duck(base), sql)
