import pytest

from clinicflow.operators import capacity as c
from tests.oracle import assert_same, duck

CASES = [
    (c.run_block_slots, c.BLOCK_SLOTS_SQL),
    (c.run_installed_capacity, c.INSTALLED_CAPACITY_SQL),
    (c.run_capacity_funnel, c.CAPACITY_FUNNEL_SQL),
    (c.run_capacity_by_type, c.CAPACITY_BY_TYPE_SQL),
    (c.run_capacity_by_room, c.CAPACITY_BY_ROOM_SQL),
    (c.run_occupancy_ranking, c.OCCUPANCY_RANKING_SQL),
    (c.run_occupancy_alerts, c.OCCUPANCY_ALERTS_SQL),
    (c.run_block_capacity, c.BLOCK_CAPACITY_SQL),
    (c.run_slot_availability, c.SLOT_AVAILABILITY_SQL),
    (c.run_agendas_without_release, c.AGENDAS_WITHOUT_RELEASE_SQL),
    (c.run_planning_gaps, c.PLANNING_GAPS_SQL),
    (c.run_weekly_grid, c.WEEKLY_GRID_SQL),
    (c.run_weekly_kpis, c.WEEKLY_KPIS_SQL),
    (c.run_doctor_double_booking, c.DOCTOR_DOUBLE_BOOKING_SQL),
    (c.run_room_free_intervals, c.ROOM_FREE_INTERVALS_SQL),
    (c.run_exam_room_load, c.EXAM_ROOM_LOAD_SQL),
    (c.run_backfill_block_agendas, c.BACKFILL_BLOCK_AGENDAS_SQL),
    (c.run_weekly_demand_by_agenda, c.WEEKLY_DEMAND_BY_AGENDA_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, run, sql):
    base = request.getfixturevalue(folder)
    assert_same(run(spark, base), duck(base), sql)
