"""Publishing versions of the legacy mirror."""

import datetime as dt

import pytest

from clinicflow.operators import legacy
from tests.oracle import table


def test_readers_see_finished_versions_only(spark, tmp_path):
    """Made-up schedule rows: one booking, then two; a third version fails while its bookings are written."""
    day, pointer = dt.datetime(2026, 3, 2, 9), str(tmp_path / "published")
    rows = [dict(id=1, id_medico=7, dt_agenda=day), dict(id=2, id_medico=7, id_paciente=5, nome="Ana", dt_agenda=day),
            dict(id=3, id_medico=8, id_paciente=5, nome="Ana Lima", dt_agenda=day + dt.timedelta(days=40))]
    for n in (2, 3):
        version = legacy.write_legacy_mirror(spark, table(spark, "agenda_legado", rows[:n]), day, str(tmp_path / f"v{n}"))
        before = legacy.current_mirror(spark, pointer).count() if n == 3 else None
        legacy.publish_mirror(spark, version, pointer)
        assert before in (None, 2) and legacy.current_mirror(spark, pointer).count() == n
    assert spark.read.parquet(f"{version}/pacientes").collect() == [(5, "Ana Lima")]
    assert sorted(r.id for r in spark.read.parquet(f"{version}/medicos").collect()) == [7, 8]
    (tmp_path / "v4" / "agendamentos").mkdir(parents=True)
    with pytest.raises(Exception, match="already exists"):
        legacy.write_legacy_mirror(spark, table(spark, "agenda_legado", rows), day, str(tmp_path / "v4"))
    assert legacy.current_mirror(spark, pointer).count() == 3
