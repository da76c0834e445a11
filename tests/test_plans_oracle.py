import os

import pytest

from clinicflow.plans import capacity_dashboard as cd
from clinicflow.plans import conform_snapshot as cs
from tests.oracle import assert_same, duck

CASES = [
    (cd.run_capacity_dashboard, cd.CAPACITY_DASHBOARD_SQL),
    (cs.run_conform_snapshot, cs.CONFORM_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, run, sql):
    base = request.getfixturevalue(folder)
    assert_same(run(spark, base), duck(base), sql)


def test_dashboard_writes_every_output(spark, sf_dir, tmp_path):
    paths = cd.capacity_dashboard(spark, sf_dir, str(tmp_path / "dash"))
    for name in cd.OUTPUTS:
        assert os.path.exists(os.path.join(paths[name], "_SUCCESS"))
    assert spark.read.parquet(paths["ranking"]).count() <= 40


def test_snapshot_rerun_writes_same_counts(spark, odd_dir, tmp_path):
    a = sorted(cs.conform_snapshot(spark, odd_dir, str(tmp_path / "a")).collect())
    b = sorted(cs.conform_snapshot(spark, odd_dir, str(tmp_path / "b")).collect())
    assert a == b
