import pytest

from clinicflow.operators import contacts as c
from tests.oracle import assert_same, duck

CASES = [
    (c.run_normalize_contacts, c.NORMALIZE_CONTACTS_SQL),
    (c.run_suggest_patients, c.SUGGEST_PATIENTS_SQL),
    (c.run_search_patients, c.SEARCH_PATIENTS_SQL),
    (c.run_unidentified_conversations, c.UNIDENTIFIED_CONVERSATIONS_SQL),
    (c.run_validate_tax_ids, c.VALIDATE_TAX_IDS_SQL),
    (c.run_render_confirmations, c.RENDER_CONFIRMATIONS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, run, sql):
    base = request.getfixturevalue(folder)
    assert_same(run(spark, base), duck(base), sql)
