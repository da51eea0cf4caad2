"""Each job with a reference SQL statement returns the same rows as DuckDB running it.

Runs on the sf0.01 tables and on the odd copy, which has NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from fareband import sql as reference_sql
from fareband.plans import jobs
from tests.compare import assert_same, duck_result

NAMES = reference_sql.available()
#: Jobs that read what another job has stored.
AFTER = {"flag_stage": jobs.match_stage}


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_job_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    expected = duck_result(data_dir, reference_sql.load(name))
    if name in AFTER:
        AFTER[name](spark, data_dir)
    assert_same(getattr(jobs, name)(spark, data_dir), expected)
