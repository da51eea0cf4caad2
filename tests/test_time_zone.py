"""Day boundaries are UTC whatever the session time zone."""

from __future__ import annotations

import pytest

from fareband import sql as reference_sql
from fareband.plans import jobs
from tests.compare import assert_same, duck_result


@pytest.mark.parametrize("name", ["late_snapshot_report", "load_by_lead_time", "departure_price_history",
                                  "departure_date_parse_profile"])
def test_results_do_not_depend_on_the_session_time_zone(spark, sf01, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = getattr(jobs, name)(spark, sf01)
        cols = [c for c, t in df.dtypes if t != "timestamp"]
        assert_same(df.select(*cols), duck_result(sf01, reference_sql.load(name))[cols])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
