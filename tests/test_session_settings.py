"""Results do not depend on the caller's ANSI mode or session time zone."""

import pytest

from retentio.plans import bi, customers
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize(
    "settings",
    [{"spark.sql.ansi.enabled": "false"}, {"spark.sql.session.timeZone": "America/Sao_Paulo"}],
    ids=["ansi_off", "sao_paulo"],
)
def test_settings_do_not_change_results(spark, sf01, settings):
    session = spark.newSession()
    for k, v in settings.items():
        session.conf.set(k, v)
    con = duck(sf01)
    assert_same_rows(customers.churn_snapshot_frame(session, sf01), con, customers.CHURN_SNAPSHOT_SQL)
    assert_same_rows(bi.daily_kpis(session, sf01), con, bi.DAILY_KPIS_SQL)
    assert_same_rows(bi.seller_pareto(session, sf01), con, bi.SELLER_PARETO_SQL)
