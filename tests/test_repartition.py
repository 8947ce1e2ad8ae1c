"""Whole jobs give identical results however the input is partitioned."""

import pytest

from retentio.operators import bi
from retentio.operators import features as feat
from retentio.operators import rfm as R
from retentio.operators.staging import stage_orders
from retentio.sources.tables import read_order_items, read_orders


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.mark.parametrize("parts", [1, 13])
def test_jobs_ignore_partitioning(spark, odd, parts):
    orders = stage_orders(read_orders(spark, odd))
    shuffled = orders.repartition(parts)
    items = read_order_items(spark, odd)
    raw = read_orders(spark, odd)
    assert _rows(feat.churn_snapshot(orders)) == _rows(feat.churn_snapshot(shuffled))
    assert _rows(R.score_rfm(R.rfm(orders), "ntile")) == _rows(R.score_rfm(R.rfm(shuffled), "ntile"))
    assert _rows(bi.clv_proxy(orders)) == _rows(bi.clv_proxy(shuffled))
    assert _rows(bi.seller_pareto(items, raw)) == _rows(bi.seller_pareto(items.repartition(parts), raw.repartition(parts)))
