import datetime as dt
from collections import Counter, defaultdict

import pytest

from shelfline.plans.layout import clustered_lines_job
from shelfline.plans.refine import refine_purchases_job


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_a_query_meets_few_files(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = clustered_lines_job(spark, tables).collect()
    assert Counter(tuple(r)[:-1] for r in rows) == Counter(map(tuple, refine_purchases_job(spark, tables).collect()))
    files, pairs = defaultdict(list), set()
    for r in rows:
        files[r.file].append(r)
        if r.store_id is not None and r.order_date is not None:
            pairs.add((r.store_id, r.order_date - dt.timedelta(days=r.order_date.weekday())))
    assert len(files) >= 64 and max(map(len, files.values())) <= 2 * len(rows) / len(files)
    ends = {c: [(min(v), max(v)) for f in files.values() if (v := [x for r in f if (x := r[c]) is not None] or [None])] for c in ("store_id", "order_date", "product_id")}
    met = lambda c, low, high: [a is not None and a <= high and b >= low for a, b in ends[c]]
    week = [sum(s and d for s, d in zip(met("store_id", i, i), met("order_date", m, m + dt.timedelta(days=6)))) for i, m in pairs]
    assert sum(week) / len(week) <= 0.2 * len(files)
    products = [sum(met("product_id", i, i)) for i in {r.product_id for r in rows} - {None}]
    assert sum(products) / len(products) <= 0.6 * len(files)
