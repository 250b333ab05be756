import datetime as dt

import pytest

from shelfline.plans import anomalies, retention
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reports_match_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(anomalies.load_anomalies_job(spark, tables), tables, anomalies.LOAD_ANOMALIES_SQL)
    assert_matches_sql(retention.shopper_retention_job(spark, tables), tables, retention.SHOPPER_RETENTION_SQL)


def test_missing_rows_and_nulls_are_noticed_and_weekends_are_not(spark):
    start, rows = dt.datetime(2024, 1, 1, 12), []
    for day in range(70):
        n = 20 if day % 7 < 5 else 4
        if day == 64:
            n = 7
        rows += [(start + dt.timedelta(days=day), None if day == 66 and i < 3 else i) for i in range(n) if day != 60]
    frame = spark.createDataFrame(rows, "recorded_at timestamp, quantity int")
    unusual = {((r.load_date - start.date()).days, r.measure) for r in anomalies.load_anomalies(frame).where("unusual").collect()}
    assert unusual == {(60, "rows"), (64, "rows"), (66, "quantity")}
    assert anomalies.load_anomalies(frame.limit(0)).count() == 0
