import datetime as dt

import pytest

from shelfline.functions.feed_json import fetch_outcome

T0 = dt.datetime(2024, 1, 5, 8, 0, 0)
# Made-up poll replies covering every outcome of the feed protocol.
REPLIES = [
    (1, 200, 200, '[{"product_id":1},{"product_id":2}]', "ok"),
    (2, 200, 200, '[{"product_id":1,"reason":"a"},{"product_id":"1","reason":"b"}]', "ok"),
    (3, 200, 200, "[]", "empty"),
    (4, 200, 404, '{"message":"none"}', "not_found"),
    (5, 200, 500, "<html>error</html>", "server_error"),
    (6, 200, 200, '{"message":"none"}', "not_array"),
    (7, 200, 200, '[{"product_id":1},{"v":2}]', "missing_key"),
    (8, 200, 200, '[{"product_id":null}]', "missing_key"),
    (9, 401, None, None, "auth_failed"),
    (10, 201, None, None, "auth_failed"),
    (11, 200, 200, '[{"product_id": 3}, {"product_id"', "invalid_json"),
    (12, 200, 200, '[\n {\n  "product_id": 4,\n  "reason": "caf\\u00e9", "store_id": 9\n }\n]', "ok"),
    (13, 200, 200, '[5, {"product_id": 6}]', "missing_key"),
]


@pytest.fixture()
def polls(spark):
    rows = [(fid, dt.date(2024, 1, 5), T0 + dt.timedelta(minutes=fid), a, s, b) for fid, a, s, b, _ in REPLIES]
    rows.append(rows[0])
    return spark.createDataFrame(
        rows, "fetch_id bigint, request_date date, fetched_at timestamp, auth_status int, status int, body string")


def test_outcomes(spark, polls):
    got = {r.fetch_id: r.outcome for r in polls.select("fetch_id", fetch_outcome().alias("outcome")).collect()}
    assert got == {fid: oc for fid, _, _, _, oc in REPLIES}


def made_up_polls(spark, *bodies, day="2024-01-05", first=1):
    """Successful polls of one date in order, with bodies made up for the test; a number stands for a failed status."""
    rows = [(first + i, dt.date.fromisoformat(day), dt.datetime(2024, 1, 6, i), 200, b if isinstance(b, int) else 200,
             None if isinstance(b, int) else b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "fetch_id long, request_date date, fetched_at timestamp, auth_status int, status int, body string")
