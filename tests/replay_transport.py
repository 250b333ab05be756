"""A replayed feed server for tests: fixed replies per request, no network."""

import json

# Made-up token and replies for the test.
TOKEN = "test-token"
REPLIES = {
    "2024-01-01": (200, '[{"product_id":1},{"product_id":2}]'),
    "2024-01-02": (200, '[{"product_id":1,"v":1},{"product_id":"1","v":2}]'),
    "2024-01-03": (200, "[]"),
    "2024-01-04": (404, '{"message":"none"}'),
    "2024-01-05": (500, "<html>error</html>"),
}


def transport(method, url, headers, body, params):
    if method == "POST":
        creds = json.loads(body)
        if creds.get("user") != "reader":
            return 401, '{"error":"denied"}'
        return 200, json.dumps({"access_token": TOKEN})
    if headers.get("Authorization") != f"JWT {TOKEN}":
        return 401, "{}"
    return REPLIES.get(params["date"], (404, '{"message":"no data"}'))


def counting_transport(method, url, headers, body, params):
    """The same replies; the url names a file in which every request is noted."""
    with open(url, "a") as log:
        log.write(f"{method}:{(params or {}).get('date', '')}\n")
    return transport(method, url, headers, body, params)
