from shelfline.sources.feed_source import scan_feed

DATES = ["2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04", "2024-01-05"]
# Made-up credential for the replayed server.
CREDENTIALS = '{"user": "reader", "password": "not-a-secret"}'


def test_feed_source_auth_failure(spark):
    polls = scan_feed(spark, "http://feed/auth", "http://feed/data", '{"user": "x"}', DATES[:2], "run-2",
                      transport="tests.replay_transport:transport")
    assert {r.auth_status for r in polls.collect()} == {401}


def test_credential_stays_out_of_plans(spark, capsys):
    polls = scan_feed(spark, "http://feed/auth", "http://feed/data", CREDENTIALS, DATES[:1], "run-3",
                      transport="tests.replay_transport:transport")
    polls.explain("extended")
    assert "not-a-secret" not in capsys.readouterr().out
