import duckdb
import pytest

from shelfline.sources.jdbc import JdbcSource, check_identifier
from shelfline.sources.tables import range_predicates


@pytest.mark.parametrize("name", ["purchases", "retail.purchases", "_t1"])
def test_plain_identifiers_pass(name):
    assert check_identifier(name) == name


@pytest.mark.parametrize("name", ["purchases; drop table x", "a b", "(select 1)", "a.b.c", ""])
def test_injection_is_rejected(name):
    with pytest.raises(ValueError):
        check_identifier(name)


def test_properties_carry_fetch_size_but_not_in_url(spark):
    # Made-up connection settings; no database is contacted.
    src = JdbcSource(spark, "jdbc:postgresql://db.example:5432/shop", {"user": "u", "password": "p"},
                     fetchsize=500)
    assert src.properties["fetchsize"] == "500"
    assert "password" not in src.url


def test_ranges_follow_the_keys():
    con = duckdb.connect()
    # One outlying key must not leave nearly all rows in one range.
    con.execute("CREATE TABLE purchases AS SELECT * FROM (SELECT range AS order_id FROM range(100) UNION ALL SELECT 1000000 UNION ALL SELECT NULL)")
    cuts = sorted(r[0] for r in con.sql(f"SELECT * FROM {JdbcSource.cuts_query('purchases', 'order_id', 4)}").fetchall())
    sizes = [con.sql(f"SELECT count(*) FROM purchases WHERE {p}").fetchall()[0][0] for p in range_predicates("order_id", cuts[1:])]
    assert sizes == [26, 25, 25, 25, 1]
