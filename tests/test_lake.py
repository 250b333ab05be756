import datetime as dt
import os

import pytest

from shelfline.config import spec
from shelfline.plans import ingest
from shelfline.plans.erasure import erase_names
from shelfline.session import scratch_dir
from shelfline.sources import lake
from shelfline.sources.tables import ParquetSource, range_predicates
from tests.oracle import assert_matches_sql

TRICKY = [None, "", "\\N", " lead", "trail ", "tab\tx", 'q"uote', '"', "comma,x", "semi;x",
          "new\nline", "cr\r\nlf", "品切れ", "x" * 5000, "a\\b", "\\", " "]


def test_csv_round_trip_is_exact(spark):
    ts = dt.datetime(2024, 1, 1, 1, 2, 3, 123456)
    rows = [(i, v, ts, dt.date(2024, 1, 2)) for i, v in enumerate(TRICKY)] + [(None, None, None, None)] * 2
    df = spark.createDataFrame(rows, "id bigint, s string, ts timestamp, d date")
    path = scratch_dir(spark, "test") + "/t"
    back = ingest.csv_round_trip(spark, df, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    again = ingest.csv_round_trip(spark, back, scratch_dir(spark, "test") + "/t2")
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_products_round_trip(spark, odd):
    df = ParquetSource(spark, odd).read("products")
    back = ingest.csv_round_trip(spark, df, scratch_dir(spark, "test") + "/p")
    assert_matches_sql(back, odd, "SELECT * FROM products")


def test_rerun_replaces_only_its_date(spark):
    root = scratch_dir(spark, "test")
    big = spark.createDataFrame([(i, f"v{i}") for i in range(5)], "department_id bigint, department string")
    lake.replace_load_date(big, root, "departments", "2024-01-01")
    lake.replace_load_date(big, root, "departments", "2024-01-02")
    lake.replace_load_date(big.limit(2), root, "departments", "2024-01-01")
    def read(d):
        return ingest.read_landed(spark, root, "departments", d).count()

    assert (read("2024-01-01"), read("2024-01-02")) == (2, 5)
    lake.replace_load_date(big.limit(0), root, "departments", "2024-01-02")
    assert read("2024-01-02") == 0
    assert lake.landed_dates(spark, root, "departments") == ["2024-01-01", "2024-01-02"]


def test_missing_date_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        lake.scan_load_date(spark, scratch_dir(spark, "test"), "aisles", "2024-01-01",
                            schema=spec("aisles").schema)


def test_range_predicates_cover_every_value():
    preds = range_predicates("k", [22, 35, 48, 61, 74, 87, 22])
    assert len(preds) == 8 and preds[-1] == "k IS NULL"
    for v in [-5, 10, 11, 55, 100, 1000]:
        hits = [p for p in preds[:-1] if eval(p.replace("k", str(v)).replace("AND", "and"))]
        assert len(hits) == 1, (v, hits)
    with pytest.raises(ValueError):
        range_predicates("k; drop", [1])


@pytest.mark.parametrize("ranges", [1, 5, 64])
def test_split_ingest_reads_every_row(spark, odd, ranges):
    out = ingest.ingest_split(spark, ParquetSource(spark, odd), scratch_dir(spark, "test"),
                              "purchases", "order_id", "2024-03-31", ranges)
    assert_matches_sql(out, odd, "SELECT * FROM purchases")


def test_ingest_tables_counts_every_source_row(spark, odd):
    # Repeated and all-null rows of the odd tables are landed and counted too.
    df = ingest.ingest_tables_job(spark, odd)
    assert_matches_sql(df, odd, ingest.INGEST_TABLES_SQL)


def test_landed_snapshots_take_little_room(spark):
    rows = spark.range(20_000).selectExpr("id AS store_id", "id % 50 AS area_id", "id % 3 AS store_type_id")
    root = scratch_dir(spark, "lake")
    lake.replace_load_date(rows.coalesce(1), root, "stores", "2024-01-01")
    (name,) = lake.file_names(spark, lake.bronze_path(root, "stores", "2024-01-01"))
    text = sum(len(f"{r[0]},{r[1]},{r[2]}\n") for r in rows.collect())
    assert os.path.getsize(f"{lake.bronze_path(root, 'stores', '2024-01-01')}/{name}".removeprefix("file:")) < text / 2
    assert lake.scan_load_date(spark, root, "stores", "2024-01-01", spec("stores").schema).count() == 20_000


def test_dates_share_equal_snapshots(spark):
    rows = [(1, "Ann", 3), (2, None, 3), (2, None, 3), (None, None, None), (4, "", None)]
    table = lambda r: spark.createDataFrame(r, spec("shoppers").schema)
    root = scratch_dir(spark, "lake")
    snapshots = ingest.SharedSnapshots(root)
    landed = {f"2024-01-0{i}": rows for i in range(1, 5)} | {"2024-01-05": [(1, None, 3), (2, "Ann", 3), *rows[2:]], "2024-01-06": []}
    assert [snapshots.land(table(r), "shoppers", d) for d, r in landed.items()] == [5, 5, 5, 5, 5, 0]
    assert len(lake.snapshot_folders(spark, root, "shoppers")) == 3

    # One date lands again, with fewer rows and files of its own; the others keep theirs.
    landed["2024-01-02"] = rows[:1]
    lake.replace_load_date(table(rows[:1]), root, "shoppers", "2024-01-02")
    found = lambda df: sorted(map(tuple, df.collect()), key=str)
    for date, expected in landed.items():
        assert found(ingest.read_landed(spark, root, "shoppers", date)) == sorted(expected, key=str), date
    everything = [(*r, dt.date.fromisoformat(d)) for d, of_date in landed.items() for r in of_date]
    assert found(lake.read_all_dates(spark, root, "shoppers", spec("shoppers").schema)) == sorted(everything, key=str)

    erase_names(spark, root, None, spark.createDataFrame([(4,)], "client_id long"))
    erased = [(r[0], r[1] if r[0] == 4 else None, *r[2:]) for r in everything]
    assert found(lake.read_all_dates(spark, root, "shoppers", spec("shoppers").schema)) == sorted(erased, key=str)


def test_cleaned_tables_take_less_room_than_by_default(spark):
    rows = spark.range(50_000).selectExpr("id * 7919 % 50000 AS order_id", "id % 97 AS store_id", "timestamp_micros(id * 1234567) AS at")
    root = scratch_dir(spark, "test")
    lake.write_parquet(rows.coalesce(1), f"{root}/silver")
    rows.coalesce(1).write.parquet(f"{root}/default")
    size = lambda name: sum(os.path.getsize(f"{root}/{name}/{f}".removeprefix("file:")) for f in lake.file_names(spark, f"{root}/{name}"))
    assert size("silver") < 0.9 * size("default")
    assert lake.scan_parquet(spark, f"{root}/silver").count() == 50_000
