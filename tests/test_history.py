import datetime as dt

from shelfline.plans.history import schema_drift, version_history
from shelfline.session import scratch_dir
from shelfline.sources import lake

D = [dt.date(2024, 1, d) for d in (1, 2, 3, 4)]


def test_versions_get_validity_ranges(spark):
    snaps = [(D[0], 1, "a"), (D[1], 1, "a"), (D[2], 1, "b"), (D[3], 1, "a"),
             (D[0], 2, "x"), (D[0], 2, "y"), (D[1], 2, "x"), (D[2], 2, "x"), (D[3], 2, "x"),
             (D[1], 3, "z"), (D[1], 3, "z")]
    df = spark.createDataFrame(snaps, "load_date date, id bigint, name string")
    got = sorted((r.id, r.attributes, r.valid_from.day, r.valid_to.day if r.valid_to else None, r.is_current)
                 for r in version_history(df, "id").collect())
    assert got == [(1, '{"name":"a"}', 1, 3, False), (1, '{"name":"a"}', 4, None, True),
                   (1, '{"name":"b"}', 3, 4, False),
                   (2, '{"name":"x"}', 1, None, True), (2, '{"name":"y"}', 1, 2, False),
                   (3, '{"name":"z"}', 2, 3, False)]


def test_schema_drift_between_dates(spark):
    root = scratch_dir(spark, "test")
    a = spark.createDataFrame([(1, "x", None)], "department_id bigint, department string, extra string")
    b = spark.createDataFrame([("1", "x", 5)], "department_id string, department string, extra bigint")
    lake.replace_load_date(a.drop("extra"), root, "departments", "2024-01-01")
    lake.replace_load_date(b, root, "departments", "2024-01-02")
    lake.replace_load_date(a, root, "departments", "2024-01-03")
    got = sorted((str(r.load_date), r.column_name, r.change, r.old_type, r.new_type)
                 for r in schema_drift(spark, root, ["departments"]).collect())
    assert got == [("2024-01-02", "extra", "added", None, "int"),
                   ("2024-01-03", "extra", "type_changed", "int", "string")]
