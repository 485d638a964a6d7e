import pytest
from pyspark.sql import functions as F

from stridelake.sources import files
from stridelake.sources.tables import Tables
from tests.conftest import odd_dir, sf_dir


@pytest.mark.parametrize("root", [sf_dir("0.01"), odd_dir()])
def test_exports_read_back_to_the_same_rows(spark, root, scratch_dir):
    t = Tables(spark, root)
    names = files.CSV_TABLES + ["fitness_events"]
    tables = {n: t.get(n) for n in names}
    counts = {r.table_name: r.rows for r in files.export_tables(tables, scratch_dir).collect()}
    for name, df in tables.items():
        assert counts[name] == df.count()
        path = f"{scratch_dir}/{name}"
        back = (files.read_csv_export(spark, path, df.schema) if name in files.CSV_TABLES
                else files.read_parquet_export(spark, path, df.schema))
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0, name


def test_csv_keeps_awkward_text(spark, scratch_dir):
    # Text made up for the test: commas, quotes, newlines and non-ASCII.
    rows = [("u1", 'Zoë "Z" O\'Neil, Jr.', "line1\nline2"), ("u2", None, ""), ("u3", "日本語", " spaced ")]
    df = spark.createDataFrame(rows, "user_id string, user_name string, email string")
    files.export_csv(df, f"{scratch_dir}/t")
    back = files.read_csv_export(spark, f"{scratch_dir}/t", df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_export_keeps_existing_unless_asked(spark, scratch_dir):
    df = spark.createDataFrame([("u1", "a")], "user_id string, user_name string")
    files.export_csv(df, f"{scratch_dir}/t")
    with pytest.raises(Exception):
        files.export_csv(df, f"{scratch_dir}/t")
    files.export_csv(df.withColumn("user_name", F.lit("b")), f"{scratch_dir}/t", mode="overwrite")
    assert files.read_csv_export(spark, f"{scratch_dir}/t", df.schema).first().user_name == "b"
