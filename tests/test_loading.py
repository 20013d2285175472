"""Typed loading: declared schemas, CSV missing-value tokens, quarantine, and failure on missing input."""

import os
import tempfile
from collections import Counter
from datetime import date

import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from shelfcast.plans import loading
from shelfcast.sources.schemas import RAW_SCHEMAS
from shelfcast.sources.tables import read_csv_table


def _folder():
    return tempfile.mkdtemp(prefix="load-", dir="/tmp")


def test_csv_missing_tokens_keep_columns_numeric(spark):
    folder = _folder()
    path = os.path.join(folder, "t.csv")
    with open(path, "w") as fh:
        fh.write('id,v,name\n1,2.5,"a ""quoted"" name"\n2,NA,b\n3,null,c\n4,,d\n')
    df = read_csv_table(spark, path)
    assert dict(df.dtypes) == {"id": "bigint", "v": "double", "name": "string"}
    rows = df.orderBy("id").collect()
    assert [r["v"] for r in rows] == [2.5, None, None, None]
    assert rows[0]["name"] == 'a "quoted" name'


def test_csv_sales_round_trip_with_quarantine(spark, odd):
    raw = loading.read_input(spark, odd, "store_product_daily")
    folder = _folder()
    raw.limit(2000).write.option("header", True).csv(os.path.join(folder, "csv_parts"))
    parts = [n for n in os.listdir(os.path.join(folder, "csv_parts")) if n.endswith(".csv")]
    with open(os.path.join(folder, "store_product_daily.csv"), "w") as out:
        for i, name in enumerate(sorted(parts)):
            with open(os.path.join(folder, "csv_parts", name)) as fh:
                lines = fh.read().splitlines()
            out.write("\n".join(lines if i == 0 else lines[1:]) + "\n")
    typed = loading.load_sales(spark, folder, out_dir=os.path.join(folder, "out"), fmt="csv")
    assert dict(typed.dtypes)["units_sold"] == "bigint" and dict(typed.dtypes)["date"] == "date"
    quarantine = spark.read.parquet(os.path.join(folder, "out", "store_product_daily_quarantine"))
    source = loading.read_input(spark, folder, "store_product_daily", "csv")
    assert typed.count() + quarantine.count() == source.count()
    assert quarantine.where("reason = 'invalid date text'").count() == quarantine.count()


@pytest.mark.parametrize("name", sorted(RAW_SCHEMAS))
def test_csv_written_by_pandas_loads_like_the_parquet_table(spark, odd, name):
    folder = _folder()
    frame = pd.read_parquet(os.path.join(odd, f"{name}.parquet"))  # integers with gaps become floats, written as 12.0
    table = loading.read_input(spark, odd, name).replace("", None)
    if name == "product_catalog":
        suffix = ' "new"\n, large'  # made up: quotes, a comma and a line break
        frame["product_name"] += suffix
        table = table.withColumn("product_name", F.concat("product_name", F.lit(suffix)))
    frame.to_csv(os.path.join(folder, f"{name}.csv"), index=False)
    want, _ = loading.split_loadable(table, [])
    got, bad = loading.split_loadable(loading.read_input(spark, folder, name, "csv"), [])
    assert got.dtypes == want.dtypes
    assert Counter(map(str, got.collect())) == Counter(map(str, want.collect()))
    assert set(r["reason"] for r in bad.collect()) <= {"invalid date text"}


def test_csv_cells_that_do_not_fit_are_set_aside(spark):
    folder = _folder()
    with open(os.path.join(folder, "store_profiles.csv"), "w") as fh:  # made-up records
        fh.write("store,type,size\n1,A,100.0\n2,B,2.5\n3,C\n4,NA,\n5,A,7,8\n")
    good, bad = loading.split_loadable(loading.read_input(spark, folder, "store_profiles", "csv"), ["store"])
    assert sorted(map(tuple, good.collect())) == [(1, "A", 100), (4, None, None)]
    reasons = sorted(r["reason"] for r in bad.collect())
    assert reasons == ["size is not bigint: 2.5", "wrong number of fields: 3,C", "wrong number of fields: 5,A,7,8"]


def test_exported_files_keep_quoted_text_and_set_misfits_aside(spark):
    folder = _folder()
    header = "product_id,product_name,category,subcategory,brand,pack_size,base_price,valid_from\n"
    content = header + (  # made-up records
        '1.0,"Tea, ""green""\nloose",Drinks,Tea,n/a,12.0,3.5,31/12/2023\n'
        '2,Tea,Drinks,Tea,"NA",,.5,\n'
        '3,Tea,Drinks,Tea,,2.5,"3,20",31/02/2023\n'
        'None,Tea,Drinks,Tea,,1,1,01/01/2023')
    spark.createDataFrame([(7, "a.csv", content), (8, "b.csv", header), (9, "c.csv", "")],
                          "export_id long, file_name string, content string").write.parquet(
        os.path.join(folder, "product_exports.parquet"))
    out = os.path.join(folder, "out")
    rows = sorted(map(tuple, loading.load_product_exports(spark, folder, out).collect()))
    assert rows == [(7, 1, 'Tea, "green"\nloose', "Drinks", "Tea", "n/a", 12, 3.5, date(2023, 12, 31)),
                    (7, 2, "Tea", "Drinks", "Tea", None, None, 0.5, None)]
    bad = spark.read.parquet(os.path.join(out, "product_exports_quarantine")).collect()
    assert sorted(r["reason"] for r in bad) == [
        "missing product_id", "pack_size is not int: 2.5; base_price is not double: 3,20; valid_from is not date: 31/02/2023"]


def test_missing_input_fails_and_writes_nothing(spark, odd):
    folder = _folder()
    out = os.path.join(folder, "out")
    with pytest.raises(AnalysisException):
        loading.load_weekly_tables(spark, folder, out_dir=out)
    assert not os.path.exists(out)
    with pytest.raises(AnalysisException):
        loading.load_products(spark, folder, out_dir=out)


def test_weekly_loader_reports_and_keeps_repeats(spark, odd):
    out = os.path.join(_folder(), "out")
    report = {r["table_name"]: r for r in loading.load_weekly_tables(spark, odd, out_dir=out).collect()}
    raw = loading.read_input(spark, odd, "dept_weekly")
    assert report["dept_weekly"]["rows_read"] == raw.count()
    loaded = spark.read.parquet(os.path.join(out, "dept_weekly"))
    assert loaded.count() == report["dept_weekly"]["rows_loaded"]
    assert dict(loaded.dtypes)["date"] == "date"


def test_csv_records_are_typed_once_for_both_tables(spark, monkeypatch):
    folder = _folder()
    with open(os.path.join(folder, "stock_levels.csv"), "w") as fh:
        fh.write("store_id,product_id,date,on_hand,on_order,unit_cost,loaded_at\n"
                 "1,2,2024-01-05,3,0,1.5,2024-01-06T01:00:00\n1,2,2024-01-06,many,0,1.5,2024-01-07T01:00:00\n")
    read, split = [], loading.split_loadable
    monkeypatch.setattr(loading, "split_loadable", lambda raw, required: read.extend(raw.inputFiles()) or split(raw, required))
    typed = loading.load_inventory(spark, folder, os.path.join(folder, "out"), "csv")
    assert read and not [f for f in read if f.endswith(".csv")]
    assert [r["on_hand"] for r in typed.collect()] == [3]
    rejected = spark.read.parquet(os.path.join(folder, "out", "stock_levels_quarantine")).collect()
    assert [r["reason"] for r in rejected] == ["on_hand is not bigint: many"]
