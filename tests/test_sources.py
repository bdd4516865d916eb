"""Sources and sinks: round trips through CSV, JSON, text files and JDBC."""

import datetime as dt
import decimal
import json
import os
import tempfile

from pyspark.sql import functions as F
from tradewind.plans import orders
from tradewind.sources import files, generator, jdbc
from tests.compare import spark_rows


def _tmp():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_read_csv_selects_columns_by_header_name(spark):
    folder = _tmp()
    with open(os.path.join(folder, "items.csv"), "w", encoding="utf-8") as fh:
        fh.write('extra,price,order_id\nx,"1,5",o1\ny,2.00,"o""2"\n')
    got = files.read_csv(spark, folder, ["order_id", "price"]).collect()
    assert [(r.order_id, r.price) for r in got] == [("o1", "1,5"), ('o"2', "2.00")]


def test_export_order_tables_reads_back_identical(spark, sf_dir):
    target = f"{_tmp()}/csv"
    report = {r.table_name: r.rows_written for r in orders.export_order_tables_csv(spark, sf_dir, target).collect()}
    typed = orders.typed_order_tables(spark, sf_dir)
    for name, df in (("orders", typed.orders), ("order_items", typed.items), ("order_payments", typed.payments)):
        back = files.read_csv_typed(spark, f"{target}/{name}", orders.TYPED_SCHEMAS[name])
        assert report[name] == df.count()
        assert spark_rows(back) == spark_rows(df)


def test_jdbc_round_trip_in_process(spark):
    url = "jdbc:derby:memory:tradewind_test;create=true"
    df = spark.createDataFrame([(i, f"o{i}", decimal.Decimal(i) / 4) for i in range(1, 21)],
                               "id bigint, order_id string, price decimal(10,2)")
    assert jdbc.write_jdbc(df, url, "ITEMS", mode="overwrite") == 20
    back = jdbc.read_jdbc(spark, url, "ITEMS", partition_column="ID", lower=1, upper=20, partitions=4)
    back = back.select(F.col("ID").alias("id"), F.col("ORDER_ID").alias("order_id"), F.col("PRICE").alias("price"))
    assert back.rdd.getNumPartitions() == 4
    assert spark_rows(back) == spark_rows(df)


def test_read_documents_one_row_per_file(spark):
    folder = _tmp()
    for name, text in (("a.md", "# Title\nline one\n"), ("b.md", "other\n\ntext")):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    got = {os.path.basename(r.path): r.text for r in files.read_documents(spark, folder).collect()}
    assert got == {"a.md": "# Title\nline one\n", "b.md": "other\n\ntext"}


def test_read_opportunities_orders_by_file_then_position(spark):
    folder = _tmp()
    for name, ids in (("page1.json", ["a", "b"]), ("page2.json", ["c"])):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            json.dump({"value": [{"opportunityid": i, "name": f"Deal {i}", "statecode": 0} for i in ids]}, fh)
    got = files.read_opportunities(spark, folder).orderBy("ord").collect()
    assert [r.opportunityid for r in got] == ["a", "b", "c"]


def test_write_json_keeps_nulls_and_non_ascii(spark):
    path = f"{_tmp()}/out"
    files.write_json(spark.createDataFrame([("Ação — ok", None)], "a string, b string"), path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read()
                   for f in os.listdir(path) if f.endswith(".json"))
    assert json.loads(text) == {"a": "Ação — ok", "b": None}


def test_generated_sales_are_reproducible_and_in_range(spark):
    catalog = spark.createDataFrame([(i, f"P{i}", "cat", 10.0 * i) for i in range(1, 6)],
                                    "line int, name string, category string, base_price double")
    products = generator.product_dimension(catalog, "line")
    a = generator.generate_sales(spark, products, n=200, days=30, end_date="2025-01-31")
    b = generator.generate_sales(spark.newSession(), products, n=200, days=30, end_date="2025-01-31")
    assert spark_rows(a) == spark_rows(b)
    stats = a.agg(F.min("quantity"), F.max("quantity"), F.min("date"), F.max("date"), F.count("*")).first()
    assert stats[0] >= 1 and stats[1] <= 10 and stats[4] == 200
    assert stats[2] >= dt.date(2025, 1, 2) and stats[3] <= dt.date(2025, 1, 31)
    assert {r.product_id for r in products.collect()} == {f"PRD-00{i}" for i in range(1, 6)}
