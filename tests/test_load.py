import gzip
import os

import pyarrow.parquet as pq
import pytest

from catalogspark.operators import dump as D
from catalogspark.schema import SCHEMAS
from catalogspark.sources.dump_text import read_dump
from catalogspark.schema import TABLE_NAMES
from catalogspark.sources.tables import create_tables, read_table, replace_table, write_table
from conftest import data_dir, rows_of


def counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def _render(lines, folder, name, crlf=False, compress=False):
    text = "\r\n".join(lines) + "\r\n" if crlf else "\n".join(lines) + "\n"
    data = text.encode("utf-8")
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name + (".gz" if compress else ""))
    with (gzip.open if compress else open)(path, "wb") as f:
        f.write(data)
    return path


@pytest.mark.parametrize("variant", ["lf", "crlf", "gzip", "small_splits"])
def test_text_round_trip(spark, tmp_path, variant):
    rows = sorted(pq.read_table(f"{data_dir('sf0.001')}/dump_lines.parquet").to_pylist(), key=lambda r: r["line_no"])
    name = rows[0]["file"]
    folder = str(tmp_path / variant)
    _render([r["text"] for r in rows], folder, name, crlf=variant == "crlf", compress=variant == "gzip")
    if variant == "small_splits":
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_dump(spark, folder)
        if variant == "gzip":
            lines = lines.withColumn("file", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(name))
        want = D.parse_tables(D.parse_dump(spark.read.parquet(f"{data_dir('sf0.001')}/dump_lines.parquet")))
        got = D.parse_tables(D.parse_dump(lines))
        for (table, a), (_, b) in zip(got.items(), want.items()):
            assert rows_of(tuple(r) for r in a.collect()) == rows_of(tuple(r) for r in b.collect()), table
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_replacing_a_table_stopped_at_each_step(spark, tmp_path):
    root = str(tmp_path)
    old = spark.createDataFrame([("A", "old", None, 1)], SCHEMAS["product"])
    new = spark.createDataFrame([("A", "new", None, 1)], SCHEMAS["product"])
    titles = lambda: [r.title for r in read_table(spark, root, "product").collect()]
    write_table(old, root, "product")
    assert titles() == ["old"]
    (tmp_path / "product.parquet.v000001").mkdir()  # stopped before any file
    assert titles() == ["old"]
    half = tmp_path / "product.parquet.v000002"
    new.write.parquet(str(half))
    (half / "_SUCCESS").unlink()  # stopped before the commit
    assert titles() == ["old"]
    replace_table(new, root, "product")
    assert titles() == ["new"]
    replace_table(read_table(spark, root, "product").union(old), root, "product")
    assert sorted(titles()) == ["new", "old"]


def test_files_of_equal_name_in_two_folders(spark, tmp_path):
    for k in (1, 2):
        _render([f"{k}-{i}" for i in range(400)], str(tmp_path / str(k)), "m.txt")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        got = read_dump(spark, str(tmp_path / "*")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len({r.file for r in got}) == 2 and len(got) == 800
    assert all(r.text == f"{r.file.split('/')[-2]}-{r.line_no - 1}" for r in got)


def test_what_is_written_is_what_readers_see(spark, tmp_path):
    root = str(tmp_path)
    rows = [spark.createDataFrame([(a, None, None, 1)], SCHEMAS["product"]) for a in "ABCD"]
    asins = lambda: sorted(r.asin for r in read_table(spark, root, "product").collect())
    create_tables(spark, root)
    assert all(read_table(spark, root, name).schema == SCHEMAS[name] and read_table(spark, root, name).isEmpty() for name in TABLE_NAMES)
    write_table(rows[0], root, "product", "append")
    create_tables(spark, root)
    assert asins() == ["A"]
    replace_table(rows[1], root, "product")
    write_table(rows[2], root, "product")
    assert asins() == ["C"]
    write_table(rows[3], root, "product", "append")
    assert asins() == ["C", "D"]
