"""Repairing stored tables, key conflicts of a second load, declared counts and refreshing from a later dump."""

import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from catalogspark.operators import dump as D
from catalogspark.operators.repair import judge_rows
from catalogspark.plans import repair as RP
from catalogspark.schema import PRIMARY_KEYS, SCHEMAS, CatalogTables
from catalogspark.sources.tables import read_dump_lines, read_table, read_tables
from conftest import assert_same_rows, data_dir
from dump_oracle import parse, split_records
from test_dump import mini_lines


def test_repair(spark, tmp_path):
    root, out, again = data_dir("odd"), str(tmp_path / "out"), str(tmp_path / "again")
    got = RP.repair_tables(spark, read_tables(spark, root), out)
    assert_same_rows(got, RP.REPAIR_CATALOG_TABLES_SQL, root)
    removed = spark.read.parquet(f"{out}/removed_rows.parquet").collect()
    for name, keys in PRIMARY_KEYS.items():
        columns = SCHEMAS[name].names
        row = lambda r: json.dumps([str(r[c]) if c == "date" else r[c] for c in columns])
        given, kept = (Counter(row(r) for r in read_table(spark, folder, name).collect()) for folder in (root, out))
        gone = Counter(row(json.loads(r.row)) for r in removed if r.table_name == name)
        assert kept + gone == given
        assert len({tuple(json.loads(r)[columns.index(k)] for k in keys) for r in kept}) == sum(kept.values())
    assert all(r.repeated == r.orphaned == 0 for r in RP.repair_tables(spark, read_tables(spark, out), again).collect())


def test_repair_of_rows_without_required_values(spark, tmp_path):
    # Made-up rows: the last ones lack their key, or refer to a product that does.
    rows = {"product": [("A", None, None, 1), (None, "x", None, 2)], "similars": [("A", "Z"), ("A", None), ("B", "A"), (None, "A")],
            "reviews": [], "category": [(1, None), (None, "n")], "products_per_category": [("A", 1), ("A", None)]}
    tables = CatalogTables(**{n: spark.createDataFrame(r, SCHEMAS[n]) for n, r in rows.items()})
    got = {r.table_name: tuple(r)[1:] for r in RP.repair_tables(spark, tables, str(tmp_path / "out")).collect()}
    assert got == {"product": (1, 0, 1), "similars": (1, 0, 3), "reviews": (0, 0, 0), "category": (1, 0, 1), "products_per_category": (1, 0, 1)}


def test_few_repeated_keys_are_found_without_shuffling_the_table(spark):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "50000")  # the repeated ids fit, the reviews do not
    try:
        kept, _ = judge_rows(read_tables(spark, data_dir("sf0.01")), "reviews")
        plan = kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_second_load_conflicts(spark, tmp_path):
    root, out = data_dir("odd"), str(tmp_path / "out")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in RP.second_load_conflicts(read_dump_lines(spark, root), read_tables(spark, root), out).collect()}
    lines = pq.read_table(f"{root}/dump_lines.parquet").to_pylist()
    parsed, want, refused = parse((r["file"], r["line_no"], r["text"]) for r in lines), {}, Counter()
    for name in ("product", "similars", "category", "products_per_category"):
        columns, sides = SCHEMAS[name].names, defaultdict(lambda: ([], []))
        for side, rows in enumerate((parsed[name], [tuple(r) for r in read_table(spark, root, name).select(*columns).collect()])):
            for row in rows:
                sides[tuple(row[columns.index(k)] for k in PRIMARY_KEYS[name])][side].append(row)
        for key, (new, old) in sides.items():
            if new and (old or len(new) > 1):
                shown = (None, str(key[0])) if name == "category" else (key[0], str(key[1]) if len(key) > 1 else None)
                want[(name, *shown)] = (len(new), len(old), len(new) - (not old), len(set(new + old)))
                refused.update((name, *row) for row in (new if old else new[1:]))
    assert got == want and len(want) > 20
    stored = spark.read.parquet(f"{out}/refused_rows.parquet").collect()
    assert Counter((r.table_name, *json.loads(r.row).values()) for r in stored) == refused


def test_declared_counts(spark):
    root = data_dir("odd")
    want = []
    lines = pq.read_table(f"{root}/dump_lines.parquet").to_pylist()
    for record in split_records((r["file"], r["line_no"], r["text"]) for r in lines):
        asin = [v for _, _, k, v in record["lines"] if (k or "").lower() == "asin"]
        for at, (line_no, _, key, value) in enumerate(record["lines"]):
            if key in ("similar", "categories", "reviews"):
                tail = [line for _, line, k, _ in record["lines"][at + 1:]]
                keys = [k for _, _, k, _ in record["lines"][at + 1:]]
                own = tail[:next((i for i, k in enumerate(keys) if k), len(tail))]
                stated = {"similar": value.split(" ")[0], "categories": value, "reviews": value.partition("downloaded: ")[2].split(" ")[0]}[key]
                wrap = ["Id: 1", "ASIN: x", f"{key}: 0", *own]
                found = {"similar": len(value.split(" ")) - 1, "categories": sum(x.startswith("|") for x in own),
                         "reviews": len(parse(("f", i, t) for i, t in enumerate(wrap))["reviews"])}[key] if asin else 0
                declared = int(stated) if stated.lstrip("-").isdigit() else None
                if declared != found:
                    want.append((record["file"], line_no, asin[-1] if asin else None, key, declared, found))
    got = [tuple(r) for r in D.declared_counts(read_dump_lines(spark, root)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr) and want
    # A made-up record: a count in words, a repeated section and a header without a value, which is none.
    text = "Id: 1\nASIN: B1\nsimilar: two B2 B3\nSimilar: 9\ncategories:\n|A[1]\ncategories: 1\n|A[1]\ncategories: 1\n|A[1]\n|B[2]\n"
    assert [tuple(r)[1:] for r in D.declared_counts(mini_lines(spark, text)).orderBy("line_no").collect()] == [
        (3, "B1", "similar", None, 2), (9, "B1", "categories", 1, 2)]
