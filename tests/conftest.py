import math
import os

import duckdb
import pytest

from catalogspark.session import build_session

OWN_TABLES = ("product", "similars", "reviews", "category", "products_per_category", "dump_lines")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "catalogspark-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in OWN_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def rows_of(records):
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


def assert_same_rows(df, sql: str, root: str):
    got = rows_of(tuple(r) for r in df.collect())
    want = rows_of(duck(root).execute(sql).fetchall())
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
