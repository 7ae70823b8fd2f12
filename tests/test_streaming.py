import shutil

import pyarrow.parquet as pq
import pytest
from catalogspark.schema import SCHEMAS
from catalogspark.streaming import sinks as ST
from catalogspark.streaming.text_summary import text_catalog_summary
from conftest import data_dir, duck, rows_of
from dump_oracle import parse

PARTS = 6


@pytest.fixture(scope="module")
def split_reviews(tmp_path_factory):
    """The odd reviews cut into files in shuffled order, so old dates arrive late."""
    table = pq.read_table(f"{data_dir('odd')}/reviews.parquet")
    shuffled = table.take(sorted(range(table.num_rows), key=lambda i: (i * 7919) % table.num_rows))
    folder = tmp_path_factory.mktemp("review-parts")
    step = -(-table.num_rows // PARTS)
    paths = []
    for k in range(PARTS):
        path = folder / f"part-{k}.parquet"
        pq.write_table(shuffled.slice(k * step, step), path)
        paths.append(path)
    return paths


def run_twice(spark, tmp_path, split_reviews, job):
    """Land half the files, run, land the rest, run again on the same checkpoint."""
    landing, out, ckpt = tmp_path / "landing", str(tmp_path / "out"), str(tmp_path / "ckpt")
    landing.mkdir()
    for i, path in enumerate(split_reviews):
        shutil.copy(path, landing / path.name)
        if i in (PARTS // 2 - 1, PARTS - 1):
            job(ST.read_stream(spark, str(landing), SCHEMAS["reviews"], files_per_batch=1), out, ckpt)
    return out


def same(got_df, sql):
    got = rows_of(tuple(r) for r in got_df.collect())
    want = rows_of(duck(data_dir("odd")).execute(sql).fetchall())
    assert got == want


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_text_summary_for_every_order_and_after_restarts(spark, tmp_path, order):
    """Raw text files land one by one, and the job starts anew for each; the last file by name gives the details."""
    rows = sorted(pq.read_table(f"{data_dir('sf0.001')}/dump_lines.parquet").to_pylist(), key=lambda r: r["line_no"])
    later = [r["text"].replace("title: ", "title: New ") for r in rows[:400]]
    texts = [[r["text"] for r in rows], later, later[:200]]
    landing = tmp_path / "landing"
    landing.mkdir()
    for k in order:
        (landing / f"catalogue-{k}.txt").write_text("\n".join(t.replace("\n", " ") for t in texts[k]), newline="")
        got = text_catalog_summary(spark, str(landing), str(tmp_path / "out"), str(tmp_path / "ckpt"), files_per_batch=1)
    lines = [(f"catalogue-{k}.txt", i + 1, t) for k in range(3) for i, t in enumerate(texts[k])]
    parsed = parse(lines)
    want = {}
    for asin, title, group, rank in parsed["product"]:
        stars = [r[4] for r in parsed["reviews"] if r[1] == asin]
        want[asin] = (title, group, rank, len(stars), sum(stars) / len(stars) if stars else None)
    assert {r.asin: tuple(r)[1:] for r in got.collect()} == want
    assert any((t or "").startswith("New ") for t, *_ in want.values())


def test_a_batch_writes_only_its_own_rows(spark, tmp_path):
    path = str(tmp_path / "t")
    for i in range(45):
        ST.upsert(spark.createDataFrame([(i % 7, i), (None, i)], "k int, v int"), i, path, ["k"])
    ST.upsert(spark.createDataFrame([(44 % 7, 44), (None, 44)], "k int, v int"), 44, path, ["k"])  # replayed
    assert spark.read.parquet(path).filter("batch = 43").count() == 2
    assert {r.k: r.v for r in ST.read_upserted(spark, path).collect()} == {None: 44, **{i % 7: i for i in range(38, 45)}}
