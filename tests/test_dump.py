import datetime

import pyarrow.parquet as pq
import pytest

from catalogspark.operators import dump as D
from conftest import data_dir, rows_of
from dump_oracle import parse

# A small invented dump with every line shape and the usual faults.
MINI = """# synthetic catalogue dump
Total items: 6

Id:   0
ASIN: D000000000
  discontinued product

Id:   1
ASIN: B000000001
  title: Rivers:   A   Field Guide
  group: Book
  salesrank: 200
  similar: 6  B000000002  B000000003  M000000004  D000000000  X999999999  B000000002
  categories: 2
   |Books[10]|Nature[11]|General[12]
   |Books[10]|Travel[13]|General[14]
  reviews: total: 7  downloaded: 7  avg rating: 3.5
    2003-1-5  cutomer: C1  rating: 5  votes:  10  helpful:   9
    2003-1-5  customer: C2  rating: 2  votes:   4  helpful:   3
    2003-11-20  cutomer: C3  rating: 5  votes:   2  helpful:   1
    2004-2-29  cutomer: C1  rating: 1  votes:   8  helpful:   7
    2004-2-29  cutomer: C4  rating: 4  votes:   0  helpful:   0
    2004-3-1  cutomer: C2  rating: 3  votes:   6  helpful:   4
    2004-3-2  cutomer: C5  rating: 3  votes:   1  helpful:  -1

Id:   2
ASIN: B000000002
  title: Hills
  group: Book
  salesrank: 50
  similar: 0
  categories: 1
   |Books[10]|Nature[11]
  reviews: total: 2  downloaded: 2  avg rating: 4
    2002-6-1  cutomer: C1  rating: 4  votes:  12  helpful:  10
    2002-6-1  cutomer: C1  rating: 4  votes:  12  helpful:  10

Id:   3
ASIN: B000000003
  title: Lakes
  group: Book
  salesrank: 200
  similar: 1  B000000001
  categories: 0
  reviews: total: 0  downloaded: 0  avg rating: 0

Id:   4
ASIN: M000000004
  title: Canção
  group: Music
  salesrank: 900
  similar: 0
  categories: 1
   |[20]|Strings [solo][21]
  reviews: total: 2  downloaded: 2  avg rating: 2.5
    2001-12-31  cutomer: C2  rating: 5  votes:   3  helpful:   2
    2001-12-31  cutomer: C6  rating: 0  votes:  30  helpful:  30

Id:   5
ASIN: M000000005
  title:
  group: Music
  similar: 0

"""


def mini_lines(spark, text=MINI, file="mini.txt"):
    rows = [(i + 1, file, i + 1, t) for i, t in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "line_id long, file string, line_no long, text string")


def test_mini_golden(spark):
    parsed = D.parse_dump(mini_lines(spark))
    products = sorted(tuple(r) for r in D.extract_products(parsed).collect())
    assert products == sorted([
        ("D000000000", None, None, None), ("B000000001", "Rivers: A Field Guide", "Book", 200),
        ("B000000002", "Hills", "Book", 50), ("B000000003", "Lakes", "Book", 200),
        ("M000000004", "Canção", "Music", 900), ("M000000005", None, "Music", None)])
    edges = sorted(tuple(r) for r in D.extract_similars(parsed).collect())
    assert edges == sorted([("B000000001", t) for t in
                            ["B000000002", "B000000003", "M000000004", "D000000000", "X999999999"]]
                           + [("B000000003", "B000000001")])
    reviews = [tuple(r) for r in D.extract_reviews(parsed).orderBy("id").collect()]
    assert [r[0] for r in reviews] == list(range(1, 11))
    assert [r[1][0] + r[1][-1] for r in reviews] == ["B1"] * 6 + ["B2"] * 2 + ["M4"] * 2
    assert reviews[0][2] == datetime.date(2003, 1, 5)
    cats = sorted(tuple(r) for r in D.extract_categories(parsed).collect())
    assert cats == [(10, "Books"), (11, "Nature"), (12, "General"), (13, "Travel"), (14, "General"),
                    (20, ""), (21, "Strings [solo]")]
    links = D.extract_product_categories(parsed).count()
    assert links == 9
    rejects = [tuple(r) for r in D.find_rejects(parsed).collect()]
    assert [r[3] for r in rejects] == ["unmatched_review"] and rejects[0][4] is False


def test_mini_crlf_and_missing_separators(spark):
    # Same dump with CR line ends, no final blank line and no blank before one Id line.
    text = MINI.rstrip("\n").replace("\n\nId:   3", "\nId:   3").replace("\n", "\r\n")
    parsed = D.parse_dump(mini_lines(spark, text))
    assert D.extract_products(parsed).count() == 6
    assert D.extract_reviews(parsed).count() == 10


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_matches_line_parser(spark, scale):
    path = f"{data_dir(scale)}/dump_lines.parquet"
    table = pq.read_table(path, columns=["file", "line_no", "text"]).to_pylist()
    want = parse((r["file"], r["line_no"], r["text"]) for r in table)
    parsed = D.parse_dump(spark.read.parquet(path))
    got = {
        "records": D.dump_records(parsed),
        "product": D.extract_products(parsed),
        "similars": D.extract_similars(parsed),
        "reviews": D.extract_reviews(parsed),
        "category": D.extract_categories(parsed),
        "products_per_category": D.extract_product_categories(parsed),
        "rejects": D.find_rejects(parsed),
        "category_tree": D.category_tree(parsed),
    }
    for name, df in got.items():
        rows = rows_of(tuple(r) for r in df.collect())
        assert rows == rows_of(want[name]), name
        assert len(rows) > 0 or name == "rejects", name
