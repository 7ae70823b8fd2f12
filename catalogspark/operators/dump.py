"""Parse the raw catalogue dump into the five catalogue tables.

The dump arrives as rows of ``(file, line_no, text)``.  A record is a run of
non-blank lines; it also ends before an ``Id:`` line and at the end of a file.
Inside a record, ``key: value`` lines carry product attributes, and the
``categories:`` and ``reviews:`` keys open a section that holds the lines up to
the next key line.

Everything is column expressions over the lines plus two ordered scans
(:mod:`catalogspark.operators.sequence`): the record each line belongs to and
the last key line before it.  Record attributes are a grouped aggregate per
record; the lines that carry edges, category paths and reviews meet their
record's asin through one join on the record key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogspark.functions.text import CATEGORY_SEGMENT, REVIEW_LINE, key_of, normalize_line, value_of
from catalogspark.operators.sequence import dense_number, running_max

PRODUCT_ATTRIBUTES = ("asin", "title", "group", "salesrank")
REJECT_REASONS = ("no_asin", "bad_salesrank", "bad_category", "bad_review_value", "unmatched_review")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Normalise each line and tag it with its record and open section.

    Returns the non-blank lines as ``file, line_no, line, key, value, record,
    section, header``; ``record`` is the line number where the record starts (0 at
    the top of a file) and ``section`` is ``categories`` or ``reviews`` for a
    non-key line inside such a section, NULL otherwise; ``header`` is the line
    number of the last key line up to this one.
    """
    base = lines.select("file", "line_no", normalize_line(F.col("text")).alias("line"))
    base = base.select("file", "line_no", "line", key_of(F.col("line")).alias("key"),
                       value_of(F.col("line")).alias("value"))
    blank = F.col("line") == ""
    boundary = (F.when(blank, F.col("line_no") + 1)
                .when(F.col("key") == "Id", F.col("line_no")))
    last_key = F.when(F.col("key").isNotNull(),
                      F.struct(F.col("line_no").alias("pos"), F.col("key").alias("key")))
    scanned = running_max(base, ["file"], "line_no", {"boundary": boundary, "last_key": last_key})
    record = F.coalesce(F.col("boundary"), F.lit(0))
    in_record = F.col("last_key.pos") >= record
    section = F.when(F.col("key").isNull() & in_record
                     & F.col("last_key.key").isin("categories", "reviews"), F.col("last_key.key"))
    return (scanned.filter(~blank)
            .select("file", "line_no", "line", "key", "value", record.alias("record"),
                    section.alias("section"), F.col("last_key.pos").alias("header")))


def _last_value(attribute: str):
    """The value of the record's last key line for ``attribute``, keys compared without case."""
    hit = F.lower(F.col("key")) == attribute
    return F.max(F.when(hit, F.struct(F.col("line_no").alias("pos"), F.col("value").alias("value"))))


def extract_records(classified: DataFrame) -> DataFrame:
    """One row per record holding a key line other than ``Id``, with its attributes."""
    agg = classified.groupBy("file", "record").agg(
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        F.count("*").alias("n_lines"),
        F.count(F.when(F.col("key").isNotNull() & (F.col("key") != "Id"), 1)).alias("key_lines"),
        *[_last_value(a).alias(f"__{a}") for a in PRODUCT_ATTRIBUTES])
    return agg.filter(F.col("key_lines") > 0).select(
        "file", "record", "first_line", "last_line", "n_lines",
        F.col("__asin.value").alias("asin"),
        F.col("__title.value").alias("title"),
        F.col("__group.value").alias("product_group"),
        F.col("__salesrank.value").alias("salesrank_text"),
        F.col("__salesrank.pos").alias("salesrank_line"))


@dataclass(frozen=True)
class ParsedDump:
    """A parsed dump: one row per record and one row per line that feeds a table."""

    records: DataFrame
    items: DataFrame

    def persist(self) -> "ParsedDump":
        return ParsedDump(self.records.persist(), self.items.persist())

    def unpersist(self) -> None:
        self.records.unpersist()
        self.items.unpersist()


def parse_dump(lines: DataFrame) -> ParsedDump:
    """Split records and attach each record's asin to its similar, category and review lines."""
    classified = classify_lines(lines)
    records = extract_records(classified)
    feeding = classified.filter((F.col("key") == "similar") | F.col("section").isNotNull())
    items = feeding.join(records.select("file", "record", "asin"), ["file", "record"], "inner")
    return ParsedDump(records, items)


def dump_records(parsed: ParsedDump) -> DataFrame:
    return parsed.records.select("file", "first_line", "last_line", "asin", "n_lines")


def _by(per_file: bool) -> list[str]:
    return ["file"] if per_file else []


def extract_products(parsed: ParsedDump, per_file: bool = False, with_place: bool = False) -> DataFrame:
    """One product row per record with an ASIN; a non-integer sales rank becomes NULL.

    ``with_place`` adds the file and line where the record starts, as ``place``.
    """
    place = [F.struct("file", "first_line").alias("place")] if with_place else []
    return (parsed.records.filter(F.col("asin").isNotNull())
            .select(*_by(per_file), "asin", "title", "product_group",
                    F.col("salesrank_text").try_cast("int").alias("salesrank"), *place))


def extract_similars(parsed: ParsedDump, per_file: bool = False) -> DataFrame:
    """Distinct (asin, target) edges; the leading count of each similar list is dropped."""
    tokens = F.split(F.col("value"), " ")
    return (parsed.items.filter((F.col("key") == "similar") & F.col("asin").isNotNull())
            .select(*_by(per_file), F.col("asin").alias("product_asin"),
                    F.explode(F.slice(tokens, 2, F.size(tokens))).alias("similar_asin"))
            .distinct())


def _path_lines(parsed: ParsedDump) -> DataFrame:
    paths = parsed.items.filter((F.col("section") == "categories") & F.col("line").startswith("|"))
    parts = F.split(F.col("line"), r"\|")
    return paths.withColumn("segments", F.slice(parts, 2, F.size(parts)))


def _segment_id(segment):
    return F.when(segment.rlike(CATEGORY_SEGMENT),
                  F.regexp_extract(segment, CATEGORY_SEGMENT, 2).try_cast("bigint"))


def _segments(parsed: ParsedDump) -> DataFrame:
    exploded = _path_lines(parsed).select("file", "line_no", "asin",
                                          F.posexplode("segments").alias("pos", "segment"))
    return exploded.select("file", "line_no", "asin", "pos", "segment",
                           _segment_id(F.col("segment")).alias("id"),
                           F.regexp_extract("segment", CATEGORY_SEGMENT, 1).alias("name"))


def extract_categories(parsed: ParsedDump, per_file: bool = False) -> DataFrame:
    """Distinct (id, name) over every well-formed path segment of the dump."""
    return _segments(parsed).filter(F.col("id").isNotNull()).select(*_by(per_file), "id", "name").distinct()


def category_names(parsed: ParsedDump) -> DataFrame:
    """Distinct (id, name) with ``at``, the file and line that give the name first."""
    return (_segments(parsed).filter(F.col("id").isNotNull()).groupBy("id", "name")
            .agg(F.min(F.struct("file", "line_no")).alias("at")))


def extract_product_categories(parsed: ParsedDump, per_file: bool = False) -> DataFrame:
    """Distinct links from a record's asin to every category on its paths, ancestors included."""
    return (_segments(parsed).filter(F.col("id").isNotNull() & F.col("asin").isNotNull())
            .select(*_by(per_file), F.col("asin").alias("product_asin"), F.col("id").alias("category_id"))
            .distinct())


def category_tree(parsed: ParsedDump) -> DataFrame:
    """Distinct (child, parent, depth) edges along each path, cut at the first segment without an id."""
    ids = F.transform("segments", _segment_id)
    first_bad = F.array_position(F.transform(ids, lambda v: v.isNull()), True)
    kept = F.when(first_bad == 0, ids).otherwise(F.slice(ids, 1, first_bad - 1))
    exploded = _path_lines(parsed).select(F.posexplode(kept).alias("pos", "child_id"), kept.alias("ids"))
    parent = F.when(F.col("pos") > 0, F.element_at("ids", F.col("pos")))
    return exploded.select("child_id", parent.alias("parent_id"),
                           (F.col("pos") + 1).cast("int").alias("depth")).distinct()


def _review_lines(parsed: ParsedDump) -> DataFrame:
    rows = parsed.items.filter(F.col("section") == "reviews")
    line = F.col("line")
    # A well-formed line is the date, then label and value in turn.
    parts = rows.select("file", "line_no", "asin", "header", line.rlike(REVIEW_LINE).alias("shaped"), F.split(line, " ").alias("part"))
    word = lambda k: F.get("part", F.lit(k))
    dated = F.col("shaped") & ~word(0).startswith("0000")
    return parts.select(
        "file", "line_no", "asin", "header", "shaped", F.when(dated, F.try_to_date(word(0), "yyyy-M-d")).alias("date"),
        word(2).alias("id_client"), *[F.when(F.col("shaped"), word(k).try_cast("int")).alias(name)
                                      for k, name in ((4, "rating"), (6, "votes"), (8, "helpful"))])


def _valid_review(c=F.col):
    return (c("shaped") & c("date").isNotNull() & c("rating").isNotNull()
            & c("votes").isNotNull() & c("helpful").isNotNull())


def review_rows(parsed: ParsedDump) -> DataFrame:
    """Every well-formed review line of a record with an ASIN, not numbered."""
    return _review_lines(parsed).filter(_valid_review() & F.col("asin").isNotNull())


def extract_reviews(parsed: ParsedDump, per_file: bool = False) -> DataFrame:
    """Every well-formed review line of a record with an ASIN, numbered 1..n in dump order."""
    numbered = dense_number(review_rows(parsed), ["file"], "line_no", "id")
    return numbered.select(*_by(per_file), "id", F.col("asin").alias("product_asin"), "date", "id_client",
                           "rating", "votes", "helpful")


def find_rejects(parsed: ParsedDump) -> DataFrame:
    """Unusable input lines with a reason, and whether a strict load must stop on them."""
    records = parsed.records
    no_asin = records.filter(F.col("asin").isNull()).select(
        "file", F.col("first_line").alias("line_no"), "asin", F.lit("no_asin").alias("reason"),
        F.lit(True).alias("fatal"))
    bad_rank = records.filter(F.col("salesrank_text").isNotNull()
                              & F.col("salesrank_text").try_cast("int").isNull()).select(
        "file", F.col("salesrank_line").alias("line_no"), "asin", F.lit("bad_salesrank").alias("reason"),
        F.lit(True).alias("fatal"))
    bad_path = (_path_lines(parsed)
                .filter(F.exists("segments", lambda s: _segment_id(s).isNull()))
                .select("file", "line_no", "asin", F.lit("bad_category").alias("reason"),
                        F.lit(True).alias("fatal")))
    review_lines = _review_lines(parsed)
    bad_review = review_lines.filter(F.col("shaped") & ~_valid_review()).select(
        "file", "line_no", "asin", F.lit("bad_review_value").alias("reason"), F.lit(True).alias("fatal"))
    unmatched = review_lines.filter(~F.col("shaped")).select(
        "file", "line_no", "asin", F.lit("unmatched_review").alias("reason"), F.lit(False).alias("fatal"))
    return (no_asin.unionByName(bad_rank).unionByName(bad_path)
            .unionByName(bad_review).unionByName(unmatched))


HEADERS = ("similar", "categories", "reviews")


def declared_counts(lines: DataFrame) -> DataFrame:
    """Header lines whose declared count is no integer or differs from what the load takes.

    ``similar:`` declares its items, ``categories:`` its paths and ``reviews:`` its
    downloaded reviews.  Repeats count each time; a record without an ASIN gives
    nothing, so there 0 is found.

    :return: ``file``, ``line_no`` (of the header), ``asin``, ``section``, ``declared``, ``found``.
    """
    classified = classify_lines(lines)
    records = extract_records(classified).select("file", "record", "asin")
    rows = ParsedDump(records, classified.join(records, ["file", "record"]).filter(F.col("key").isin(*HEADERS) | F.col("section").isNotNull()))
    taken = (_path_lines(rows).filter(F.col("asin").isNotNull()).select("file", "header")
             .unionByName(review_rows(rows).select("file", "header")).groupBy("file", "header").agg(F.count("*").alias("taken")))
    value, similar = F.col("value"), F.col("key") == "similar"
    stated = (F.when(similar, F.substring_index(value, " ", 1)).when(F.col("key") == "categories", value)
              .otherwise(F.regexp_extract(value, r"downloaded: (\S+)", 1)))
    listed = F.when(similar & F.col("asin").isNotNull(), F.size(F.split(value, " ")) - 1)
    headers = rows.items.filter(F.col("key").isin(*HEADERS)).join(taken, ["file", "header"], "left")
    return (headers.select("file", "line_no", "asin", F.col("key").alias("section"), stated.try_cast("bigint").alias("declared"),
                           F.coalesce(listed, "taken", F.lit(0)).cast("bigint").alias("found"))
            .filter(F.col("declared").isNull() | (F.col("declared") != F.col("found"))))


def file_tables(parsed: ParsedDump) -> dict[str, DataFrame]:
    """The five tables with a ``file`` column, each file parsed as a dump of its own."""
    return {"product": extract_products(parsed, True), "similars": extract_similars(parsed, True),
            "reviews": extract_reviews(parsed, True), "category": extract_categories(parsed, True),
            "products_per_category": extract_product_categories(parsed, True)}


def parse_tables(parsed: ParsedDump):
    """The five catalogue tables of one parsed dump, as a :class:`CatalogTables` bundle."""
    from catalogspark.schema import CatalogTables
    return CatalogTables(product=extract_products(parsed), similars=extract_similars(parsed),
                         reviews=extract_reviews(parsed), category=extract_categories(parsed),
                         products_per_category=extract_product_categories(parsed))
