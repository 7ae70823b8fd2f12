"""A plain line-by-line parser of the dump format, used to check the Spark parser.

It walks each file in order, keeping one open record and one open section, and
is deliberately written without any of the Spark plan's tricks.
"""

import datetime
import re
from collections import defaultdict

KEY = re.compile(r"^(\w+):\s*(.+)$")
CAT = re.compile(r"^(.*)\[([0-9]+)\]$")
REV = re.compile(r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) (\w+): (\w+) (\w+): (\w+) (\w+): (\w+) (\w+): (\w+)$")
INT32 = (-(2 ** 31), 2 ** 31 - 1)


def as_int(text, bits=32):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    v = int(text)
    lo, hi = (-(2 ** (bits - 1)), 2 ** (bits - 1) - 1)
    return v if lo <= v <= hi else None


def as_date(y, m, d):
    try:
        return datetime.date(int(y), int(m), int(d))
    except ValueError:
        return None


def split_records(rows):
    """rows: iterable of (file, line_no, text). Yields records as dicts."""
    by_file = defaultdict(list)
    for file, line_no, text in rows:
        by_file[file].append((line_no, text))
    for file in sorted(by_file):
        current = None
        for line_no, text in sorted(by_file[file]):
            if text.endswith("\r"):
                text = text[:-1]
            line = " ".join(text.split())
            if not line:
                if current:
                    yield current
                current = None
                continue
            m = KEY.match(line)
            key, value = (m.group(1), m.group(2)) if m else (None, None)
            if key == "Id" and current:
                yield current
                current = None
            if current is None:
                current = {"file": file, "lines": []}
            current["lines"].append((line_no, line, key, value))
        if current:
            yield current


def parse(rows):
    out = {k: [] for k in ("records", "product", "reviews", "rejects")}
    similars, categories, links, tree = set(), set(), set(), set()
    for rec in split_records(rows):
        lines = rec["lines"]
        if not any(k is not None and k != "Id" for _, _, k, _ in lines):
            continue
        attrs = {}
        for line_no, _, key, value in lines:
            if key is not None and key.lower() in ("asin", "title", "group", "salesrank"):
                attrs[key.lower()] = (line_no, value)
        asin = attrs.get("asin", (None, None))[1]
        file, first = rec["file"], lines[0][0]
        out["records"].append((file, first, lines[-1][0], asin, len(lines)))
        if asin is None:
            out["rejects"].append((file, first, None, "no_asin", True))
        rank_text = attrs.get("salesrank", (None, None))[1]
        if rank_text is not None and as_int(rank_text) is None:
            out["rejects"].append((file, attrs["salesrank"][0], asin, "bad_salesrank", True))
        if asin is not None:
            out["product"].append((asin, attrs.get("title", (0, None))[1], attrs.get("group", (0, None))[1],
                                   as_int(rank_text)))
        section = None
        for line_no, line, key, value in lines:
            if key is not None:
                section = key if key in ("categories", "reviews") else None
                if key == "similar" and asin is not None:
                    for token in value.split(" ")[1:]:
                        similars.add((asin, token))
                continue
            if section == "categories" and line.startswith("|"):
                ids, broken = [], False
                for seg in line.split("|")[1:]:
                    m = CAT.match(seg)
                    if not m:
                        broken = True
                        continue
                    cid = int(m.group(2))
                    categories.add((cid, m.group(1)))
                    if asin is not None:
                        links.add((asin, cid))
                    if not broken:
                        ids.append(cid)
                if broken:
                    out["rejects"].append((file, line_no, asin, "bad_category", True))
                for depth, cid in enumerate(ids, start=1):
                    tree.add((cid, ids[depth - 2] if depth > 1 else None, depth))
            elif section == "reviews":
                m = REV.match(line)
                if not m:
                    out["rejects"].append((file, line_no, asin, "unmatched_review", False))
                    continue
                date = as_date(m.group(1), m.group(2), m.group(3))
                nums = [as_int(m.group(i)) for i in (7, 9, 11)]
                if date is None or None in nums:
                    out["rejects"].append((file, line_no, asin, "bad_review_value", True))
                elif asin is not None:
                    out["reviews"].append((asin, date, m.group(5), *nums))
    out["reviews"] = [(i + 1, *r) for i, r in enumerate(out["reviews"])]
    out["similars"] = sorted(similars)
    out["category"] = sorted(categories)
    out["products_per_category"] = sorted(links)
    out["category_tree"] = sorted(tree, key=repr)
    return out
