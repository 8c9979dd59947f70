"""Feed parsing, diff and merge against a plain Python reading of the lines."""

from __future__ import annotations

import re
from decimal import Decimal

import pandas as pd
import pytest

from lendspark.functions.isbn import isbn_problem
from lendspark.plans import catalog as K
from lendspark.sources.tables import BOOK_COLUMNS, SCHEMAS
from tests.conftest import data_dir


def split(line):
    out, cur, quoted = [], "", False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            cur += ch
        elif ch == "," and not quoted:
            out.append(cur)
            cur = ""
        else:
            cur += ch
    out.append(cur)
    return out


def field(f):
    if f == "NULL":
        return None
    if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
        return f[1:-1].replace('""', '"')
    return f


def parse(line):
    if line.endswith("\r"):
        line = line[:-1]
    vals = [field(f) for f in split(line)]
    if len(vals) == 7 and vals == BOOK_COLUMNS:
        return None, "header"
    if len(vals) != 7:
        return None, "field_count"
    if vals[0] is None:
        return None, "null_isbn"
    if len(vals[0]) > 50 or (vals[1] is not None and len(vals[1]) > 100):
        return None, "too_long"
    if vals[3] is not None and not re.fullmatch(r"[0-9]+(\.[0-9]{0,2})?", vals[3]):
        return None, "bad_price"
    vals[3] = None if vals[3] is None else Decimal(vals[3]).quantize(Decimal("0.01"))
    return tuple(vals), None


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_parse_matches_python(spark, sf):
    folder = data_dir(sf)
    feed = pd.read_parquet(f"{folder}/catalog_feed.parquet")
    want = {r.line_id: parse(r.line) for r in feed.itertuples()}
    got = {r.line_id: (None if r.reject_reason else tuple(r[c] for c in BOOK_COLUMNS), r.reject_reason)
           for r in K.parse_catalog_feed_job(spark, folder).collect()}
    assert got == want


def test_tricky_lines(spark):
    # Invented feed lines covering quoting edge cases.
    lines = [
        '"978-1","A ""quoted"" title","Classic","7.00","yes","X, Y","P, Q"\r',
        '978-2,Plain,Classic,7,yes,NULL,Pub',
        '978-3,"Shifted, title",Classic,7.5,yes,A,B,C',
        '"978-4","Open quote,Classic,7.00,yes,A,B',
        '"isbn","book_title","category","rental_price","status","author","publisher"',
        '"978-5","T","C","7,50","yes","A","B"',
        '"978-6","T","C","n/a","yes","A","B"',
        '"NULL","T","C","1.00","yes","A","B"',
        'NULL,"T","C","1.00","yes","A","B"',
        '"978-7","T","C","12.","yes","A",""',
    ]
    df = spark.createDataFrame([(i, None, l) for i, l in enumerate(lines)], SCHEMAS["catalog_feed"])
    got = {r.line_id: (None if r.reject_reason else tuple(r[c] for c in BOOK_COLUMNS), r.reject_reason)
           for r in K.parse_feed(df).collect()}
    assert got == {i: parse(l) for i, l in enumerate(lines)}
    assert got[0][0][1] == 'A "quoted" title' and got[7][0][0] == "NULL" and got[8][1] == "null_isbn"


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_merge_and_diff(spark, sf):
    folder = data_dir(sf)
    feed = pd.read_parquet(f"{folder}/catalog_feed.parquet")
    books = [tuple(r) for r in spark.read.parquet(f"{folder}/books.parquet").select(*BOOK_COLUMNS).collect()]
    latest, lines = {}, {}
    for r in feed.sort_values("line_id").itertuples():
        vals, reason = parse(r.line)
        if reason is None:
            latest[vals[0]] = vals
            lines[vals[0]] = lines.get(vals[0], 0) + 1
    want_books = sorted([b for b in books if b[0] not in latest] + list(latest.values()), key=repr)
    got_books = sorted((tuple(r) for r in K.merge_catalog_feed_job(spark, folder).collect()), key=repr)
    assert got_books == want_books
    want_diff = {}
    for isbn, vals in latest.items():
        rows = [b for b in books if b[0] == isbn]
        if not rows:
            want_diff[isbn] = ("insert", [], lines[isbn])
            continue
        changed = [c for i, c in enumerate(BOOK_COLUMNS) if i and any(r[i] != vals[i] for r in rows)]
        want_diff[isbn] = ("update" if changed else "unchanged", changed, lines[isbn])
    got_diff = {r.isbn: (r.change, list(r.changed_columns), r.n_feed_lines) for r in K.catalog_diff_job(spark, folder).collect()}
    assert got_diff == want_diff


def test_marks_and_odd_quotes(spark):
    # Invented lines: a control character inside a field, an odd quote count, empty fields.
    lines = ['"978-9","A\u0001B","C","1.00","yes","x","y"', '978-8,"open,quote,C,1,yes,x,y', ',,,,,,', '"a""b",c']
    df = spark.createDataFrame([(i, None, l) for i, l in enumerate(lines)], SCHEMAS["catalog_feed"])
    got = {r.line_id: r.reject_reason for r in K.parse_feed(df).collect()}
    assert got == {i: parse(l)[1] for i, l in enumerate(lines)}
    first = K.parse_feed(df).where("line_id = 0").first()
    assert first.book_title == "A\u0001B"


def test_line_ends_inside_values(spark):
    """Made-up feed lines: only one trailing carriage return goes, and a price must fit."""
    line = '"978-{}","T","C",{},"yes","A","P"'
    lines = [line.format(1, '"5.00\n"'), line.format(2, '"123456789.00"'), line.format(3, '"5.00"') + "\r", line.format(4, '"5.00"') + "\r\r"]
    feed = spark.createDataFrame([(i, None, x) for i, x in enumerate(lines)], SCHEMAS["catalog_feed"])
    got = {r.line_id: r for r in K.parse_feed(feed).collect()}
    assert [got[i].reject_reason for i in range(3)] == ["bad_price", "bad_price", None]
    assert got[3].publisher == '"P"\r'
    isbns = spark.createDataFrame([("978-0-306-40615-7",), ("978-0-306-40615-7\n",)], "isbn string")
    assert [r[0] for r in isbns.select(isbn_problem("isbn")).collect()] == [None, "bad_format"]
