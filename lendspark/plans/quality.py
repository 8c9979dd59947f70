"""Data-quality jobs: load audit, clean loans, catalogue and date checks.

The raw tables arrive from the desk system without their key rules applied.
``load_library`` applies the declared rules and writes clean tables; the other
jobs find specific classes of clerical error so they can be corrected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.functions import dates
from lendspark.functions.isbn import isbn_problem
from lendspark.functions.text import with_normal_form
from lendspark.operators import integrity as I
from lendspark.operators import loans as L
from lendspark.sources import storage
from lendspark.sources.tables import BOOK_COLUMNS, Library

BOOK_ATTRIBUTES = BOOK_COLUMNS[1:]


def classify_rows(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each table's rows with ``_rule`` (first rule broken, or null), ``_cols`` and ``_repeated``.

    ``_cols`` lists the columns breaking that rule; ``_repeated`` says that
    other rows have the same key.  Foreign keys are checked
    against all input keys of the parent table, so orphans do not depend on
    which parent rows pass their own checks.
    """
    out = {}
    for name in I.LOAD_ORDER:
        rules = I.RULES[name]
        df = tables[name]
        flagged, orphan_cols = df, []
        for fk, parent in rules.parents.items():
            parent_df = tables[parent].select(I.RULES[parent].key)
            flagged = I.flag_missing_parent(flagged, fk, parent_df, f"_orphan_{fk}")
            orphan_cols.append(F.when(F.col(f"_orphan_{fk}"), F.lit(fk)))
        repeated = storage.stage(I.repeated_keys(df, rules.key), f"repeated_{name}")
        flagged = flagged.join(repeated.withColumnRenamed("_differs", "_dup"), rules.key, "left")
        long_cols = I.too_long_columns(rules.lengths)
        orphaned = F.filter(F.array(*orphan_cols), lambda x: x.isNotNull()) if orphan_cols else F.array().cast("array<string>")
        classified = flagged.withColumn("_long", long_cols).withColumn("_orph", orphaned).select(
            *df.columns,
            F.when(F.col(rules.key).isNull(), "null_key")
            .when(F.size("_long") > 0, "too_long")
            .when(F.col("_dup"), "duplicate_key")
            .when(F.size("_orph") > 0, "orphan").alias("_rule"),
            F.when(F.col(rules.key).isNull(), F.array(F.lit(rules.key)))
            .when(F.size("_long") > 0, F.col("_long"))
            .when(F.col("_dup"), F.array(F.lit(rules.key)))
            .when(F.size("_orph") > 0, F.col("_orph")).alias("_cols"),
            F.col("_dup").isNotNull().alias("_repeated"),
        )
        out[name] = classified
    return out


def violation_report(classified: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, rule, column, key value) with the number of rows breaking it."""
    parts = []
    for name, df in classified.items():
        key = I.RULES[name].key
        parts.append(
            df.where(F.col("_rule").isNotNull())
            .select(
                F.lit(name).alias("table_name"), F.col("_rule").alias("rule"),
                F.explode("_cols").alias("column_name"), F.col(key).alias("key_value"),
            )
            .groupBy("table_name", "rule", "column_name", "key_value")
            .agg(F.count(F.lit(1)).alias("n_rows"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def clean_tables(classified: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Rows passing the key rules (orphans kept), one copy per repeated row."""
    keep = F.col("_rule").isNull() | (F.col("_rule") == "orphan")
    own = lambda df, rows: df.where(keep & rows).drop("_rule", "_cols", "_repeated")
    return {n: own(df, ~F.col("_repeated")).unionByName(own(df, F.col("_repeated")).distinct()) for n, df in classified.items()}


def quarantine(classified: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Rows removed by the key rules, with the rule and the columns breaking it."""
    drop = F.col("_rule").isin("null_key", "too_long", "duplicate_key")
    return {
        n: df.where(drop).drop("_repeated").withColumnsRenamed({"_rule": "rule", "_cols": "columns"})
        for n, df in classified.items()
    }


def load_library(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Audit the six raw tables, write clean ones, and return the violation report.

    Writes ``<out_dir>/clean/<table>``, ``<out_dir>/quarantine/<table>`` and
    ``<out_dir>/violations`` as one commit.
    """
    lib = Library(spark, data_dir)
    # Each classified table feeds three outputs, so it is written once first.
    classified = {
        n: storage.stage(df, f"classified_{n}") for n, df in classify_rows({n: lib.table(n) for n in I.LOAD_ORDER}).items()
    }
    out_dir = out_dir or storage.new_run_dir(spark, "load_library")
    tables = {f"clean_{n}": df for n, df in clean_tables(classified).items()}
    tables.update({f"quarantine_{n}": df for n, df in quarantine(classified).items()})
    tables["violations"] = violation_report(classified)
    written = storage.commit(spark, out_dir, tables)
    return written["violations"]


# ---------------------------------------------------------------- loans

CLEAN_LOAN_RULES = ["too_long", "unknown_member", "unknown_book", "unknown_employee", "future_date"]


def classify_loans(loans: DataFrame, members: DataFrame, books: DataFrame, employees: DataFrame, as_of=None) -> DataFrame:
    """Distinct loans with ``rule`` = the first rule they break (null when kept)."""
    joined = loans
    for fk, parents, flag in (("issued_member_id", members.select("member_id"), "_m"), ("issued_book_isbn", books.select("isbn"), "_b"),
                              ("issued_emp_id", employees.select("emp_id"), "_e")):
        joined = I.flag_missing_parent(joined, fk, parents, flag)
    rule = (
        F.when(F.char_length("issued_id") > I.ID_LIMIT, "too_long")
        .when(F.col("issued_member_id").isNull() | F.col("_m"), "unknown_member")
        .when(F.col("issued_book_isbn").isNull() | F.col("_b"), "unknown_book")
        .when(F.col("_e"), "unknown_employee")
        .when(F.col("issued_date") > dates.date_literal(dates.report_date(as_of)), "future_date")
    )
    return L.distinct_loans(joined.select(*loans.columns, rule.alias("rule")))


def clean_loans(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of=None) -> DataFrame:
    """The analysis-ready loan table; dropped loans go to a quarantine table."""
    lib = Library(spark, data_dir)
    # Both tables come from it, so it is written once first.
    classified = storage.stage(classify_loans(lib.loans, lib.members, lib.books, lib.employees, as_of), "classified_loans")
    out_dir = out_dir or storage.new_run_dir(spark, "clean_loans")
    written = storage.commit(spark, out_dir, {
        "clean_loans": classified.where(F.col("rule").isNull()).drop("rule"),
        "quarantine": classified.where(F.col("rule").isNotNull()),
    })
    return written["clean_loans"]


# ---------------------------------------------------------------- catalogue


def conflicting_book_rows(books: DataFrame) -> DataFrame:
    """ISBNs whose catalogue rows disagree, and the columns that differ.

    A column differs when its non-null values are not all equal (min != max)
    or when nulls and non-nulls mix; no per-column distinct count is needed.
    """
    variants = books.groupBy(*BOOK_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    aggs = [F.sum("_copies").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_variants")]
    for c in BOOK_ATTRIBUTES:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"),
                 F.max(F.col(c).isNull().cast("int")).alias(f"_null_{c}"), F.count(c).alias(f"_nn_{c}")]
    per = variants.groupBy("isbn").agg(*aggs).where(F.col("n_variants") > 1)
    differs = [
        F.when(
            (F.col(f"_min_{c}") != F.col(f"_max_{c}")) | ((F.col(f"_null_{c}") == 1) & (F.col(f"_nn_{c}") > 0)),
            F.lit(c),
        )
        for c in BOOK_ATTRIBUTES
    ]
    return per.select("isbn", "n_rows", "n_variants", F.filter(F.array(*differs), lambda x: x.isNotNull()).alias("differing_columns"))


def isbn_checksum_audit(books: DataFrame, loans: DataFrame, issue_requests: DataFrame) -> DataFrame:
    """ISBN values in the catalogue, loans and checkout calls that are not valid hyphenated ISBN-13."""
    sources = [("books", books, "isbn"), ("issued_status", loans, "issued_book_isbn"),
               ("issue_requests", issue_requests, "issued_book_isbn")]
    parts = []
    for name, df, col in sources:
        counted = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("isbn")).agg(F.count(F.lit(1)).alias("n_rows"))
        parts.append(counted.select(F.lit(name).alias("source"), "isbn", isbn_problem("isbn").alias("problem"), "n_rows"))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.where(F.col("problem").isNotNull())


def date_anomalies(members: DataFrame, loans: DataFrame, returns: DataFrame, as_of=None) -> DataFrame:
    """Rows whose dates break circulation logic, one per (table, row, rule)."""
    today = dates.date_literal(dates.report_date(as_of))
    m = members.select("member_id", "reg_date").distinct()
    dl = loans.select("issued_id", "issued_member_id", "issued_date").distinct()
    rt = returns.select("return_id", "issued_id", "return_date").distinct()

    def rows(df, table, key, rule, date_col):
        return df.select(F.lit(table).alias("table_name"), F.col(key).alias("row_key"), F.lit(rule).alias("rule"),
                         F.col(date_col).alias("event_date"))

    regs = m.where(F.col("reg_date").isNotNull()).select(F.col("member_id").alias("issued_member_id"), F.col("reg_date"))
    loan_dates = dl.select("issued_id", F.col("issued_date").alias("_loan_date")).where(F.col("issued_id").isNotNull())
    parts = [
        rows(m.where(F.col("reg_date") > today), "members", "member_id", "future_registration", "reg_date"),
        rows(dl.where(F.col("issued_date") > today), "issued_status", "issued_id", "future_loan", "issued_date"),
        rows(dl.join(regs, "issued_member_id").where(F.col("reg_date") > F.col("issued_date")),
             "issued_status", "issued_id", "loan_before_registration", "issued_date"),
        rows(rt.where(F.col("return_date") > today), "return_status", "return_id", "future_return", "return_date"),
        rows(rt.join(loan_dates, "issued_id").where(F.col("_loan_date") > F.col("return_date")),
             "return_status", "return_id", "return_before_loan", "return_date"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def double_returns(returns: DataFrame) -> DataFrame:
    """Loans recorded as returned under two or more return ids, one row per return."""
    d = returns.where(F.col("issued_id").isNotNull()).select("issued_id", "return_id", "return_date").distinct()
    counts = d.groupBy("issued_id").agg(F.count_distinct("return_id").alias("n_returns")).where(F.col("n_returns") > 1)
    return d.join(counts, "issued_id", "inner").select("issued_id", "return_id", "return_date", "n_returns")


def returns_before_issue(loans: DataFrame, returns: DataFrame) -> DataFrame:
    """Return rows dated strictly before the loan they close."""
    dl = loans.select("issued_id", "issued_date").distinct()
    rt = returns.where(F.col("return_date").isNotNull()).select("return_id", "issued_id", "return_date").distinct()
    return rt.join(dl, "issued_id", "inner").where(F.col("return_date") < F.col("issued_date")).select(
        "return_id", "issued_id", "issued_date", "return_date",
        F.datediff("issued_date", "return_date").alias("days_early"),
    )


def title_mismatches(loans: DataFrame, books: DataFrame) -> DataFrame:
    """Loans whose typed title differs from the catalogue title of the lent ISBN."""
    titled = with_normal_form(books.select("isbn", "book_title").distinct(), "book_title", "_nf")
    cat = titled.groupBy(F.col("isbn").alias("issued_book_isbn")).agg(
        F.collect_set("book_title").alias("_titles"),
        F.collect_set("_nf").alias("_nfs"),
        F.min("book_title").alias("catalogue_title"),
    )
    dl = L.distinct_loans(loans).select("issued_id", "issued_book_isbn", "issued_book_name")
    joined = dl.join(cat, "issued_book_isbn", "inner")
    exact = F.array_contains("_titles", F.col("issued_book_name"))
    pending = joined.where(F.col("issued_book_name").isNull() | ~exact)
    with_nf = with_normal_form(pending, "issued_book_name", "_name_nf")
    kind = (
        F.when(F.col("issued_book_name").isNull(), "missing")
        .when(F.array_contains("_nfs", F.col("_name_nf")), "case_or_space")
        .otherwise("different")
    )
    return with_nf.select("issued_id", "issued_book_isbn", "issued_book_name", "catalogue_title", kind.alias("kind"))


def shared_titles(books: DataFrame) -> DataFrame:
    """Normalised titles carried by two or more ISBNs, with the sorted ISBNs."""
    pairs = with_normal_form(books.where(F.col("book_title").isNotNull()).select("isbn", "book_title").distinct(),
                             "book_title", "title_key").select("title_key", "isbn").distinct()
    return (
        pairs.groupBy("title_key")
        .agg(F.count(F.lit(1)).alias("n_isbns"), F.array_sort(F.collect_list("isbn")).alias("isbns"))
        .where(F.col("n_isbns") >= 2)
    )


def never_lent_books(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Catalogue ISBNs no loan refers to, with their smallest title and category."""
    lent = loans.select(F.col("issued_book_isbn").alias("isbn")).where(F.col("isbn").isNotNull())
    return books.join(lent, "isbn", "left_anti").groupBy("isbn").agg(
        F.min("book_title").alias("book_title"), F.min("category").alias("category")
    )


def reconcile_status(books: DataFrame, loans: DataFrame, returns: DataFrame) -> DataFrame:
    """Every catalogue row with ``derived_status`` from open loans and ``open_loans``."""
    open_per_isbn = L.open_loans(loans, returns).where(F.col("issued_book_isbn").isNotNull()).groupBy(
        F.col("issued_book_isbn").alias("isbn")
    ).agg(F.count_distinct("issued_id").alias("open_loans"))
    return books.join(open_per_isbn, "isbn", "left").select(
        *BOOK_COLUMNS,
        F.when(F.coalesce("open_loans", F.lit(0)) > 0, "no").otherwise("yes").alias("derived_status"),
        F.coalesce("open_loans", F.lit(0)).cast("bigint").alias("open_loans"),
    )


def book_status_reconcile(books: DataFrame, loans: DataFrame, returns: DataFrame) -> DataFrame:
    """Catalogue rows whose stored status is not exactly the status derived from open loans."""
    r = reconcile_status(books, loans, returns)
    return r.where(~F.col("status").eqNullSafe(F.col("derived_status"))).select(
        "isbn", "book_title", "status", "derived_status", "open_loans"
    )


def book_status_reconcile_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Report disagreeing rows and write the catalogue with derived statuses."""
    lib = Library(spark, data_dir)
    r = reconcile_status(lib.books, lib.loans, lib.returns)
    out_dir = out_dir or storage.new_run_dir(spark, "book_status_reconcile")
    written = storage.commit(spark, out_dir, {
        "books": r.select(*[F.col("derived_status").alias("status") if c == "status" else F.col(c) for c in BOOK_COLUMNS]),
        "disagreements": r.where(~F.col("status").eqNullSafe(F.col("derived_status"))).select(
            "isbn", "book_title", "status", "derived_status", "open_loans"),
    })
    return written["disagreements"]


# ---------------------------------------------------------------- jobs


def conflicting_book_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return conflicting_book_rows(Library(spark, data_dir).books)


def isbn_checksum_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = Library(spark, data_dir)
    return isbn_checksum_audit(lib.books, lib.loans, lib.issue_requests)


def date_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = Library(spark, data_dir)
    return date_anomalies(lib.members, lib.loans, lib.returns)


def double_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return double_returns(Library(spark, data_dir).returns)


def returns_before_issue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = Library(spark, data_dir)
    return returns_before_issue(lib.loans, lib.returns)


def title_mismatches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = Library(spark, data_dir)
    return title_mismatches(lib.loans, lib.books)


def shared_titles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_titles(Library(spark, data_dir).books)


def never_lent_books_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = Library(spark, data_dir)
    return never_lent_books(lib.books, lib.loans)


def book_status_reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return book_status_reconcile_run(spark, data_dir)


def load_library_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_library(spark, data_dir)


def clean_loans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_loans(spark, data_dir)


# ------------------------------------------------ expected results as SQL (DuckDB)


def _load_library_sql() -> str:
    parts = []
    for name in I.LOAD_ORDER:
        r = I.RULES[name]
        longs = ", ".join(f"CASE WHEN length({c}) > {n} THEN '{c}' END" for c, n in r.lengths.items())
        orph = ", ".join(
            f"CASE WHEN {fk} IS NOT NULL AND {fk} NOT IN (SELECT {I.RULES[p].key} FROM {p} WHERE {I.RULES[p].key} IS NOT NULL) "
            f"THEN '{fk}' END" for fk, p in r.parents.items()
        ) or "NULL"
        parts.append(f"""
SELECT '{name}' AS table_name, rule, col AS column_name, {r.key} AS key_value, COUNT(*) AS n_rows FROM (
  SELECT *, CASE WHEN {r.key} IS NULL THEN 'null_key' WHEN len(lng) > 0 THEN 'too_long'
                 WHEN dup THEN 'duplicate_key' WHEN len(orph) > 0 THEN 'orphan' END AS rule,
            CASE WHEN {r.key} IS NULL THEN ['{r.key}'] WHEN len(lng) > 0 THEN lng
                 WHEN dup THEN ['{r.key}'] WHEN len(orph) > 0 THEN orph END AS cols
  FROM (SELECT {r.key}, list_filter([{longs}], lambda x: x IS NOT NULL) AS lng,
               COALESCE({r.key} IN (SELECT {r.key} FROM (SELECT DISTINCT * FROM {name}) WHERE {r.key} IS NOT NULL
                                    GROUP BY {r.key} HAVING COUNT(*) > 1), false) AS dup,
               list_filter([{orph}], lambda x: x IS NOT NULL) AS orph
        FROM {name}))
, unnest(cols) AS u(col) WHERE rule IS NOT NULL GROUP BY ALL""")
    return "\nUNION ALL".join(parts)


LOAD_LIBRARY_SQL = _load_library_sql()

CLEAN_LOANS_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM issued_status)
WHERE length(issued_id) <= 50
  AND issued_member_id IN (SELECT member_id FROM members WHERE member_id IS NOT NULL)
  AND issued_book_isbn IN (SELECT isbn FROM books WHERE isbn IS NOT NULL)
  AND (issued_emp_id IS NULL OR issued_emp_id IN (SELECT emp_id FROM employees WHERE emp_id IS NOT NULL))
  AND issued_date <= DATE '2026-06-01'
"""

CONFLICTING_BOOK_ROWS_SQL = """
WITH v AS (SELECT isbn, book_title, category, rental_price, status, author, publisher, COUNT(*) AS c FROM books GROUP BY ALL)
SELECT isbn, SUM(c)::BIGINT AS n_rows, COUNT(*) AS n_variants,
  list_filter([""" + ", ".join(
    f"CASE WHEN COUNT(DISTINCT {c}) + MAX(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1 THEN '{c}' END"
    for c in BOOK_ATTRIBUTES
) + """], lambda x: x IS NOT NULL) AS differing_columns
FROM v GROUP BY isbn HAVING COUNT(*) > 1
"""

ISBN_CHECKSUM_AUDIT_SQL = """
WITH s AS (
  SELECT 'books' AS source, isbn, COUNT(*) AS n_rows FROM books WHERE isbn IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'issued_status', issued_book_isbn, COUNT(*) FROM issued_status WHERE issued_book_isbn IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'issue_requests', issued_book_isbn, COUNT(*) FROM issue_requests WHERE issued_book_isbn IS NOT NULL GROUP BY 2),
d AS (SELECT *, replace(isbn, '-', '') AS dg FROM s),
p AS (SELECT source, isbn, n_rows,
        CASE WHEN NOT regexp_full_match(dg, '(978|979)[0-9]{10}') THEN 'bad_format'
             WHEN list_sum(list_transform(range(13), lambda i: TRY_CAST(substr(dg, i + 1, 1) AS INTEGER)
                                                   * CASE WHEN i % 2 = 0 THEN 1 ELSE 3 END)) % 10 <> 0 THEN 'bad_check_digit'
             WHEN NOT contains(isbn, '-') THEN 'no_hyphens' END AS problem
      FROM d)
SELECT source, isbn, problem, n_rows FROM p WHERE problem IS NOT NULL
"""

DATE_ANOMALIES_SQL = """
WITH m AS (SELECT DISTINCT member_id, reg_date FROM members),
dl AS (SELECT DISTINCT issued_id, issued_member_id, issued_date FROM issued_status),
rt AS (SELECT DISTINCT return_id, issued_id, return_date FROM return_status)
SELECT DISTINCT * FROM (
  SELECT 'members' AS table_name, member_id AS row_key, 'future_registration' AS rule, reg_date AS event_date
  FROM m WHERE reg_date > DATE '2026-06-01'
  UNION ALL SELECT 'issued_status', issued_id, 'future_loan', issued_date FROM dl WHERE issued_date > DATE '2026-06-01'
  UNION ALL SELECT 'issued_status', dl.issued_id, 'loan_before_registration', dl.issued_date
  FROM dl JOIN m ON m.member_id = dl.issued_member_id WHERE m.reg_date > dl.issued_date
  UNION ALL SELECT 'return_status', return_id, 'future_return', return_date FROM rt WHERE return_date > DATE '2026-06-01'
  UNION ALL SELECT 'return_status', rt.return_id, 'return_before_loan', rt.return_date
  FROM rt JOIN dl ON dl.issued_id = rt.issued_id WHERE dl.issued_date > rt.return_date)
"""

DOUBLE_RETURNS_SQL = """
WITH d AS (SELECT DISTINCT issued_id, return_id, return_date FROM return_status WHERE issued_id IS NOT NULL),
c AS (SELECT issued_id, COUNT(DISTINCT return_id) AS n FROM d GROUP BY 1 HAVING COUNT(DISTINCT return_id) > 1)
SELECT d.issued_id, d.return_id, d.return_date, c.n AS n_returns FROM d JOIN c USING (issued_id)
"""

RETURNS_BEFORE_ISSUE_SQL = """
WITH dl AS (SELECT DISTINCT issued_id, issued_date FROM issued_status),
rt AS (SELECT DISTINCT return_id, issued_id, return_date FROM return_status WHERE return_date IS NOT NULL)
SELECT rt.return_id, rt.issued_id, dl.issued_date, rt.return_date, CAST(dl.issued_date - rt.return_date AS INTEGER) AS days_early
FROM rt JOIN dl USING (issued_id) WHERE rt.return_date < dl.issued_date
"""

_NF = "lower(trim(regexp_replace(nfc_normalize({x}), '\\s+', ' ', 'g')))"

TITLE_MISMATCHES_SQL = f"""
WITH dl AS (SELECT DISTINCT issued_id, issued_book_isbn, issued_book_name FROM issued_status),
t AS (SELECT DISTINCT isbn, book_title FROM books),
c AS (SELECT isbn, MIN(book_title) AS catalogue_title FROM t GROUP BY isbn),
k AS (SELECT dl.*, c.catalogue_title,
        CASE WHEN dl.issued_book_name IS NULL THEN 'missing'
             WHEN EXISTS (SELECT 1 FROM t WHERE t.isbn = dl.issued_book_isbn AND t.book_title = dl.issued_book_name) THEN 'exact'
             WHEN EXISTS (SELECT 1 FROM t WHERE t.isbn = dl.issued_book_isbn
                          AND {_NF.format(x='t.book_title')} = {_NF.format(x='dl.issued_book_name')}) THEN 'case_or_space'
             ELSE 'different' END AS kind
      FROM dl JOIN c ON c.isbn = dl.issued_book_isbn)
SELECT issued_id, issued_book_isbn, issued_book_name, catalogue_title, kind FROM k WHERE kind <> 'exact'
"""

SHARED_TITLES_SQL = f"""
WITH p AS (SELECT DISTINCT {_NF.format(x='book_title')} AS title_key, isbn FROM books WHERE book_title IS NOT NULL)
SELECT title_key, COUNT(*) AS n_isbns, list_sort(list(isbn)) AS isbns FROM p GROUP BY title_key HAVING COUNT(*) >= 2
"""

NEVER_LENT_BOOKS_SQL = """
SELECT isbn, MIN(book_title) AS book_title, MIN(category) AS category FROM books
WHERE isbn NOT IN (SELECT issued_book_isbn FROM issued_status WHERE issued_book_isbn IS NOT NULL)
GROUP BY isbn
"""

BOOK_STATUS_RECONCILE_SQL = """
WITH o AS (SELECT issued_book_isbn AS isbn, COUNT(DISTINCT issued_id) AS open_loans FROM issued_status i
           WHERE NOT EXISTS (SELECT 1 FROM return_status r WHERE r.issued_id = i.issued_id) GROUP BY 1),
b AS (SELECT books.isbn, book_title, status, CASE WHEN COALESCE(o.open_loans, 0) > 0 THEN 'no' ELSE 'yes' END AS derived_status,
             COALESCE(o.open_loans, 0)::BIGINT AS open_loans
      FROM books LEFT JOIN o USING (isbn))
SELECT * FROM b WHERE status IS DISTINCT FROM derived_status
"""


# ---------------------------------------------------------------- members


def member_duplicate_clusters(members: DataFrame) -> DataFrame:
    """Member ids that probably describe one person, grouped into clusters.

    Two ids are linked when their normalised names agree and either their
    normalised addresses or their registration dates agree.  Rather than
    pairing every two ids that share a (name, address) or (name, date) value,
    each id is linked to the smallest id of that group (a star), which gives
    the same components with one edge per id and group.
    """
    from lendspark.operators.components import connected_components

    d = members.select("member_id", "member_name", "member_address", "reg_date").distinct()
    d = with_normal_form(d, "member_name", "_name")
    d = with_normal_form(d, "member_address", "_addr").where(F.col("_name").isNotNull())
    edges = None
    for keys in (["_name", "_addr"], ["_name", "reg_date"]):
        grouped = d.where(F.col(keys[1]).isNotNull()).select("member_id", *keys)
        hubs = grouped.groupBy(*keys).agg(F.min("member_id").alias("hub"))
        star = grouped.join(hubs, keys).select(F.col("member_id").alias("src"), F.col("hub").alias("dst"))
        edges = star if edges is None else edges.unionByName(star)
    comp = connected_components(edges.where(F.col("src") != F.col("dst")), "src", "dst")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").where(F.col("cluster_size") >= 2).select(
        F.col("node").alias("member_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def member_duplicate_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return member_duplicate_clusters(Library(spark, data_dir).members)
