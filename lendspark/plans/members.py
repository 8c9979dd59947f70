"""Member analytics: profiles, dormancy, onboarding, cohorts, segments, notices.

Member rows can repeat as exact copies; a member is one ``member_id``.  Loans
are identified by ``issued_id``.  Everything is aggregated per member on the
loan side first and then joined to the (much smaller) member table.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendspark.functions import dates
from lendspark.operators import loans as L
from lendspark.operators.ranking import global_position
from lendspark.sources import storage
from lendspark.sources.tables import Library


def distinct_members(members: DataFrame) -> DataFrame:
    """One row per member_id."""
    return members.dropDuplicates(["member_id"])


def _flag_open(loans: DataFrame, returns: DataFrame) -> DataFrame:
    returned = L.returned_ids(returns).distinct().withColumn("_returned", F.lit(True))
    return loans.join(returned, "issued_id", "left").withColumn("is_open", F.col("_returned").isNull()).drop("_returned")


def member_activity(members: DataFrame, loans: DataFrame, returns: DataFrame, as_of=None, loan_days: int = 30) -> DataFrame:
    """One profile row per member, members without loans included."""
    flagged = _flag_open(L.distinct_loans(loans), returns)
    overdue = F.col("is_open") & (dates.days_since("issued_date", as_of) > loan_days)
    per = flagged.groupBy(F.col("issued_member_id").alias("member_id")).agg(
        F.count("issued_id").alias("loans"),
        F.count_distinct("issued_book_isbn").alias("distinct_books"),
        F.count(F.when(F.col("is_open"), 1)).alias("open_loans"),
        F.count(F.when(overdue, 1)).alias("overdue_loans"),
        F.min("issued_date").alias("first_loan_date"),
        F.max("issued_date").alias("last_loan_date"),
    )
    zero = F.lit(0).cast("bigint")
    return distinct_members(members).select("member_id", "member_name").join(per, "member_id", "left").select(
        "member_id", "member_name",
        F.coalesce("loans", zero).alias("loans"),
        F.coalesce("distinct_books", zero).alias("distinct_books"),
        F.coalesce("open_loans", zero).alias("open_loans"),
        F.coalesce("overdue_loans", zero).alias("overdue_loans"),
        "first_loan_date", "last_loan_date",
    )


def dormant_members(members: DataFrame, loans: DataFrame, as_of=None, months: int = 12) -> DataFrame:
    """Members whose last loan is more than ``months`` month boundaries ago, or who never borrowed."""
    today = dates.report_date(as_of)
    last = (
        loans.where(F.col("issued_date") <= dates.date_literal(today))
        .groupBy(F.col("issued_member_id").alias("member_id"))
        .agg(F.max("issued_date").alias("last_loan_date"))
    )
    joined = distinct_members(members).select("member_id", "member_name", "reg_date").join(last, "member_id", "left")
    since = dates.months_since("last_loan_date", as_of).cast("int")
    return joined.withColumn("months_since", since).where(
        F.col("last_loan_date").isNull() | (F.col("months_since") > months)
    )


def first_loan_delay(members: DataFrame, loans: DataFrame) -> DataFrame:
    """Days from registration to first loan (negative when the loan came first)."""
    first = loans.groupBy(F.col("issued_member_id").alias("member_id")).agg(F.min("issued_date").alias("first_loan_date"))
    regs = distinct_members(members).where(F.col("reg_date").isNotNull()).select("member_id", "reg_date")
    return regs.join(first, "member_id", "inner").select(
        "member_id", "reg_date", "first_loan_date",
        F.datediff("first_loan_date", "reg_date").alias("delay_days"),
    )


def registration_cohort_retention(members: DataFrame, loans: DataFrame) -> DataFrame:
    """Share of each registration-month cohort borrowing n months after joining."""
    regs = distinct_members(members).where(F.col("reg_date").isNotNull()).select(
        "member_id", "reg_date", dates.month_start("reg_date").alias("cohort")
    )
    sizes = regs.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        loans.select(F.col("issued_member_id").alias("member_id"), "issued_date")
        .join(regs, "member_id", "inner")
        .withColumn("months_after", dates.month_boundaries(F.col("reg_date"), F.col("issued_date")).cast("int"))
        .where(F.col("months_after") >= 0)
        .groupBy("cohort", "months_after")
        .agg(F.count_distinct("member_id").alias("active"))
    )
    return active.join(sizes, "cohort", "inner").select(
        "cohort", "months_after", "active", "cohort_size", (F.col("active") / F.col("cohort_size")).alias("retention")
    )


def member_category_profile(loans: DataFrame, books: DataFrame) -> DataFrame:
    """Each member's loans per category, with shares and ranks."""
    per = (
        L.with_category(L.distinct_loans(loans), books)
        .where(F.col("issued_member_id").isNotNull() & F.col("category").isNotNull())
        .groupBy("issued_member_id", "category")
        .agg(F.count("issued_id").alias("loans"))
    )
    w = Window.partitionBy("issued_member_id")
    return per.select(
        "issued_member_id", "category", "loans",
        (F.col("loans") / F.sum("loans").over(w)).alias("share"),
        F.row_number().over(w.orderBy(F.desc("loans"), F.asc("category"))).cast("int").alias("member_rank"),
    )


def member_rfm_segments(loans: DataFrame, members: DataFrame, books: DataFrame, as_of=None) -> DataFrame:
    """Recency, frequency and rental value scored in quintiles per borrowing member.

    Scores come from each member's position in three total orders; positions
    are computed by range partitioning (see ``global_position``), so no sort
    needs all members in one task.
    """
    today = dates.report_date(as_of)
    counted = L.with_price(L.distinct_loans(loans.where(F.col("issued_date") <= dates.date_literal(today))), books)
    per = counted.groupBy(F.col("issued_member_id").alias("member_id")).agg(
        F.max("issued_date").alias("last"),
        F.count("issued_id").alias("frequency"),
        F.coalesce(F.sum("rental_price"), F.lit(Decimal("0.00"))).cast("decimal(20,2)").alias("monetary"),
    )
    base = per.join(distinct_members(members).select("member_id"), "member_id", "left_semi").select(
        "member_id", F.datediff(dates.date_literal(today), F.col("last")).alias("recency_days"), "frequency", "monetary"
    )
    n = base.count()
    if n == 0:
        return base.select(
            "member_id", "recency_days", "frequency", "monetary",
            *[F.lit(None).cast("int").alias(c) for c in ("r_score", "f_score", "m_score")],
            F.lit(None).cast("string").alias("segment"),
        )
    base = storage.stage(base, "rfm_base")

    def score(order, name):
        ranked = global_position(base.select("member_id", "recency_days", "frequency", "monetary"), order, "_p")
        return ranked.select("member_id", (1 + F.floor(5 * (F.col("_p") - 1) / F.lit(n))).cast("int").alias(name))

    r = score([F.desc("recency_days"), F.asc("member_id")], "r_score")
    f = score([F.asc("frequency"), F.asc("member_id")], "f_score")
    m = score([F.asc("monetary"), F.asc("member_id")], "m_score")
    return (
        base.join(r, "member_id").join(f, "member_id").join(m, "member_id")
        .withColumn("segment", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")))
    )


def overdue_notices(loans: DataFrame, returns: DataFrame, members: DataFrame, as_of=None, loan_days: int = 30,
                    rate: Decimal | str = Decimal("0.50")) -> DataFrame:
    """One reminder per member with overdue loans: address, titles and fine due."""
    old = L.distinct_loans(loans.where(dates.older_than("issued_date", as_of, loan_days)))
    over = L.open_loans(old, returns).where(F.col("issued_member_id").isNotNull())
    age = dates.days_since("issued_date", as_of)
    per = over.groupBy("issued_member_id").agg(
        F.count(F.lit(1)).alias("n_overdue"),
        F.array_sort(F.collect_list(F.when(
            F.col("issued_book_name").isNotNull(),
            F.struct("issued_date", "issued_id", "issued_book_name"),
        ))).alias("_t"),
        F.sum(age * F.lit(Decimal(str(rate)))).cast("decimal(38,2)").alias("total_fine"),
    )
    who = distinct_members(members).select(
        F.col("member_id").alias("issued_member_id"), "member_name", "member_address"
    )
    return per.join(who, "issued_member_id", "left").select(
        "issued_member_id", "member_name", "member_address", "n_overdue",
        F.transform("_t", lambda s: s["issued_book_name"]).alias("titles"), "total_fine",
    )


# ---------------------------------------------------------------- jobs


def member_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = Library(spark, data_dir)
    return member_activity(lib.members, lib.loans, lib.returns)


def dormant_members_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = Library(spark, data_dir)
    return dormant_members(lib.members, lib.loans)


def first_loan_delay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = Library(spark, data_dir)
    return first_loan_delay(lib.members, lib.loans)


def registration_cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = Library(spark, data_dir)
    return registration_cohort_retention(lib.members, lib.loans)


def member_category_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = Library(spark, data_dir)
    return member_category_profile(lib.loans, lib.books)


def member_rfm_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = Library(spark, data_dir)
    return member_rfm_segments(lib.loans, lib.members, lib.books)


def overdue_notices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = Library(spark, data_dir)
    return overdue_notices(lib.loans, lib.returns, lib.members)


# ------------------------------------------------ expected results as SQL (DuckDB)

_BASE = """
WITH dl AS (SELECT DISTINCT * FROM issued_status),
dm AS (SELECT DISTINCT * FROM members),
cat AS (SELECT isbn, MIN(category) AS category, MIN(rental_price) AS rental_price FROM books GROUP BY isbn)
"""

MEMBER_ACTIVITY_SQL = _BASE + """,
f AS (SELECT dl.*, NOT EXISTS (SELECT 1 FROM return_status r WHERE r.issued_id = dl.issued_id) AS is_open FROM dl),
per AS (SELECT issued_member_id AS member_id, COUNT(issued_id) AS loans, COUNT(DISTINCT issued_book_isbn) AS distinct_books,
               COUNT(*) FILTER (WHERE is_open) AS open_loans,
               COUNT(*) FILTER (WHERE is_open AND DATE '2026-06-01' - issued_date > 30) AS overdue_loans,
               MIN(issued_date) AS first_loan_date, MAX(issued_date) AS last_loan_date
        FROM f GROUP BY 1)
SELECT dm.member_id, dm.member_name, COALESCE(loans, 0)::BIGINT AS loans, COALESCE(distinct_books, 0)::BIGINT AS distinct_books,
       COALESCE(open_loans, 0)::BIGINT AS open_loans, COALESCE(overdue_loans, 0)::BIGINT AS overdue_loans,
       first_loan_date, last_loan_date
FROM dm LEFT JOIN per USING (member_id)
"""

DORMANT_MEMBERS_SQL = _BASE + """,
last AS (SELECT issued_member_id AS member_id, MAX(issued_date) AS last_loan_date FROM issued_status
         WHERE issued_date <= DATE '2026-06-01' GROUP BY 1),
j AS (SELECT dm.member_id, dm.member_name, dm.reg_date, last.last_loan_date,
             CAST((2026 - year(last_loan_date)) * 12 + 6 - month(last_loan_date) AS INTEGER) AS months_since
      FROM dm LEFT JOIN last USING (member_id))
SELECT * FROM j WHERE last_loan_date IS NULL OR months_since > 12
"""

FIRST_LOAN_DELAY_SQL = _BASE + """,
first AS (SELECT issued_member_id AS member_id, MIN(issued_date) AS first_loan_date FROM issued_status GROUP BY 1)
SELECT dm.member_id, dm.reg_date, first.first_loan_date, CAST(first.first_loan_date - dm.reg_date AS INTEGER) AS delay_days
FROM dm JOIN first USING (member_id) WHERE dm.reg_date IS NOT NULL
"""

REGISTRATION_COHORT_RETENTION_SQL = _BASE + """,
regs AS (SELECT member_id, reg_date, CAST(date_trunc('month', reg_date) AS DATE) AS cohort FROM dm WHERE reg_date IS NOT NULL),
sizes AS (SELECT cohort, COUNT(*) AS cohort_size FROM regs GROUP BY 1),
a AS (SELECT regs.cohort, CAST((year(i.issued_date) - year(regs.reg_date)) * 12 + month(i.issued_date) - month(regs.reg_date) AS INTEGER) AS months_after,
             regs.member_id
      FROM issued_status i JOIN regs ON regs.member_id = i.issued_member_id),
act AS (SELECT cohort, months_after, COUNT(DISTINCT member_id) AS active FROM a WHERE months_after >= 0 GROUP BY ALL)
SELECT act.cohort, months_after, active, cohort_size, active / cohort_size AS retention FROM act JOIN sizes USING (cohort)
"""

MEMBER_CATEGORY_PROFILE_SQL = _BASE + """,
per AS (SELECT dl.issued_member_id, cat.category, COUNT(DISTINCT dl.issued_id) AS loans
        FROM dl JOIN cat ON cat.isbn = dl.issued_book_isbn
        WHERE dl.issued_member_id IS NOT NULL AND cat.category IS NOT NULL GROUP BY ALL)
SELECT issued_member_id, category, loans, loans / SUM(loans) OVER (PARTITION BY issued_member_id) AS share,
       CAST(ROW_NUMBER() OVER (PARTITION BY issued_member_id ORDER BY loans DESC, category) AS INTEGER) AS member_rank
FROM per
"""

MEMBER_RFM_SEGMENTS_SQL = _BASE + """,
per AS (SELECT dl.issued_member_id AS member_id, MAX(dl.issued_date) AS last, COUNT(DISTINCT dl.issued_id) AS frequency,
               CAST(COALESCE(SUM(cat.rental_price), 0) AS DECIMAL(20,2)) AS monetary
        FROM dl LEFT JOIN cat ON cat.isbn = dl.issued_book_isbn
        WHERE dl.issued_date <= DATE '2026-06-01' GROUP BY 1),
b AS (SELECT member_id, CAST(DATE '2026-06-01' - last AS INTEGER) AS recency_days, frequency, monetary
      FROM per WHERE member_id IN (SELECT member_id FROM members)),
n AS (SELECT COUNT(*) AS n FROM b),
s AS (SELECT b.*,
        CAST(1 + floor(5 * (ROW_NUMBER() OVER (ORDER BY recency_days DESC, member_id) - 1) / n.n) AS INTEGER) AS r_score,
        CAST(1 + floor(5 * (ROW_NUMBER() OVER (ORDER BY frequency, member_id) - 1) / n.n) AS INTEGER) AS f_score,
        CAST(1 + floor(5 * (ROW_NUMBER() OVER (ORDER BY monetary, member_id) - 1) / n.n) AS INTEGER) AS m_score
      FROM b, n)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS segment FROM s
"""

OVERDUE_NOTICES_SQL = _BASE + """,
o AS (SELECT dl.*, DATE '2026-06-01' - issued_date AS age FROM dl
      WHERE NOT EXISTS (SELECT 1 FROM return_status r WHERE r.issued_id = dl.issued_id)
        AND DATE '2026-06-01' - issued_date > 30 AND issued_member_id IS NOT NULL),
per AS (SELECT issued_member_id, COUNT(*) AS n_overdue,
               list(issued_book_name ORDER BY issued_date, issued_id) FILTER (WHERE issued_book_name IS NOT NULL) AS titles,
               CAST(SUM(age * 0.50) AS DECIMAL(38,2)) AS total_fine
        FROM o GROUP BY 1)
SELECT per.issued_member_id, dm.member_name, dm.member_address, n_overdue, COALESCE(titles, []) AS titles, total_fine
FROM per LEFT JOIN dm ON dm.member_id = per.issued_member_id
"""
