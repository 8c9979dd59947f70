"""Learned jobs: late-return risk, book recommendations and category filling.

All three learn from the circulation tables with Spark ML or with grouped
counts, and report a held-out quality figure next to their output, so a
regression in the data or the model is visible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, NGram, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendspark.functions import dates
from lendspark.operators import loans as L
from lendspark.operators.ranking import global_position, position_in_group, top_k_per_group
from lendspark.sources import storage
from lendspark.sources.tables import BOOK_COLUMNS, Library

DEFAULT_CUTOFF = dt.date(2025, 12, 1)

# ---------------------------------------------------------------- late returns

# Prior weight (in loans) of the overall late rate when smoothing per-key rates.
SMOOTHING = 20.0


RATE_KEYS = {"member": "issued_member_id", "book": "issued_book_isbn", "category": "category", "branch": "branch_id"}
RATE_FEATURES = [f"{name}_{what}" for name in RATE_KEYS for what in ("rate", "n")] + ["issue_month"]


def late_features(rows: DataFrame) -> DataFrame:
    """``rows`` with smoothed late rates of each loan's member, book, category and branch, and the issue month.

    Rates are learned from the rows whose ``part`` is ``train``.  Such a row is
    taken out of its own rates, so no feature depends on the loan's own return.
    """
    train = rows.where("part = 'train'")
    n, late = train.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    trained = F.col("part") == "train"
    own, one = F.when(trained, F.col("label")).otherwise(0.0), F.when(trained, 1.0).otherwise(0.0)
    prior = (F.lit(late) - own) / F.greatest(F.lit(float(n)) - one, F.lit(1.0))
    out = rows.withColumn("issue_month", F.month("issued_date").cast("double"))
    for name, key in RATE_KEYS.items():
        counts = train.groupBy(key).agg(F.sum("label").alias("_late"), F.count(F.lit(1)).cast("double").alias("_loans"))
        others = lambda total, mine: F.coalesce(F.col(total) - mine, F.lit(0.0))
        out = out.join(counts, key, "left").withColumns({
            f"{name}_rate": (others("_late", own) + prior * SMOOTHING) / (others("_loans", one) + SMOOTHING),
            f"{name}_n": F.log1p(others("_loans", one)),
        }).drop("_late", "_loans")
    return out


def late_return_model(loans: DataFrame, returns: DataFrame, books: DataFrame, employees: DataFrame,
                      as_of=None, loan_days: int = 30, cutoff: dt.date = DEFAULT_CUTOFF) -> dict[str, DataFrame]:
    """Scores for open loans and the test-set AUC.

    Labels: a returned loan is late when its earliest dated return came more
    than ``loan_days`` after issue.  Loans issued before ``cutoff`` train the
    model, later returned ones test it.
    """
    spark = loans.sparkSession
    today = dates.date_literal(dates.report_date(as_of))
    cut = dates.date_literal(cutoff)
    known = returns.where(F.col("issued_id").isNotNull()).groupBy("issued_id").agg(
        F.min("return_date").alias("_returned"), F.lit(True).alias("_has_return"))
    # Returns come first, while the loans still lie by their id.
    base = L.with_branch(L.with_category(L.distinct_loans(loans).join(known, "issued_id", "left"), books), employees)
    issued, dated = F.col("issued_date"), F.col("_returned").isNotNull()
    part = F.when(dated & (issued < cut), "train").when(dated & (issued <= today), "test").when(F.col("_has_return").isNull() & (issued <= today), "open")
    rows = base.select("issued_id", "issued_date", *RATE_KEYS.values(), part.alias("part"),
                       (F.datediff("_returned", "issued_date") > loan_days).cast("double").alias("label"))
    features = storage.stage(late_features(storage.stage(rows.where("part is not null"), "late_loans")), "late_features")
    train, test, open_loans = (features.where(F.col("part") == name) for name in ("train", "test", "open"))
    late_rate = float(train.agg(F.avg("label")).first()[0] or 0.0)
    auc = None
    if train.select("label").distinct().count() < 2:
        # Without both late and on-time examples there is nothing to learn; every
        # open loan gets the observed late rate.
        scores = open_loans.select("issued_id", F.lit(late_rate).alias("p_late"))
    else:
        assembler = VectorAssembler(inputCols=RATE_FEATURES, outputCol="features")
        lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
        model = Pipeline(stages=[assembler, lr]).fit(train)
        if test.select("label").distinct().count() == 2:
            auc = float(BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(model.transform(test)))
        scores = model.transform(open_loans).select("issued_id", F.get(_probabilities("probability"), 1).alias("p_late"))
    metrics = spark.createDataFrame([("test_auc", auc), ("train_late_rate", late_rate)], "metric string, value double")
    return {"scores": scores, "metrics": metrics}


def _probabilities(col: str):
    from pyspark.ml.functions import vector_to_array
    return vector_to_array(F.col(col))


def late_return_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = Library(spark, data_dir)
    out = late_return_model(lib.loans, lib.returns, lib.books, lib.employees)
    return storage.commit(spark, storage.new_run_dir(spark, "late_return_risk"), out)["scores"]


# ---------------------------------------------------------------- recommendations


# Weight (in books) of the overall category mix when estimating a member's taste.
TASTE_PRIOR = 5.0
NO_CATEGORY = "\u0000"
# Stands for the list of the best books of all categories.
ANY_CATEGORY = "\u0001"
# Members whose candidates one task compares; each has about a hundred.
MEMBERS_PER_TASK = 20_000


def borrowed_books(loans: DataFrame, members: DataFrame) -> DataFrame:
    """One row per member and ISBN they borrowed, with ``loans``, their number of loans of it.

    ``known`` tells members with a record, ``n_books`` is the member's number of
    ISBNs, and ``latest`` marks the ISBN of their last loan if they had not
    borrowed it before.  Loans go to their member's task once; all else is
    counted there.
    """
    member = F.col("issued_member_id").alias("member_id")
    lent = loans.where(F.col("issued_book_isbn").isNotNull()).select(
        member, F.col("issued_book_isbn").alias("isbn"), "issued_id", "issued_date").repartition("member_id")
    once = lent.dropDuplicates(["member_id", "isbn", "issued_id"])
    books = once.groupBy("member_id", "isbn").agg(F.count(F.lit(1)).alias("loans"), F.max(F.struct("issued_date", "issued_id")).alias("_last"))
    known = members.select("member_id").distinct().withColumn("known", F.lit(True))
    own = Window.partitionBy("member_id")
    marked = books.join(known, "member_id", "left").select(
        "member_id", "isbn", "loans", F.coalesce("known", F.lit(False)).alias("known"), F.count(F.lit(1)).over(own).alias("n_books"),
        ((F.col("_last") == F.max("_last").over(own)) & (F.col("loans") == 1)).alias("latest"))
    return storage.stage(marked, "borrowed_books")


def passed_over(seen: str, k: int):
    """Those of the different ranks ``seen`` that come before the ``k``-th unseen one, counting from 1."""
    return F.filter(F.sort_array(seen), lambda rank, i: rank - i - 1 < k)


def first_unseen(passed, k: int):
    """The ``k`` lowest unseen ranks, from what :func:`passed_over` gives."""
    return F.array_except(F.sequence(F.lit(1).cast("bigint"), F.size(passed) + F.lit(k).cast("bigint")), passed)


def recommend(history: DataFrame, lent: DataFrame, books: DataFrame, k: int = 10) -> DataFrame:
    """Top-``k`` unseen catalogue books per member of ``history`` (member_id, isbn); ``lent`` has the ``loans`` per isbn.

    score(member, book) = P(category | member) * P(book | category), where the
    member's category mix is smoothed toward the overall mix with a prior of
    ``TASTE_PRIOR`` books, and P(book | category) is the book's share of its
    category's loans.  Within a category the score follows the book's loans,
    so the candidates are exact without scoring every book for every member:
    for each category the member read, its best ``k`` books that they have not
    read; for the others, the best ``k`` of each category (a catalogue-wide list
    of at most ``k`` per category).  A member's candidates are ranks, made,
    looked up and compared in the task that holds the member.
    """
    catalogue = L.isbn_category(books).withColumn("category", F.coalesce("category", F.lit(NO_CATEGORY)))
    pop = catalogue.join(lent, "isbn", "left").withColumn("loans", F.coalesce("loans", F.lit(0)))
    cat_total = pop.groupBy("category").agg(F.sum("loans").alias("cat_loans"), F.count(F.lit(1)).alias("cat_books"))
    total = F.sum("cat_loans").over(Window.partitionBy())
    cat_total = cat_total.withColumn("p_cat_all", F.when(total > 0, F.col("cat_loans") / total).otherwise(F.lit(0.0)))
    ranked = storage.stage(position_in_group(pop, ["category"], [F.desc("loans"), F.asc("isbn")], "rank"), "ranked_books")
    ranked = ranked.join(F.broadcast(cat_total), "category").withColumn(
        "p_book", F.when(F.col("cat_loans") > 0, F.col("loans") / F.col("cat_loans")).otherwise(F.lit(0.0))
    )
    placed = history.join(ranked.select("isbn", "category", "rank", F.least("cat_books", F.lit(k)).alias("n_best")), "isbn", "left")
    taste = placed.repartition("member_id").groupBy("member_id", "category").agg(
        F.count("category").alias("n_c"), F.max("n_best").alias("n_best"), F.collect_list("rank").alias("seen"))
    read = F.when(F.col("category").isNotNull(), F.struct("category", "n_c", passed_over("seen", k).alias("passed")))
    wanted = storage.stage(taste.groupBy("member_id").agg(
        F.collect_list(read).alias("read"), F.sum("n_c").alias("n_seen"), F.coalesce(F.sum("n_best"), F.lit(0)).alias("n_best_read")), "read_ranks")
    # Only the top of each category is ever looked up: as far as some member has read it but for k books.
    depth = wanted.select(F.explode("read").alias("r")).groupBy("r.category").agg((F.max(F.size("r.passed")) + k).alias("depth"))
    shown = ["isbn", "loans", "p_book", "p_cat_all", F.col("category").alias("of_category")]
    tops = ranked.join(F.broadcast(depth), "category").where(F.col("rank") <= F.col("depth")).select("category", "rank", *shown)
    best = ranked.where(F.col("rank") <= k).withColumn("g_rank", F.row_number().over(Window.orderBy(F.desc("loans"), F.asc("isbn"))).cast("bigint"))
    tops = tops.unionByName(best.select(F.lit(ANY_CATEGORY).alias("category"), F.col("g_rank").alias("rank"), *shown))
    others = F.struct(F.lit(ANY_CATEGORY).alias("category"), F.lit(0).cast("bigint").alias("n_c"),
                      F.sequence(F.lit(1).cast("bigint"), F.col("n_best_read") + k).alias("ranks"))
    unread = F.transform("read", lambda r: F.struct(r.category.alias("category"), r.n_c.alias("n_c"), first_unseen(r.passed, k).alias("ranks")))
    cands = (
        wanted.repartition(wanted.count() // MEMBERS_PER_TASK + 1, "member_id")
        .select("member_id", "n_seen", F.col("read.category").alias("categories"), F.explode(F.concat(unread, F.array(others))).alias("r"))
        .select("member_id", "n_seen", "categories", "r.category", "r.n_c", F.explode("r.ranks").alias("rank"))
        .join(F.broadcast(tops), ["category", "rank"])
        .where((F.col("category") != ANY_CATEGORY) | ~F.array_contains("categories", F.col("of_category")))
    )
    scored = cands.select(
        "member_id", "isbn", "loans",
        ((F.col("n_c") + F.lit(TASTE_PRIOR) * F.col("p_cat_all")) / (F.col("n_seen") + F.lit(TASTE_PRIOR)) * F.col("p_book")).alias("score"),
    )
    # A member has few candidates, all in one task already.
    top = top_k_per_group(scored, ["member_id"], [F.desc("score"), F.desc("loans"), F.asc("isbn")], "isbn", k, buckets=1)
    return top.select("member_id", F.col("rank").cast("int"), "isbn", "score")


def popularity_baseline(history: DataFrame, lent: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-borrowed ISBNs each member of ``history`` has not borrowed."""
    ranked = storage.stage(global_position(lent, [F.desc("loans"), F.asc("isbn")], "rank").select("isbn", "rank"), "ranked_isbns")
    seen = history.join(ranked, "isbn", "left").groupBy("member_id").agg(F.collect_list("rank").alias("seen"))
    read = storage.stage(seen.select("member_id", passed_over("seen", k).alias("passed")), "read_ranks")
    depth = (read.agg(F.max(F.size("passed"))).first()[0] or 0) + k
    cands = read.select("member_id", F.posexplode(first_unseen(F.col("passed"), k)).alias("pos", "rank")).join(F.broadcast(ranked.where(F.col("rank") <= depth)), "rank")
    return cands.select("member_id", (F.col("pos") + 1).alias("rank"), "isbn")


def recommendation_quality(loans: DataFrame, books: DataFrame, members: DataFrame, k: int = 10, borrowed: DataFrame | None = None) -> DataFrame:
    """Hit rates of the recommender and of the popularity baseline on held-out latest loans.

    ``borrowed`` is :func:`borrowed_books` of the loans, if it is there already.
    """
    borrowed = borrowed_books(loans, members) if borrowed is None else borrowed
    held_out = F.col("known") & (F.col("n_books") >= 3) & F.col("latest")
    held = borrowed.where(held_out).select("member_id", F.col("isbn").alias("held"))
    lent = borrowed.where(~held_out).groupBy("isbn").agg(F.sum("loans").alias("loans"))
    rest = borrowed.where(F.col("known") & (F.col("n_books") >= 3) & ~F.col("latest")).join(held, "member_id", "left_semi").select("member_id", "isbn")
    n_held = held.count()

    def hit_rate(r):
        hits = held.join(r.select("member_id", F.col("isbn").alias("held")), ["member_id", "held"], "left_semi").count()
        return hits / max(n_held, 1)

    recs, base = recommend(rest, lent, books, k), popularity_baseline(rest, lent, k)
    return loans.sparkSession.createDataFrame(
        [("hit_rate", float(hit_rate(recs))), ("popularity_hit_rate", float(hit_rate(base))), ("held_out", float(n_held))],
        "metric string, value double",
    )


def book_recommendations(loans: DataFrame, books: DataFrame, members: DataFrame, k: int = 10, borrowed: DataFrame | None = None) -> DataFrame:
    """``k`` recommendations for every member with at least three distinct books borrowed.

    ``borrowed`` is :func:`borrowed_books` of the loans, if it is there already.
    """
    borrowed = borrowed_books(loans, members) if borrowed is None else borrowed
    active = borrowed.where(F.col("known") & (F.col("n_books") >= 3)).select("member_id", "isbn")
    return recommend(active, borrowed.groupBy("isbn").agg(F.sum("loans").alias("loans")), books, k)


def book_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = Library(spark, data_dir)
    borrowed = borrowed_books(lib.loans, lib.members)
    out = {
        "recommendations": book_recommendations(lib.loans, lib.books, lib.members, borrowed=borrowed),
        "quality": recommendation_quality(lib.loans, lib.books, lib.members, borrowed=borrowed),
    }
    return storage.commit(spark, storage.new_run_dir(spark, "book_recommendations"), out)["recommendations"]


# ---------------------------------------------------------------- categories

STANDARD_SHARE = 0.005


def _tokens(df: DataFrame) -> DataFrame:
    """Title words, title word pairs, the whole title, author and publisher as one token list."""
    words = F.filter(F.split(F.lower(F.coalesce("book_title", F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    whole = F.array(
        F.concat(F.lit("t:"), F.lower(F.coalesce("book_title", F.lit("")))),
        F.concat(F.lit("a:"), F.coalesce("author", F.lit(""))),
        F.concat(F.lit("p:"), F.coalesce("publisher", F.lit(""))),
    )
    return df.withColumn("_words", words).withColumn("_whole", whole)


def category_model(books: DataFrame, test_share: float = 0.2, seed: int = 7) -> dict[str, DataFrame]:
    """Predicted categories for rows to fill, the filled catalogue and held-out accuracy.

    Standard categories are stored values held by at least 0.5% of rows.  A
    multinomial naive Bayes model over hashed title words, title word pairs,
    the whole title, the author and the publisher is trained on labelled rows
    whose ISBN hashes outside the held-out fifth, and scored on that fifth.
    """
    total = books.count()
    standard = books.groupBy("category").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("category").isNotNull() & (F.col("n") >= STANDARD_SHARE * total)
    ).select("category").withColumn("_std", F.lit(True))
    rows = _tokens(books.join(standard, "category", "left").withColumn("_std", F.coalesce("_std", F.lit(False))))
    features = Pipeline(stages=[
        NGram(n=2, inputCol="_words", outputCol="_pairs"),
        SQLTransformer(statement="SELECT *, concat(_words, _pairs, _whole) AS _tokens FROM __THIS__"),
        HashingTF(inputCol="_tokens", outputCol="features", numFeatures=1 << 18),
    ]).fit(rows.limit(0))
    bucket = F.pmod(F.xxhash64("isbn", F.lit(seed)), F.lit(1000)) / 1000.0
    labelled = rows.where(F.col("_std"))
    train = labelled.where(bucket >= test_share)
    test = labelled.where(bucket < test_share)
    spark = books.sparkSession
    if train.limit(1).count() == 0:
        # No standard category to learn: nothing can be filled.
        return {
            "predictions": rows.where(~F.col("_std")).select("isbn", "category", F.lit(None).cast("string").alias("predicted_category")).limit(0),
            "books": books.select(*BOOK_COLUMNS),
            "quality": spark.createDataFrame([("held_out_accuracy", None)], "metric string, value double"),
        }
    indexer = StringIndexer(inputCol="category", outputCol="label").fit(train)
    nb = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0).fit(
        indexer.transform(features.transform(train))
    )
    names = F.array(*[F.lit(x) for x in indexer.labels])

    def predict(df: DataFrame) -> DataFrame:
        out = nb.transform(features.transform(df))
        return out.withColumn("predicted_category", F.element_at(names, F.col("prediction").cast("int") + 1))

    accuracy = predict(test).agg(F.avg((F.col("predicted_category") == F.col("category")).cast("double"))).first()[0]
    predicted = predict(rows.where(~F.col("_std")))
    predictions = predicted.select("isbn", "category", "predicted_category")
    filled = predicted.select(*[F.col("predicted_category").alias("category") if c == "category" else F.col(c) for c in BOOK_COLUMNS])
    return {
        "predictions": predictions,
        "books": rows.where(F.col("_std")).select(*BOOK_COLUMNS).unionByName(filled),
        "quality": spark.createDataFrame([("held_out_accuracy", float(accuracy or 0.0))], "metric string, value double"),
    }


def category_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = category_model(Library(spark, data_dir).books)
    return storage.commit(spark, storage.new_run_dir(spark, "category_classifier"), out)["predictions"]
