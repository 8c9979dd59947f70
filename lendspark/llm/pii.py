"""Personal data in documents: exact patterns, and further spans that boosted trees find likely.

Four kinds are found by pattern and check: e-mail addresses, IP addresses, card
numbers and phone numbers.  These always count.  Looser patterns propose more
spans, such as phone numbers without a country code or addresses written out
with "(at)" and "(dot)".  Gradient-boosted trees score them by the words and
characters around them and by their format, leaving out what only tells an exact
span from a looser one.  The trees learn from the proposals themselves: those
that lie on an exact span are positive, those that cannot be what they look like
are negative, and all others have no label.  Ordinary figures, too short or too
long for a phone number, are negative as well: they show the trees between which
words figures stand, so that an amount of ten digits is left alone.  A threshold per kind is calibrated
on all labelled proposals that the trees were not fitted on, so that among those
above it at least ``PRECISION`` are positive; the unlabelled ones above it are
added.

Everything runs as DataFrame operations and Spark's own tree learner.  Patterns
use possessive quantifiers and start only where a run of characters starts, so
long texts without spaces take linear time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.sources import storage

KINDS = ["email", "ip", "card", "phone"]
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++ ?(?:@|[(\[]at[)\]]) ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]{1,4}(?: ?[.,] ?[0-9]{1,4}){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,18}(?![0-9])",
    "phone": r"(?<![0-9])\(?[0-9]{2,4}\)?[ .-][0-9]{3}[ .-][0-9]{3,4}(?![0-9])",
}
# Figures that no kind claims.
FIGURE = r"(?<![0-9A-Za-z.,+@-])[0-9]{1,7}(?:[ .,][0-9]{3})*+(?![0-9A-Za-z@-]|[.,][0-9])"
TRAIN_ROWS = 50_000  # proposals that trees are fitted on, at most
PRECISION = 0.98
CONTEXT = 24  # characters before and after a proposal that are looked at
FEATURES = ["kind_number", "digits", "letters", "groups", "sign_before", "letter_before", "digit_before", "letter_after", "digit_after", "sign_after", "words_before"]


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^(?:{BYTE}\.){{3}}{BYTE}$"),
        "card": F.length(digits).between(13, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """All matches as (kind, start, end, value); positions count characters, and end is exclusive.

    The pieces between the matches give the positions.
    """
    number = F.lit(KINDS.index(kind))
    pieces, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast("array<struct<kind:int,start:int,end:int,value:string>>")

    def add(s: Column, x: Column) -> Column:
        start = s["at"] + F.length(x["piece"])
        end = start + F.length(x["value"])
        span = F.struct(number.alias("kind"), start.alias("start"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(s["found"], F.array(span)).alias("found"))

    pairs = F.filter(F.zip_with(pieces, values, lambda piece, value: F.struct(piece.alias("piece"), value.alias("value"))), lambda x: x["value"].isNotNull())
    found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda s: s["found"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def find_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, a ``row`` number, the exact ``base`` spans, and the ``proposed`` ones and other ``figures`` with their surroundings."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), text.alias("text"), text.rlike("[0-9]").alias("digits"), text.contains("@").alias("at"))
    none = F.array().cast("array<struct<kind:int,start:int,end:int,value:string>>")
    needs = {"email": F.col("at"), "ip": F.col("digits"), "card": F.col("digits"), "phone": F.col("digits") & F.col("text").contains("+")}
    exact = lambda kind: F.filter(_matches(F.col("text"), PATTERNS[kind], kind), lambda x: _valid(kind, x["value"]))
    base = {f"_{k}": F.when(needs[k], exact(k)).otherwise(none) for k in KINDS}
    needs |= {"email": F.col("at") | F.col("text").rlike(r"[(\[]at[)\]]"), "phone": F.col("digits")}
    loose = {f"_loose_{k}": F.when(needs[k], _matches(F.col("text"), LOOSE[k], k)).otherwise(none) for k in KINDS}
    around = lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"), x["value"].alias("value"), F.substring("text", F.greatest(x["start"] - CONTEXT + 1, F.lit(1)), F.least(x["start"], F.lit(CONTEXT))).alias("before"), F.substring("text", x["end"] + 1, F.lit(CONTEXT)).alias("after"))
    found = rows.withColumns(base).withColumns(loose).withColumn("_figures", F.when(F.col("digits"), _matches(F.col("text"), FIGURE, "phone")).otherwise(none))
    apart = lambda x: ~F.exists(F.concat(*base, *loose), lambda y: (y["start"] < x["end"]) & (y["end"] > x["start"]))
    plain = F.transform(F.concat(*base), lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    return found.select("doc_id", "row", plain.alias("base"), F.transform(F.concat(*loose), around).alias("proposed"),
                        F.transform(F.filter("_figures", apart), around).alias("figures"))


def _impossible() -> Column:
    """Whether a proposal cannot be of its kind: a wrong checksum or length, a number too large, a host without a name."""
    digits, value = F.regexp_replace("value", "[^0-9]", ""), F.regexp_replace("value", " ", "")
    wrong = {
        "email": ~F.regexp_replace(value, r"[(\[]dot[)\]]", ".").rlike(r"\.[A-Za-z][A-Za-z0-9-]*[A-Za-z0-9]$"),
        "ip": ~_valid("ip", value),
        "card": ~_valid("card", digits),
        "phone": ~_valid("phone", digits),
    }
    return reduce(lambda a, b: a | b, [(F.col("kind") == KINDS.index(kind)) & x for kind, x in wrong.items()])


def _described(found: DataFrame) -> DataFrame:
    """A row per proposal, with its features and its label: 1 on an exact span of its kind, 0 if it is proven wrong, else null."""
    every = F.concat(*[F.transform(c, lambda x: F.struct(F.lit(c == "figures").alias("figure"), x.alias("p"))) for c in ("proposed", "figures")])
    each = found.select("row", "base", F.explode(every).alias("e")).select("row", "base", "e.figure", "e.p.*")
    # Without a country code before it, and with signs for written-out ones, an exact span looks like a looser one.
    each = each.withColumn("around", F.regexp_replace("before", r"\+[0-9 ().-]*$", ""))
    each = each.withColumn("plain", F.regexp_replace("value", r" ?[(\[](?:at|dot)[)\]] ?", "."))
    # The length of a figure would tell it from a phone number, so it is shown in the form of one.
    form = F.when(F.pmod(F.xxhash64("row", "start"), F.lit(2)) == 0, "217 555 0100").otherwise("(217) 555-0100")
    each = each.withColumn("plain", F.when(F.col("figure"), form).otherwise(F.col("plain")))
    count = lambda pattern: F.length(F.regexp_replace("plain", pattern, "")).cast("double")
    flag = lambda column, pattern: F.col(column).rlike(pattern).cast("double")
    words = lambda column: F.regexp_extract_all(F.lower(column), F.lit(r"\p{L}+"), F.lit(0))
    covers = lambda b: (b["start"] < F.col("end")) & (b["end"] > F.col("start"))
    meets = F.exists("base", lambda b: (b["kind"] == F.col("kind")) & covers(b))
    other = F.exists("base", lambda b: (b["kind"] != F.col("kind")) & covers(b))
    described = each.withColumns({
        "label": F.when(F.col("figure"), 0.0).when(meets, 1.0).when(other | _impossible(), 0.0), "kind_number": F.col("kind").cast("double"),
        "digits": count("[^0-9]"), "letters": count("[^A-Za-z]"), "groups": F.size(F.split("plain", "[^0-9A-Za-z]+")).cast("double"),
        "sign_before": flag("around", r"[^\sA-Za-z0-9]\s?$"), "letter_before": flag("around", "[A-Za-z]$"), "digit_before": flag("around", r"[0-9]\s?$"),
        "letter_after": flag("after", "^[A-Za-z]"), "digit_after": flag("after", "^[0-9]"), "sign_after": flag("after", r"^[^\sA-Za-z0-9]"),
        "words": F.concat(F.slice(F.reverse(words("around")), 1, 2), F.transform(F.slice(words("after"), 1, 1), lambda x: F.concat(F.lit("> "), x))),
    })
    return HashingTF(inputCol="words", outputCol="words_before", numFeatures=128).transform(described).drop("base", "value", "plain", "before", "around", "after", "words", "figure")


def likely_spans(found: DataFrame, train_rows: int = TRAIN_ROWS, precision: float = PRECISION) -> DataFrame:
    """``row`` and ``span`` for the proposals beyond the exact spans that the trees accept.

    Trees are fitted on at most ``train_rows`` labelled proposals, and on half of
    them if there are fewer; thresholds on all others.  Without both kinds of
    examples, nothing is accepted.
    """
    described = _described(found)
    labelled = described.where("label is not null")
    chosen = F.pmod(F.xxhash64("row", "kind", "start"), F.lit(1_000_000))
    share = int(min(0.5, train_rows / max(labelled.count(), 1)) * 1_000_000)
    sample = storage.stage(labelled.where(chosen < share), "proposals")
    if sample.agg(F.countDistinct("label")).first()[0] < 2:
        return described.where(F.lit(False)).select("row", F.struct("kind", "start", "end").alias("span"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = GBTClassifier(maxIter=10, maxDepth=4, seed=1).fit(vectors.transform(sample))
    score = lambda rows: trees.transform(vectors.transform(rows)).withColumn("score", F.floor(vector_to_array("probability")[1] * 50).cast("int"))
    # At most 51 scores per kind.
    scores: dict[int, list] = {}
    for r in score(labelled.where(chosen >= share)).groupBy("kind", "score").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("good")).orderBy(F.desc("score")).collect():
        scores.setdefault(r.kind, []).append(r)
    limits = {}
    for kind, rows in scores.items():
        n = good = 0
        for r in rows:
            n, good = n + r.n, good + r.good
            if good >= precision * n:
                limits[kind] = r.score
    over = reduce(lambda a, b: a | b, [(F.col("kind") == kind) & (F.col("score") >= limit) for kind, limit in limits.items()], F.lit(False))
    return score(described.where("label is null")).where(over).select("row", F.struct("kind", "start", "end").alias("span"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, the exact ``base`` spans and all ``spans`` of every row, sorted by kind and start.

    Spans are (kind, start, end) with kinds numbered as in KINDS.  A null text
    has none.  Spans of different kinds may overlap.
    """
    found = storage.stage(find_spans(docs), "spans")
    more = likely_spans(found).groupBy("row").agg(F.collect_list("span").alias("more"))
    spans = F.array_sort(F.concat("base", F.coalesce("more", F.array().cast("array<struct<kind:int,start:int,end:int>>"))))
    return found.drop("proposed", "figures").join(more, "row", "left").select("doc_id", "base", spans.alias("spans"))


def _joined(spans: str) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", names[x["kind"]], x["start"].cast("string"), x["end"].cast("string"))), ",")


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the exact spans, and all spans found."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    of_kind = lambda number: F.filter("base", lambda x: x["kind"] == number)
    counts = [F.size(of_kind(i)).cast("bigint").alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_joined("base"), 256).alias("base_sha256"), _joined("spans").alias("spans"))
