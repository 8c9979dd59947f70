"""A quality score for documents from two classifiers that teach each other.

One classifier sees the words and characters of a text, the other only what is
known about the page: source, language, size and layout.  Both start from the
labelled documents.  In every round each one labels the unlabelled documents it
is surest about, and the other learns from them: from how they look on average,
per label and kind of page, so a round is two aggregations over all documents.  In the end each is calibrated
on labelled documents held out from all rounds, and the two are combined into
one probability for every document of the corpus.

Only the labelled documents are sampled, at most ``max_rows`` of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm import spans
from lendspark.sources import storage

BINS = 256
HASHED = 32  # values of source and of language
ROUNDS, CONFIDENT = 4, 0.1  # share of the unlabelled documents handed over in a round
STEPS = 600  # of a twentieth, to either side of even log-odds
VIEWS = ["text_view", "page_view"]
SYMBOL, CAPITAL = spans.byte_class(b"#*$%&|<>!"), spans.byte_class(bytes(range(65, 91)))


def views(chunk: spans.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """The features of a chunk's texts and of its pages, one row per document."""
    n, data = chunk.rows.num_rows, chunk.data
    starts, ends, rows = chunk.words()
    count = lambda rows: np.bincount(rows, minlength=n)
    size, words = np.diff(chunk.offsets), count(rows)
    per = lambda x, of: x / np.maximum(of, 1)
    # Groups of three bytes, hashed; those across two rows are left out.
    wide = data.astype(np.uint32)
    groups = (wide[:-2] * 961 + wide[1:-1] * 31 + wide[2:]) * np.uint32(2654435761) >> np.uint32(24) if len(data) > 2 else wide[:0]
    at = chunk.row_of(np.arange(len(groups)))
    inside = np.arange(len(groups)) + 2 < chunk.offsets[at + 1]
    bins = np.bincount(at[inside] * BINS + groups[inside], minlength=n * BINS).reshape(n, BINS)
    hashes = spans.hash_spans(data, starts, ends)
    pairs = np.unique(np.stack((rows.astype(np.uint64), hashes)), axis=1)[0].astype(np.int64) if len(rows) else rows
    repeats = rows[1:][(hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])] if len(rows) else rows
    text = np.column_stack((np.sqrt(per(bins, np.maximum(size - 2, 1)[:, None])), per(count(pairs), words), per(count(repeats), words), per(count(chunk.row_of(np.flatnonzero(SYMBOL[data]))), words), per(count(chunk.row_of(np.flatnonzero(CAPITAL[data]))), size), np.log1p(words) / 10))
    lines = count(chunk.row_of(np.flatnonzero(data == 10))) + 1
    page = [np.log1p(size) / 10, np.log1p(lines) / 5, np.log1p(size / lines) / 10, per(words, size), size == 0]
    for name in ("source", "lang"):
        codes = np.array([hash_name(x) for x in chunk.rows.column(name).to_pylist()])
        page += list((codes[:, None] == np.arange(HASHED)).T)
    return text, np.column_stack(page).astype(float)


def hash_name(name: str | None) -> int:
    data = np.frombuffer((name or "").encode(), np.uint8)
    return int(spans.hash_spans(data, np.array([0]), np.array([len(data)]))[0] % HASHED)


def logistic(x: np.ndarray, y: np.ndarray, weights: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Coefficients of a logistic regression over weighted rows, the intercept last, by Newton's method."""
    x = np.column_stack((x, np.ones(len(x))))
    w = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(12):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (weights * (p - y)) + penalty * w
        step = np.linalg.solve((x * (weights * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + np.diag(penalty), slope)
        w -= step * min(1.0, 10 / (1e-9 + np.abs(step).max()))
    return w


def logit(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return x @ w[:-1] + w[-1]


Example = tuple[np.ndarray, np.ndarray, np.ndarray]  # features, labels, weights


def _fit(labelled: np.ndarray, y: np.ndarray, taught: Example | None) -> np.ndarray:
    x, labels, weights = labelled, y, np.ones(len(y))
    if taught is not None:
        x, labels, weights = (np.concatenate(pair) for pair in zip((x, labels, weights), taught, strict=True))
    return logistic(x, labels, weights)


def _odds(batch: pa.RecordBatch, weights: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Both views of staged documents, and their log-odds."""
    found = [batch.column(name).flatten().to_numpy().reshape(batch.num_rows, -1) for name in VIEWS]
    return found, [logit(x, w) for x, w in zip(found, weights, strict=True)]


def _levels(weights: list[np.ndarray]):
    """How many documents each view gives which log-odds, in steps."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 2 * STEPS + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                for view, odds in enumerate(_odds(batch, weights)[1]):
                    counts[view] += np.bincount(_step(odds), minlength=2 * STEPS + 1)
        view, step = np.nonzero(counts)
        yield pa.record_batch([pa.array(view, pa.int32()), pa.array(step, pa.int32()), pa.array(counts[view, step])], ["view", "step", "n"])

    return run


def _step(odds: np.ndarray) -> np.ndarray:
    return np.clip(np.round(odds * 20), -STEPS, STEPS).astype(np.int64) + STEPS


def _lessons(weights: list[np.ndarray], limits: list[tuple[int, int]]):
    """What each view is sure about, for the other one: sums of its features by label and kind of page."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int, int], tuple[int, np.ndarray]] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            found, odds = _odds(batch, weights)
            group = batch.column("kind").to_numpy()
            for view, (low, high) in enumerate(limits):
                steps = _step(odds[view])
                for label, sure in ((0, steps <= low), (1, steps >= high)):
                    for kind in np.unique(group[sure]):
                        rows = found[1 - view][sure & (group == kind)]
                        n, total = sums.get((1 - view, label, int(kind)), (0, 0))
                        sums[1 - view, label, int(kind)] = n + len(rows), total + rows.sum(axis=0, dtype=float)
        for (view, label, kind), (n, total) in sums.items():
            yield pa.record_batch([pa.array([x]) for x in (view, label, kind, n)] + [pa.array([total])], ["view", "label", "kind", "n", "total"])

    return run


def _limits(levels: DataFrame, share: float) -> list[tuple[int, int]]:
    """Per view, up to which step it is sure that a document is bad, and from which that it is good."""
    counts = np.zeros((2, 2 * STEPS + 1), np.int64)
    for r in levels.groupBy("view", "step").agg(F.sum("n").alias("n")).collect():  # one row per step
        counts[r["view"], r["step"]] = r["n"]
    limits = []
    for view in counts:
        n = CONFIDENT * view.sum()
        low = int(np.searchsorted(np.cumsum(view), n * (1 - share), "right")) - 1
        high = 2 * STEPS + 1 - int(np.searchsorted(np.cumsum(view[::-1]), n * share, "right"))
        limits.append((min(low, STEPS - 20), max(high, STEPS + 20)))
    return limits


def co_train(labelled: list[np.ndarray], y: np.ndarray, others: DataFrame, rounds: int = ROUNDS) -> tuple[list[np.ndarray], float]:
    """Weights of both views, calibrated, and the log-odds of a good document.

    ``labelled`` holds the feature matrices of the two views, ``others`` the
    staged features of all documents without a label.  Every fifth labelled
    document is kept for calibration.
    """
    held = np.arange(len(y)) % 5 == 0
    if len(np.unique(y[~held])) < 2 or len(np.unique(y[held])) < 2:
        share = (y.sum() + 1) / (len(y) + 2)
        prior = float(np.log(share / (1 - share)))
        return [np.append(np.zeros(x.shape[1]), prior) for x in labelled], prior
    share = float(y[~held].mean())
    taught: list[Example | None] = [None, None]
    for _ in range(rounds):
        weights = [_fit(labelled[view][~held], y[~held], taught[view]) for view in (0, 1)]
        limits = _limits(others.mapInArrow(_levels(weights), "view int, step int, n bigint"), share)
        parts = others.mapInArrow(_lessons(weights, limits), "view bigint, label bigint, kind bigint, n bigint, total array<double>")
        # At most one row per partition and kind of page is added up to one per kind.
        cells = parts.select("view", "label", "kind", "n", F.posexplode("total")).groupBy("view", "label", "kind", "pos").agg(F.sum("n").alias("n"), F.sum("col").alias("total"))
        rows = cells.groupBy("view", "label", "kind").agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("pos", "total"))).alias("total")).orderBy("view", "label", "kind").collect()
        for view in (0, 1):
            own = [r for r in rows if r["view"] == view]
            if own:
                n = np.array([r["n"] for r in own], float)
                means = np.array([[x["total"] for x in r["total"]] for r in own]) / n[:, None]
                # However many documents were taught, they weigh no more than the labelled ones.
                taught[view] = means, np.array([r["label"] for r in own], float), n * min(1.0, (~held).sum() / n.sum())
    out = []
    for view in (0, 1):
        weights = _fit(labelled[view][~held], y[~held], taught[view])
        odds = logit(labelled[view][held], weights)
        scale = logistic(odds[:, None], y[held], np.ones(held.sum()), 1e-3)
        out.append(np.append(weights[:-1] * scale[0], weights[-1] * scale[0] + scale[1]))
    return out, float(np.log(share / (1 - share)))


FEATURES = "doc_id bigint, kind bigint, text_view array<float>, page_view array<float>"


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in spans.chunks(batches):
        lists = []
        for view in views(chunk):
            offsets = np.arange(len(view) + 1, dtype=np.int32) * view.shape[1]
            lists.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(view.astype(np.float32).reshape(-1))))
        kind = [hash_name(f"{source} {lang}") for source, lang in zip(*(chunk.rows.column(c).to_pylist() for c in ("source", "lang")), strict=True)]
        yield pa.record_batch([chunk.rows.column("doc_id"), pa.array(kind, pa.int64()), *lists], ["doc_id", "kind", *VIEWS])


def fit_quality(features: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> tuple[list[np.ndarray], float]:
    """:func:`co_train` on at most about ``max_rows`` labelled documents, drawn by a hash of ``doc_id``, and on all others.

    Labelled documents that are not drawn count as unlabelled.
    """
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(min(1.0, max_rows / max(known.count(), 1)) * 1_000_000)
    sampled = F.broadcast(known.where(drawn))  # at most about max_rows short rows
    rows = features.join(sampled, "doc_id").orderBy("doc_id", "text_view").toArrow()
    both = []
    for name in VIEWS:
        values = rows[name].combine_chunks().flatten().to_numpy()
        both.append(values.reshape(rows.num_rows, -1).astype(float) if rows.num_rows else np.zeros((0, 1)))
    shuffled = np.random.RandomState(0).permutation(rows.num_rows)
    others = features.join(sampled, "doc_id", "left_anti")
    return co_train([x[shuffled] for x in both], rows["quality"].to_numpy()[shuffled].astype(float), others)


def _score(weights: list[np.ndarray], prior: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            # Nothing was learned without labels: then a view has no weights but the intercept.
            found = [batch.column(name).flatten().to_numpy().reshape(batch.num_rows, -1) for name in VIEWS]
            odds = [logit(x, w) if len(w) == x.shape[1] + 1 else np.full(len(x), w[-1]) for x, w in zip(found, weights, strict=True)]
            text, page, both = (1 / (1 + np.exp(-np.clip(x, -30, 30))) for x in (*odds, odds[0] + odds[1] - prior))
            yield pa.record_batch([batch.column("doc_id"), pa.array(text), pa.array(page), pa.array(both), pa.array(both >= 0.5)], ["doc_id", "text_score", "page_score", "score", "kept"])

    return run


def score_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """``doc_id``, the chance of good quality by text, by page and by both (``score``), and ``kept`` (at least one half).

    ``docs`` has ``doc_id``, ``text``, ``source`` and ``lang``; ``labels`` has
    ``doc_id`` and ``quality`` (1 good, 0 bad).  Nulls count as empty.  Without
    labels of both kinds every document gets the share of good labels, smoothed.
    """
    features = storage.stage(docs.select("doc_id", "text", "source", "lang").mapInArrow(_features, FEATURES), "features")
    weights, prior = fit_quality(features, labels, max_rows)
    return features.mapInArrow(_score(weights, prior), "doc_id bigint, text_score double, page_score double, score double, kept boolean")


def quality_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document."""
    return score_quality(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
