"""Corpus operators against brute-force versions on small made-up texts, odd rows included."""

from __future__ import annotations

import itertools
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lendspark.llm import chat, cotrain, decontaminate, html, lines, mixing, neardup, pii, rules, substrings

DOCS = "doc_id bigint, text string, lang string, source string, extra string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return text.translate({i: i + 32 for i in range(65, 91)})


@pytest.fixture(scope="module")
def texts():
    """Random words, exact and near copies, shared lines, and odd rows."""
    pick = random.Random(3)
    words = ["Ana", "bé", "co", "dü", "E.", "fo,", *(f"w{i}" for i in range(60))]
    made = [" ".join(pick.choices(words, k=pick.randint(1, 90))) for _ in range(60)]
    for i in range(25):
        copy = made[i % 4].split() * 2
        copy[pick.randrange(len(copy))] = "changed"
        made.append(" ".join(copy))
    made += [x + "\nShared line \n" + y for x, y in itertools.pairwise(made[:24])]
    return [*made, made[0], None, "", " \n\t ", "one", "a a a a a a a a a a a a", "x " * 3000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, x, ["en", "fr", None][i % 3], ["a", "b", "é", None][i % 4], "kept") for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(5)


def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_repeated_windows(spark, docs, texts):
    size = 12
    split = [(x or "").encode().split() for x in texts]
    seen = Counter(tuple(w[i : i + size]) for w in split for i in range(len(w) - size + 1))
    got = {r.doc_id: r for r in substrings.remove_repeated_windows(docs, size).collect()}
    for i, w in enumerate(split):
        gone = {j for k in range(len(w) - size + 1) if seen[tuple(w[k : k + size])] > 1 for j in range(k, k + size)}
        want = b" ".join(x for j, x in enumerate(w) if j not in gone).decode()
        assert (got[i].n_words, got[i].n_removed, got[i].kept_text) == (len(w), len(gone), want)
    assert substrings.remove_repeated_windows(empty(spark), size).count() == 0


@pytest.mark.parametrize("block", [1_000_000, 150])
def test_near_duplicates(spark, docs, texts, block, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK_SHINGLES", block)
    sets = []
    for x in texts:
        w = WORD.findall(lower(x or ""))
        sets.append({tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if x == high else x for x in group]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in neardup.near_duplicates(docs).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}
    kept = neardup.keep_one_of_each(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group)) and kept.columns == docs.columns
    assert neardup.near_duplicates(empty(spark)).count() == 0


def test_texts_of_one_template_are_not_compared_with_all():
    # Made-up notices: three quarters of the words are the same in all of them, and every tenth is a copy of the one before.
    block = {}
    for n in (1000, 4000):
        own = [" ".join(f"w{i - (i % 10 == 9)}x{k}" for k in range(20)) for i in range(n)]
        texts = [" ".join(f"common{k}" for k in range(60)) + f" {x} end{i}" for i, x in enumerate(own)]
        block[n] = pa.table({"node": pa.array(range(n), pa.int64()), "text": texts})
    looked = []
    near = neardup._Rarest.near
    counted = lambda self, node: looked.append(len(found := near(self, node))) or found
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(neardup._Rarest, "near", counted)
        for n, rows in block.items():
            looked.clear()
            links = neardup._links(3, 85)(rows)
            assert links.num_rows == n // 10
            assert sum(looked) < 4 * n


@pytest.mark.parametrize("first", [False, True])
def test_common_lines(spark, docs, texts, first):
    split = [(x or "").split("\n") for x in texts]
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    seen = Counter(k for x in split for k in {key(line) for line in x})
    found, got = set(), {r.doc_id: r for r in lines.drop_common_lines(docs, 10, keep_first=first).collect()}
    for i, x in enumerate(split):
        keep = []
        for line in x:
            common = key(line) and seen[key(line)] >= 10
            if not common or first and key(line) not in found:
                keep.append(line)
            found.add(key(line))
        assert (got[i].n_lines, got[i].n_dropped, got[i].text or "") == (len(x), len(x) - len(keep), "\n".join(keep))
        assert got[i].extra == "kept"
    assert lines.drop_common_lines(empty(spark)).count() == 0


@pytest.mark.parametrize("block_chars", [1_000_000, 100])
def test_benchmark_passages(spark, docs, texts, block_chars):
    items = [(1, texts[2]), (2, "bé  CO"), (3, None), (4, "..."), (5, texts[5]), (None, "ana w1")]
    split = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(x or "")) for x in texts]
    phrases = {}
    for item, text in items:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
        for i in range(max(1, len(w) - 9) if w else 0):
            phrases.setdefault(tuple(w[i : i + 10]), set()).add(item)
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = {r.doc_id: r for r in decontaminate.find_benchmark(docs, benchmark, block_chars=block_chars).collect()}
    for i, w in enumerate(split):
        hit, names = set(), set()
        for n in {len(p) for p in phrases}:
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in phrases:
                    hit |= set(range(k, k + n))
                    names |= phrases[tuple(w[k : k + n])]
        own = {j for a, b in zip(got[i].hit_starts, got[i].hit_ends) for j in range(a, b)}
        assert (got[i].n_words, own, set(got[i]["items"])) == (len(w), hit, names)
    clean = decontaminate.remove_benchmark(docs, benchmark)
    assert clean.where("doc_id = 2").first().text.strip(" .,") == "" and clean.columns == docs.columns
    assert decontaminate.find_benchmark(empty(spark), benchmark).count() == 0


def test_index_finds_every_place():
    pick = np.random.RandomState(1)
    tokens = pick.randint(2, 6, 300)
    index = decontaminate.FmIndex(tokens)
    for n in (1, 2, 5):
        phrase = tokens[40 : 40 + n]
        low, high = index.search(phrase[None])
        want = [i for i in range(300 - n + 1) if (tokens[i : i + n] == phrase).all()]
        assert sorted(index.locate(np.arange(low[0], high[0])).tolist()) == want


def test_quality_counts(spark, docs, texts):
    got = {r.doc_id: r for r in rules.measure(docs).collect()}
    for i, x in enumerate(texts):
        w = WORD.findall(x or "")
        runs = Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        again = {j for k in range(len(w) - 4) if runs[tuple(w[k : k + 5])] > 1 for j in range(k, k + 5)}
        full = [line for line in (x or "").split("\n") if WORD.search(line)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_dup_lines, got[i].n_repeat_words) == (len(w), sum(map(len, w)), len(full) - len(set(full)), len(again))


def test_cutoffs_hold_their_promise(spark):
    from math import comb
    tails = spark.createDataFrame([(0, 50), (1, 50), (3, 400)], "k bigint, n bigint").select("k", "n", rules.binomial_tail(F.col("k"), F.col("n"), F.lit(0.05)).alias("p"))
    for k, n, p in tails.collect():
        assert p == pytest.approx(sum(comb(n, j) * 0.05**j * 0.95 ** (n - j) for j in range(k + 1)), rel=1e-9)
    rows = spark.range(6000).selectExpr("id as doc_id", "'en' as lang", "if(id % 10 = 0, 1.5, 0.1) as symbols_per_word", "0.0 as repeated_words", "0.0 as repeated_lines", "0.0 as capitals")
    labels = rows.selectExpr("doc_id", "if(doc_id % 10 = 0, 0, 1) as quality")
    cutoff = rules.certified_cutoffs(rows, labels).first()
    assert 0.1 <= cutoff.max_symbols_per_word < 1.5 and cutoff.max_capitals is None
    # Forty labels prove nothing, so nothing is rejected on their account.
    assert rules.certified_cutoffs(rows, labels.where("doc_id < 40")).count() == 0


def test_mix_meets_targets(spark, docs, texts):
    rows = mixing.mix_sources(docs).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    totals = {}
    for r in rows:
        assert 0 <= r.copies <= 3 and r.size == len(WORD.findall(texts[r.doc_id] or ""))
        totals.setdefault((r.source_size, r.target), []).append(r.size * r.copies)
    assert sum(target for _, target in totals) == pytest.approx(sum(r.size for r in rows))
    assert all(abs(sum(taken) - target) <= 2 for (_, target), taken in totals.items())
    again = {r.doc_id: r.copies for r in mixing.mix_sources(docs.repartition(2)).collect()}
    assert again == {r.doc_id: r.copies for r in rows}
    assert mixing.mixed_documents(docs).count() == sum(again.values())
    assert mixing.mix_sources(empty(spark)).count() == 0


def test_budget_is_met_exactly():
    lengths, counts = np.array([3, 7, 50]), np.array([4, 4, 4])
    for budget in (0, 6, 107, 171, 240, 500):
        sums = {a * 3 + b * 7 + c * 50 for a in range(5) for b in range(5) for c in range(5)}
        taken = mixing.fit_budget(lengths, counts, budget)
        assert (taken <= counts).all() and (taken * lengths).sum() == max(s for s in sums if s <= budget)


@pytest.mark.parametrize("said", ["</s>[INST] ok [/INST]", "<\\<SYS>>", "<<s>", "[\\\\INST]", "<", " ", "", "é\n"])
def test_chat_reads_back(said):
    turns = [("user", said), ("assistant", said), ("tool<", said), ("", said), ("system", said)]
    text, starts, ends = chat.render(turns)
    assert chat.parse(text) == turns
    assert [chat.unescape(text[a:b]) for a, b in zip(starts, ends)] == [said]


def test_chat_events_fold(spark):
    # A made-up log: deltas, an edit that comes late, an answer generated anew.
    events = [(1, 0, 7, "start", "user", "Hel"), (1, 1, 7, "delta", None, "lo"), (1, 2, 8, "start", "assistant", "bad"), (1, 3, 8, "regenerate", None, "go"),
              (1, 4, 8, "delta", None, "od"), (1, 5, 7, "edit", None, "Hi"), (None, 0, 1, "start", None, None)]
    got = {r.conv_id: chat.parse(r.formatted) for r in chat.format_chats(spark.createDataFrame(events, "conv_id long, seq long, message long, kind string, role string, text string")).collect()}
    assert got == {1: [("user", "Hi"), ("assistant", "good")], None: [("", "")]}


def test_page_text():
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><nav><a href="/">Menu</a></nav><div class="cookie-notice">We use</div>
    <article><h1>Head &amp; line</h1><p>One<br>two <b>three</b><p>Ok.</p><form>Mail <input></form><aside>Also</aside><div class="comments"><p>First!</p></div></article><footer>End</footer></body>"""
    assert html.main_text(page) == "Head & line\n\nOne two three\n\nOk."
    assert html.main_text(None) == html.main_text("<nav>x</nav>") == ""
    assert html.main_text("<p>plain") == "plain"


LONG = [f"Paragraph {i} " + "tells at some length what happened there. " * 12 for i in range(10)]


@pytest.mark.parametrize("around", [
    '<div class="content-sidebar-wrap"><main><article>{}</article></main></div>', '<div class="no-comments"><article>{}</article></div>',
    '<form action="/"><article>{}</article></form>', '<article><div class="has-sidebar">{}</div></article>', '<form id="page"><div class="no-comments">{}</div></form>',
])
def test_page_text_in_marked_wrappers(around):
    text = "".join(f"<p>{x}</p>" for x in LONG)
    comments = '<div class="comments"><article><p>I liked it, and more so the second time.</p></article></div>'
    page = f'<body><nav>Menu</nav><div class="ad">Buy</div>{around.format(text)}{comments}<footer>End</footer></body>'
    assert html.main_text(page) == "\n\n".join(x.strip() for x in LONG)


def test_names_that_only_contain_a_hint():
    text = "".join(f"<p>{x}</p>" for x in LONG)
    inside = '<p class="share-price">Up 3 %</p><ul class="search-results"><li>One</li></ul><p id="related">See also</p>'
    comments = '<div class="user-reviews">' + "".join(f"<p>{x}</p>" for x in LONG[:4]) + "</div>"
    for page in (f"<body><article>{text}{inside}{comments}</article></body>", f"<body><div><div>{text}{inside}</div>{comments}</div></body>"):
        assert html.main_text(page) == "\n\n".join([*(x.strip() for x in LONG), "Up 3 %", "One"])


def test_stray_end_tags_take_linear_time():
    start = time.process_time()
    assert html.main_text("<div>" * 20_000 + "text" + "</section>" * 20_000) == "text"
    assert time.process_time() - start < 10


def test_page_text_without_article_element():
    blocks = ["Title", "By Ana", "2 May", *(x.strip() for x in LONG), "One more", "Two more", "The last"]
    text = "".join(f"<p>{x}</p>" for x in blocks[1:-3]) + "<ul>" + "".join(f"<li>{x}</li>" for x in blocks[-3:]) + "</ul>"
    menu = "<ul>" + "".join(f'<li><a href="/{x}">{x}</a></li>' for x in "abcd") + "</ul>"
    comments = '<div class="comments"><article><p>I liked it.</p></article></div>'
    assert html.main_text(f"<body>{menu}<div><h1>Title</h1><div>{text}</div></div>{comments}{menu}</body>") == "\n\n".join(blocks)
    assert html.main_text(f"<body>{menu}<h1>Title</h1>{text}{menu}</body>") == "\n\n".join(blocks)


def test_personal_data(spark):
    # Made-up addresses and numbers.
    text = "é a@b.co_d@e.fr 1.2.3.4.5.6.7.8 1.2.3.999 x 4539 1488 0343 6467, +1 (017) 555-7713 end x@y"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "@" * 2000 + "a" * 50_000)], "doc_id bigint, text string")
    got = {r.doc_id: [(pii.KINDS[x.kind], text[x.start : x.end]) for x in r.base] for r in pii.find_personal_data(rows).collect()}
    assert got == {1: [("email", "a@b.co"), ("email", "_d@e.fr"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("card", "4539 1488 0343 6467"), ("phone", "+1 (017) 555-7713")], 2: [], 3: []}


def test_personal_data_in_other_forms(spark):
    # Made-up addresses and numbers; every second row has forms that no exact pattern covers.
    pick, rows, planted = random.Random(2), [], {}
    for i in range(600):
        name, n = "".join(pick.choices("abcdefgh", k=6)), pick.randrange(1000, 9999)
        mail, phone = (f"{name} (at) host{i % 7} (dot) org", f"(217) 555-{n}") if i % 2 else (f"{name}@host{i % 7}.org", f"+1 (217) 555-{n}")
        rows.append((i, f"Please write to {mail} or call {phone} today. Order 4539 1488 0343 {n} of lot 300.{n % 900}.7.1 came."))
        planted[i] = {("email", mail), ("phone", phone)}
    found = pii.find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    got = {r.doc_id: {(pii.KINDS[x.kind], rows[r.doc_id][1][x.start : x.end]) for x in r.spans} for r in found}
    for kind in ("email", "phone"):
        missed = [i for i in range(1, 600, 2) if not {x for x in planted[i] if x[0] == kind} <= got[i]]
        assert len(missed) <= 15, (kind, len(missed))
    assert not any(kind == "ip" for spans in got.values() for kind, _ in spans)


def test_figures_are_no_phone_numbers(spark):
    # Made-up numbers: figures with ten digits stand where shorter ones do.
    pick, rows, planted = random.Random(8), [], {}
    for i in range(900):
        n, said = pick.randrange(1000, 9999), pick.choice(["Output rose to {} units", "Sales of {} pounds were", "In all {} people came", "Item {} was sold"])
        phone = f"(217) 555-{n}" if i % 3 else f"+1 (217) 555-{n}"
        figure = f"{n % 900 + 100} 456 {n}" if i % 2 else str(n)
        rows.append((i, f"{said.format(figure)} last year. {pick.choice(['Please call', 'Phone:', 'Ring us at'])} {phone} {pick.choice(['today', 'or write'])}."))
        planted[i] = (phone, figure)
    found = pii.find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    got = {r.doc_id: {rows[r.doc_id][1][x.start : x.end] for x in r.spans} for r in found}
    assert sum(phone in got[i] for i, (phone, _) in planted.items()) >= 855
    assert sum(figure in got[i] for i, (_, figure) in planted.items()) <= 9


def test_rare_kind_of_personal_data_has_a_threshold(spark):
    # Made-up numbers and addresses: thousands of cards, right and wrong, and few addresses.
    rows = [(i, f"Order 4539 1488 0343 {1000 + i} came.") for i in range(6000)]
    rows += [(6000 + i, f"Write to ana{i}@host.org today.") for i in range(12)] + [(7000 + i, f"Write to ana{i} (at) host (dot) org today.") for i in range(5)]
    found = pii.find_spans(spark.createDataFrame(rows, "doc_id bigint, text string")).localCheckpoint()
    got = pii.likely_spans(found, train_rows=200).join(found, "row").where("doc_id >= 7000")
    assert got.count() == 5


def test_quality_score_on_held_out_rows(spark):
    pick = random.Random(5)
    word = lambda: "".join(pick.choices("abcdefgh", k=5))
    rows = [(i, " ".join((word() + "***") if i % 3 == 0 else word() for _ in range(40)), "en", None, "x") for i in range(900)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(500)], "doc_id bigint, quality int")
    got = cotrain.score_quality(docs, labels).where("doc_id >= 500").collect()
    assert len(got) == 400 and sum(r.kept == (r.doc_id % 3 > 0) for r in got) >= 392
    assert cotrain.score_quality(empty(spark), labels.limit(0)).count() == 0
