"""Each text operator against a plain Python version of what it promises."""

import random
import re
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F

from tests.llm.data import documents, words
from tunestar.llm import chat, decontamination, html_text, licenses, line_dedup, near_duplicates, personal_data, quality_classifier, quality_rules, sentencepieces
from tunestar.llm.jobs import model_file

SPACE = r"[\x20\x09-\x0D]+"


def split(text):
    return [w for w in re.split(SPACE, text or "") if w]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, h, 0.5, "x") for i, t, h in documents()]
    # "kept" and "size" clash with names the operators use themselves.
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept double, size string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_pieces_equal_the_library(docs, empty):
    sp = sentencepiece.SentencePieceProcessor(model_file=model_file())
    rows = sentencepieces.encode_and_decode(docs, model_file()).collect()
    texts = Counter((i, t or "") for i, t, _ in documents())
    assert Counter((r.doc_id, tuple(r.ids), r.decoded) for r in rows) == Counter(
        {(i, tuple(sp.encode(t, add_eos=True)), sp.decode(sp.encode(t, add_eos=True))): n for (i, t), n in texts.items()}
    )
    assert sentencepieces.encode_and_decode(empty, model_file()).count() == 0


def test_piece_table_on_random_texts():
    with open(model_file(), "rb") as f:
        table, sp = sentencepieces.PieceTable(f.read()), sentencepiece.SentencePieceProcessor(model_file=model_file())
    r = random.Random(3)
    for _ in range(1500):
        text = "".join(r.choice("ab cdeht \n1209.,-=_/()éß漢▁") for _ in range(50))
        assert table.encode(text).tolist() == sp.encode(text, add_eos=True)


def near_groups(rows):
    sets = []
    for i, t, _ in rows:
        w = [x.lower() for x in split(t)]
        sets.append((i, {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())))
    root = {i: i for i, _ in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in sets:
        for j, b in sets:
            if i is not None and j is not None and a and b and 100 * len(a & b) >= 75 * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return Counter((i, len(s), find(i)) for i, s in sets)


def test_near_duplicates_equal_all_pairs(docs, empty):
    got = near_duplicates.near_duplicates(docs).collect()
    assert Counter(tuple(r) for r in got) == near_groups(documents())
    assert near_duplicates.near_duplicates(empty).count() == 0
    kept = near_duplicates.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} & {30, 31, 32, 40, 41, 42, 43, 44, 45} == {30}


def test_large_group_of_near_copies(spark):
    base = words(150, 9)
    rows = []
    for i in range(1500):
        r, text = random.Random(i), list(base)
        for _ in range(r.randrange(5) if i else 0):
            text[r.randrange(150)] = f"x{r.random()}"
        rows.append((i, " ".join(text), None))
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: c for i, _, c in near_groups(rows)}


def test_single_partners_within_a_large_group(spark, monkeypatch):
    """Texts of one form, half alike, of which each has one near copy only; and copies that hold on to the original or to each other."""
    monkeypatch.setattr(near_duplicates, "NODE_LIMIT", 20)
    monkeypatch.setattr(near_duplicates, "CLUSTER_LIMIT", 20)
    monkeypatch.setattr(near_duplicates, "PART", 15)
    form, rows = words(90, 11), []
    for i in range(150):
        own = form + words(32, 1000 + i)
        rows += [(2 * i, " ".join(own), None), (2 * i + 1, " ".join([*own[:-4], "an", "other", "end"]), None)]
    r = random.Random(12)
    for i in range(200):
        text = words(100, 13)
        for _ in range(r.randrange(1, 5) if i else 0):
            text[r.randrange(100)] = f"y{r.randrange(40)}"
        rows.append((1000 + i, " ".join(text), None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    expected = {i: c for i, _, c in near_groups(rows)}
    assert got == expected and sum(expected[2 * i + 1] == 2 * i for i in range(150)) == 150


def test_repeated_lines_equal_all_pairs(spark, empty):
    long = words(60, 4)
    edited = long[:59] + ["other"]
    rows = [(1, " ".join(long) + "\nshort line\nfive words are enough here"), (2, "short line\n" + " ".join(edited)), (3, "five  words are enough\there\n\nlast"), (4, None), (5, "")]
    rows.append((6, " ".join(words(40, 8)) + "\n" + " ".join(long)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in line_dedup.repeated_lines(docs).collect()} == {(2, 0), (2, 1), (3, 0), (6, 1)}
    left = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert left == {1: rows[0][1], 2: "", 3: "\nlast", 4: None, 5: "", 6: " ".join(words(40, 8))}
    assert line_dedup.repeated_lines(empty).count() == 0


def test_repeated_short_lines(spark):
    rows = [(1, "All rights reserved.\n\nOne\nfour words stand here"), (2, "\nAll  rights reserved. \nall rights\n\nOne"), (3, "One\nOne two\nfour words stand here\nOne two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in line_dedup.repeated_lines(docs).collect()} == {(2, 1), (2, 4), (3, 0), (3, 2), (3, 3)}


def test_repeated_lines_among_many_edits_of_one_line(spark):
    r = random.Random(8)
    base, lines = words(60, 4), []
    for _ in range(60):
        line = list(base[: r.choice([20, 50, 60])])
        for _ in range(r.randrange(4)):
            line[r.randrange(len(line))] = f"new{r.randrange(50)}"
        lines.append(line)
    sets = [{tuple(line[k : k + 5]) for k in range(len(line) - 4)} for line in lines]
    later = {(j // 6, j % 6) for j in range(60) if any(100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) for i in range(j))}
    rows = [(d, "\n".join(" ".join(line) for line in lines[6 * d : 6 * d + 6])) for d in range(10)]
    assert 10 < len(later) < 59
    assert {tuple(x) for x in line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()} == later


def test_quality_measures(docs, empty):
    got = quality_rules.quality_verdicts(docs)
    for r in got.collect():
        w = split(r.text)
        windows = Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        repeated = {k + j for k in range(len(w) - 4) if windows[tuple(w[k : k + 5])] > 1 for j in range(5)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert r.kept is False or not r.base_failed
    assert got.count() == docs.count()
    assert quality_rules.quality_verdicts(empty).count() == 0


def test_failing_host_takes_its_documents_along(spark):
    rows = [(f"host{h}", i >= 10 - h) for h in range(10) for i in range(10)] * 30
    rows += [("small", True)]
    verdicts = {r.host: r for r in quality_rules.host_verdicts(spark.createDataFrame(rows, "source string, failed boolean")).collect()}
    assert verdicts["host9"].host_failed and not verdicts["host1"].host_failed
    # One failing document says less about its host than three hundred.
    assert verdicts["small"].failure_share < 0.95


def test_benchmark_items_are_found_after_edits(spark, docs, empty):
    item = words(40, 77)
    edited = item[:10] + ["new"] + item[10:20] + item[21:]
    texts = [(1, " ".join(words(50, 6) + item + words(20, 7))), (2, " ".join(words(9, 6) + edited)), (3, " ".join(words(300, 8))), (4, None), (5, "a")]
    benchmark = spark.createDataFrame([(9, " ".join(item)), (10, "too short"), (11, None)], "item_id long, text string")
    table = spark.createDataFrame(texts, "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.benchmark_matches(table, benchmark).collect()}
    assert set(found) == {(1, 9), (2, 9)}
    assert (found[1, 9].distance, found[1, 9].first_word) == (0, 50) and 0 < found[2, 9].distance <= 3
    assert {r.doc_id for r in decontamination.without_benchmark(table, benchmark).collect()} == {3, 4, 5}
    assert decontamination.benchmark_matches(empty, benchmark).count() == 0


def test_benchmark_items_are_found_after_lost_and_added_words(spark):
    item = words(15, 78)
    lost, added = item[:4] + item[5:9] + item[10:], item[:4] + ["new"] + item[4:9] + ["more"] + item[9:]
    edits = {1: lost, 2: added, 3: item[:7] + item[8:], 4: item[1:]}
    rows = [(i, " ".join(words(30, i) + e + words(30, i + 9))) for i, e in edits.items()] + [(i + 10, " ".join(e)) for i, e in edits.items()]
    benchmark = spark.createDataFrame([(9, " ".join(item))], "item_id long, text string")
    found = decontamination.benchmark_matches(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {r.doc_id: (r.distance, r.first_word, r.n_words) for r in found if r.doc_id not in (4, 14)} == {
        1: (2, 30, 13), 2: (2, 30, 17), 3: (1, 30, 14), 11: (2, 0, 13), 12: (2, 0, 17), 13: (1, 0, 14)
    }
    assert {r.doc_id: r.distance for r in found if r.doc_id in (4, 14)} == {4: 1, 14: 1}


def test_personal_data(spark, empty):
    # Made-up addresses and numbers.
    text = "é mail a.b@c.example, ip 10.0.0.256 or 10.0.0.25; card 4539 1488 0343 6467 not 4539 1488 0343 6468; +1 (555) 010-9999, GB82 WEST 1234 5698 7654 32"
    rows = personal_data.personal_data(spark.createDataFrame([(1, text), (2, None), (3, "1" * 20000 + "a" * 20000)], "doc_id long, text string")).collect()
    found = {r.doc_id: [(s.kind, text[s.start : s.stop]) for s in r.spans] for r in rows}
    assert found[1] == [("email", "a.b@c.example"), ("ip", "10.0.0.25"), ("card", "4539 1488 0343 6467"), ("phone", "+1 (555) 010-9999"), ("iban", "GB82 WEST 1234 5698 7654 32")]
    assert found[2] == found[3] == []
    assert personal_data.personal_data(empty).count() == 0


def test_account_numbers_whatever_follows(spark):
    # Made-up texts around the specimen numbers that banks print.
    numbers = ["GB82 WEST 1234 5698 7654 32", "BE68 5390 0754 7034", "GB82WEST12345698765432"]
    after = ["", " BIC ABCDEFGH", " 100 EUR", " AND MORE", ".", " and more", " GB82 WEST 1234 5698 7654 32"]
    texts = [f"To {n}{a}" for n in numbers for a in after] + ["GB83 WEST 1234 5698 7654 32", "xGB82 WEST 1234 5698 7654 32"]
    rows = personal_data.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id: [texts[r.doc_id][s.start : s.stop] for s in r.spans if s.kind == "iban"] for r in rows}
    assert [found[i] for i in range(len(texts))] == [[n] + ([a.strip()] if a.startswith(" GB82") else []) for n in numbers for a in after] + [[], []]


def test_quality_rules_leave_other_columns_alone(spark):
    names = ["n_words", "kept", "failed", "host_failed", "failure_share", "host", "removed_lines", "n", "_size"]
    text = " ".join(words(40, 1))
    docs = spark.createDataFrame([(1, text, "h", *range(9)), (2, "few words", "h", *range(9))], ["doc_id", "text", "source", *names])
    assert [tuple(r) for r in quality_rules.good_documents(docs, max_share=0.9).collect()] == [(1, text, "h", *range(9))]
    judged = quality_rules.quality_verdicts(docs, max_share=0.9)
    assert {r.doc_id: (r.n_words, r.kept, r.failed, r.host_failed) for r in judged.collect()} == {1: (40, True, 2, 3), 2: (2, False, 2, 3)}
    assert sorted(map(tuple, line_dedup.without_copied_documents(docs).collect())) == sorted(map(tuple, docs.collect()))


def test_licenses(spark, empty):
    rows = [(1, "x UNDER the-MIT license\nAll rights reserved."), (2, None), (3, "rights of all"), (4, "This work is licensed under the GNU General Public License, version 3.")]
    got = {r.doc_id: r for r in licenses.license_labels(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(p) for p in got[1].places] == [(1, "mit")] and got[1].notices == ["all-rights-reserved"] and got[1].n_words == 8
    assert (got[2].n_words, got[2].notices, got[3].notices, got[4].notices) == (0, [], [], ["gpl-3"])
    assert licenses.license_labels(empty).count() == 0


def test_wrapped_license_notices(spark):
    mit = "# Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software and associated documentation\n# files (the Software), to deal"
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:"
    rows = [(1, mit), (2, "Some text\n\n" + bsd), (3, "All rights\nreserved."), (4, "All of it is new\nand rights are for those who\nhave reserved")]
    got = {r.doc_id: r.notices for r in licenses.license_labels(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ["mit"], 2: ["bsd"], 3: ["all-rights-reserved"], 4: []}


def test_every_speaker_gets_a_rendering(spark):
    # Made-up chat turns.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello"), (1, 2, "bob", "Hello"), (1, 3, None, None), (2, 0, "system", "alone"), (None, 0, "ann", "lost")]
    got = {r.perspective: r for r in chat.perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert set(got) == {"ann", "bob", "unknown"} and got["bob"].n_turns == 4
    r = got["bob"]
    assert [r.rendered[s.start : s.start + s.length] for s in r.assistant_spans] == ["Hello<|im_end|>"]
    assert "<|im_start|>user name=ann\nHi<|im_end|>" in r.rendered and r.rendered.startswith("<|im_start|>system\n")


def test_page_text(spark):
    page = '<html><head><title>t</title></head><body><nav>menu</nav><div class="cookie-notice">ok?</div><article><h1>A &amp; B</h1><p>one<b> two</b><p>three</article><div class="comments">me too</div><footer>end'
    site = [(i, "http://h.example/p", f'<body><div class="top">Same on all</div><div class="text"><p>Story {i} is new</p></div></body>') for i in range(12)]
    rows = [(100, None, page), (101, "x", None), (102, "x", ""), *site]
    got = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert (got[100], got[101], got[102]) == ("A & B one two three", "", "")
    assert all(got[i] == f"Story {i} is new" for i in range(12))


def test_page_wrapper_keeps_its_own_texts(spark):
    links = "".join(f"<p><a href='/{k}'>Link {k}</a></p>" for k in range(10))
    site = [(i, "http://h.example/p", f"<body><div class='wrap'>{links}<p>Story {i}</p><p>goes on {i}</p><div class='end'><p>and ends {i}</p></div></div></body>") for i in range(12)]
    # The same few words on all pages, in a layout of its own on each.
    site += [(i, "http://t.example/p", f"<body><div class='facts'>{'<p>yes</p>' * i}<h2>no</h2></div></body>") for i in range(20, 32)]
    got = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(site, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"Story {i} goes on {i} and ends {i}" for i in range(12))
    assert all(got[i] == "yes " * i + "no" for i in range(20, 32))


def test_main_text_in_wrappers_named_after_their_layout():
    def text(body):
        return " ".join(t for _, t in html_text.page_blocks(f"<body>{body}</body>"))

    comments = "<div class='comments'>Replies<article>me too</article></div>"
    story = "<article><p>Story</p><div class='share'>Tell all</div></article>"
    assert text(f"<div class='content-sidebar-wrap'><main><header>Title</header>{story}{comments}</main><div class='sidebar'>links</div></div>") == "Title Story"
    assert text(f"<div class='has-sidebar'><div id='nav-wrap'>{story}</div>{comments}</div>") == "Story"
    assert text(f"<a>Skip</a><div class='has-sidebar'>{story}</div>{comments}") == "Skip Story"
    assert text(f"{story}<div class='sidebar'><article>Teaser</article></div>{comments}") == "Story"
    assert text(f"<div><p>Story</p></div>{comments}") == "Story"
    assert text("<aside><article>Teaser</article></aside>") == ""


def test_articles_survive_copies_and_class_names(spark):
    """Copies of one page under several addresses, titles in their own header, and boards for notices."""
    story = "<article><h1>Head</h1><div class='text'><p>The story</p><div><p>goes on</p></div></div></article>"
    site = [(i, f"http://h.example/p?ref={i}", f"<body><div class='top'>Top</div>{story}</body>") for i in range(10)]
    site += [(i, f"http://d.example/p?ref={i}", "<body><div class='text'><p>One page</p></div></body>") for i in range(20, 30)]
    site += [(40, None, "<article><header class='entry-header'><h1>Title</h1></header><div class='notice-board'>All</div><div class='site-notice'>No</div></article>")]
    got = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(site, "page_id long, url string, html string")).collect()}
    assert all(got[i].endswith("Head The story goes on") for i in range(10))
    assert all(got[i] == "One page" for i in range(20, 30)) and got[40] == "Title All"
    assert html_text.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_classifier_without_bad_examples(spark):
    """Good texts of words, bad ones of repeated marks; only some good ones are labelled."""
    rows = [(i, " ".join(words(60 + i % 50, i)) if i % 10 < 6 else "| # " * (20 + i % 30)) for i in range(2000)]
    docs = spark.createDataFrame([*rows, (5000, None), (5001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(0, 2000, 2) if i % 10 < 6], "doc_id long, quality int")
    found = {r.doc_id: r.score for r in quality_classifier.scores(docs, quality_classifier.fit(docs, labels, F.lit(True))).collect()}
    assert sum((found[i] >= 0.7) == (i % 10 < 6) for i in range(2000)) > 1950 and all(0 <= s <= 1 for s in found.values()) and len(found) == 2002
    x = quality_classifier.features([t for _, t in rows])
    good = [i % 10 < 6 for i in range(2000)]
    assert 0.55 < quality_classifier.class_prior(x[good], x) < 0.7
    nothing = quality_classifier.fit(docs, labels.where("false"), F.lit(True))
    assert {r.score for r in quality_classifier.scores(docs, nothing).collect()} == {0.5}
    assert quality_classifier.scores(docs.where("false"), quality_classifier.fit(docs.where("false"), labels, F.lit(True))).count() == 0
