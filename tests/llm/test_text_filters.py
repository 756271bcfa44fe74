"""Duplicates, repeated lines, benchmark leaks, personal data and URLs against brute force on small rows."""
import hashlib
import random
import re

from telemetra.llm import (decontamination, exact_dedup, line_templates, personal_data, similarity_join, url_filter)

SCHEMA = "doc_id long, text string"


def sentence(seed, n):
    """Invented words, so that texts of different seeds have none in common."""
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(n)]


def test_exact_copies(spark):
    rows = [(1, "a"), (2, "a"), (3, "A"), (4, None), (5, ""), (None, "a"), (7, "b" * 100_000), (7, "b" * 100_000)]
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_copies(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {(1, 2, 3, False), (2, 2, 3, True), (None, 2, 3, False), (3, 3, 1, True),
                     (4, 5, 2, False), (5, 5, 2, True), (7, 7, 2, True)}
    assert exact_dedup.exact_copies(spark.createDataFrame([], SCHEMA)).count() == 0
    one = exact_dedup.exact_copies(spark.createDataFrame([(1, "é")], SCHEMA)).first()
    assert one.text_sha256 == hashlib.sha256("é".encode()).hexdigest()


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(3)
    texts = {}
    for group in range(6):
        base = sentence(group, 60)
        for copy in range(12):  # some copies stay similar enough, others don't
            words = list(base)
            for at in draw.sample(range(60), draw.choice((0, 1, 1, 2, 3))):
                words[at] = f"changed{draw.randrange(40)}"
            texts[len(texts) * 3 + 5] = " ".join(words)
    texts |= {1: None, 2: "", 3: "Two words", 4: "two\twords"}
    sets = {}
    for doc_id, text in texts.items():
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = similarity_join.near_duplicates(spark.createDataFrame(list(texts.items()), SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), component[i]) for i in sets}
    assert similarity_join.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_recurring_lines_go_but_for_the_first(spark):
    notice = "Printed on page {} of the annual report by the board"
    docs = [(i, f"{' '.join(sentence(i, 9))}\n{notice.format(i)}\nshort line") for i in range(1, 6)] + [(9, None), (10, "")]
    found = {r.doc_id: r for r in line_templates.drop_recurring_lines(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert found[1].text == docs[0][1] and found[1].dropped_lines == 0
    for i in range(2, 6):
        assert found[i].text == f"{' '.join(sentence(i, 9))}\nshort line" and found[i].dropped_lines == 1
    assert found[9].text is None and found[10].text == ""


def test_different_short_lines_that_start_alike_stay(spark):
    docs = [(i, "\n".join(" ".join(["The", "weather", "in", *sentence(100 * n + i, n - 3)]) for n in range(5, 9))) for i in range(1, 6)]
    found = line_templates.drop_recurring_lines(spark.createDataFrame(docs, SCHEMA)).collect()
    assert {(r.doc_id, r.text, r.dropped_lines) for r in found} == {(*doc, 0) for doc in docs}


def test_every_template_of_lines_that_start_alike_is_found(spark):
    """Lines of equal length and start: two templates with a name in them, and lines that occur once."""
    templates = [["The", "report", "was", *sentence(i, 7)] for i in (1, 2)]
    docs = []
    for i in range(1, 9):
        lines = [[*words[:6], *sentence(50 + i, 1), *words[7:]] for words in templates]
        docs.append((i, "\n".join(" ".join(words) for words in [*lines, ["The", "report", "was", *sentence(90 + i, 7)]])))
    found = line_templates.drop_recurring_lines(spark.createDataFrame(docs, SCHEMA), least_documents=3).collect()
    assert {(r.doc_id, r.text) for r in found} == {docs[0], *((i, text.split("\n")[2]) for i, text in docs[1:])}


def test_prose_that_differs_in_a_word_stays(spark):
    docs = [(i, f"He said that the man was {word}") for i, word in enumerate(["old", "ill", "tall", "gone", "poor", "late"])]
    long = " ".join(sentence(3, 14))
    docs += [(10 + i, f"{long} {word} {long}") for i, word in enumerate(["old", "ill", "tall"])]
    found = line_templates.drop_recurring_lines(spark.createDataFrame(docs, SCHEMA)).collect()
    assert {(r.doc_id, r.text) for r in found} == set(docs)


def test_long_passage_of_two_documents_stays_in_the_first(spark):
    passage = " ".join(sentence(7, 60))
    docs = [(i, f"{' '.join(sentence(20 + i, 9))}\n{passage}") for i in (1, 2)]
    found = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert found == {1: docs[0][1], 2: " ".join(sentence(22, 9))}


def test_benchmark_passages_with_replaced_words(spark):
    item, short = sentence(1, 20), sentence(2, 7)
    changed = [w if i not in (4, 12) else "other" for i, w in enumerate(item)]
    docs = [(1, " ".join(["before", *item, "after"]).upper()), (2, " ".join(changed)), (3, " ".join(item[:9] + sentence(5, 30))),
            (4, " ".join(short)), (5, None), (6, "")]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(short)), (9, None)], "item_id long, text string")
    found = decontamination.benchmark_overlaps(spark.createDataFrame(docs, SCHEMA), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 7), (2, 7)}
    assert decontamination.benchmark_overlaps(spark.createDataFrame(docs, SCHEMA), benchmark.filter("item_id > 99")).count() == 0


def test_personal_data_and_discovered_identifiers(spark):
    # all addresses, numbers and keys here are made up for the test
    docs = [(1, "é mail a.b@c.example.org or 10.0.0.255, not 10.0.0.256"), (2, "call +1 (555) 010-9999 pay 4111 1111 1111 1111"),
            (3, None), (4, ""), (5, "1" * 50_000)]
    docs += [(10 + i, f"contact user{i}@mail.example.org today") for i in range(5)] + [(20, "contact KEY12345678 today")]
    found = {r.doc_id: r for r in personal_data.personal_data(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert [tuple(s) for s in found[1].email] == [(7, 24)] and [tuple(s) for s in found[1].ip] == [(28, 38)]
    assert [tuple(s) for s in found[2].phone] == [(5, 22)] and [tuple(s) for s in found[2].card] == [(27, 46)]
    assert [tuple(s) for s in found[20].id] == [(8, 19)]
    assert all(not found[i][kind] for i in (3, 4, 5) for kind in ("email", "ip", "card", "phone", "id"))


def test_identifiers_are_discovered_by_the_words_around_them(spark):
    # all names, addresses and keys here are made up for the test
    names = ["anna", "ben", "carla", "dan", "eve", "finn"]
    docs = [(i, f"contact {name}@mail.example.org today") for i, name in enumerate(names)]
    docs += [(20, "contact KEY12345678 or else"), (21, "we sent KEY-2468-99 today"), (22, "order 2024-03-11 came"), (23, "contact us today")]
    docs += [(30 + i, f'{name} token = "{hashlib.md5(name.encode()).hexdigest()}" is secret') for i, name in enumerate(names)]
    docs += [(40, "token: abc-123-x"), (41, "a token = none"), (42, "page 20240311 of it")]
    found = {r.doc_id: [docs_text[s["start"]:s["end"]] for s in r.id] for r in personal_data.personal_data(
        spark.createDataFrame(docs + docs[:1], SCHEMA)).collect() for docs_text in [dict(docs)[r.doc_id]]}
    assert {i: ids for i, ids in found.items() if ids} == {
        20: ["KEY12345678"], 21: ["KEY-2468-99"], 40: ["abc-123-x"],
        **{30 + i: [hashlib.md5(name.encode()).hexdigest()] for i, name in enumerate(names)}}
    assert personal_data.personal_data(spark.createDataFrame([], SCHEMA)).count() == 0


def test_url_verdicts(spark):
    urls = ["http://www.example.com/en/a", "https://Shop.EXAMPLE.com/en/a?x", "http://a.net/es/1", "http://a.org/page.html#top",
            "https://www.a.org/page/", "http://a.org/other", "http://a.com", None, "no address"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("http://m.a.org/page?from=list",), (None,)], "url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, listed).collect()}
    assert found == {
        0: ("www.example.com", "/en/a", "www.example.com/en/", "allow"), 1: ("shop.example.com", "/en/a", "example.com/en/", "block"),
        2: ("a.net", "/es/1", "net/es/", "block"), 3: ("a.org", "/page.html", None, "block"), 4: ("www.a.org", "/page/", None, "block"),
        5: ("a.org", "/other", None, "allow"), 6: ("a.com", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow")}


def test_personal_data_places_in_a_text_with_very_many_matches(spark):
    # made-up addresses
    text = " ".join(f"é{'x' * (i % 7)} user{i}@mail.example" for i in range(1300))
    found = personal_data.personal_data(spark.createDataFrame([(1, text)], SCHEMA)).first()
    want = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    assert [(s["start"], s["end"]) for s in found["email"]] == want
