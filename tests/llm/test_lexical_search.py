"""Ranked search against a plain version over small rows."""

import math
import random
import re
from collections import Counter

from telemetra.llm.lexical_search import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMAS = "doc_id long, text string", "item_id long, text string"


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def plain_search(docs, items, k):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    filled = sum(bool(c) for _, c in counts)
    total = sum(sum(c.values()) for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    wanted = {}
    for item_id, text in items:
        wanted.setdefault(item_id, set()).update(terms(text))
    rows = []
    for item_id, own in wanted.items():
        scored = []
        for doc_id, c in counts:
            mean = 50 + 50 * sum(c.values()) * filled // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 20 * mean)) for t in own if t in c)
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, *_, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return rows


def found(spark, docs, items, **options):
    tables = [spark.createDataFrame(rows, schema) for rows, schema in zip((docs, items), SCHEMAS)]
    return [tuple(row) for row in ranked_search(*tables, **options).collect()]


def as_sorted(rows):
    return sorted(rows, key=str)


def test_ranking_equals_plain_version(spark):
    rng = random.Random(4)
    words = ["the", "The", "Straße", "ÉTÉ", "été", "x9", "naïve", "猫", "a", "zinc", "rare", "don't", "semi;colon"]
    docs = [(i, rng.choice([" ", "\n", "--", "\0"]).join(rng.choices(words, k=rng.randrange(40)))) for i in range(200)]
    docs += [(300, None), (301, ""), (302, "!?"), (None, "zinc rare"), (303, "zinc rare"), (303, "zinc rare"),
             (304, "zinc " * 50_000)]
    items = [(1, "zinc the THE"), (2, "Rare été naïve"), (3, None), (4, "?"), (5, "unheard"), (None, "猫"), (1, "x9")]
    for k in (3, 500):
        assert as_sorted(found(spark, docs, items, k=k)) == as_sorted(plain_search(docs, items, k))


def test_more_terms_than_one_automaton_takes(spark):
    docs = [(i, f"w{i} w{i + 1} w{i % 3}") for i in range(40)]
    items = [(i, f"w{i} w{i + 2}") for i in range(30)]
    assert as_sorted(found(spark, docs, items, terms_at_once=7)) == as_sorted(plain_search(docs, items, 50))


def test_equal_scores_rank_by_id(spark):
    docs = [(i, "copper wire") for i in range(90, 0, -1)] + [(i, "something else") for i in range(100, 300)]
    assert [(row[1], row[2]) for row in sorted(found(spark, docs, [(7, "wire")]))] == [(i, i) for i in range(1, 51)]


def test_empty_tables_and_other_columns(spark):
    assert found(spark, [], [(1, "a")]) == [] == found(spark, [(1, "a")], [])
    docs = spark.createDataFrame([(1, "a b", 9, "x")], "doc_id long, text string, rank int, item_id string")
    items = spark.createDataFrame([(2, "a", 9, "x")], "item_id long, text string, score int, terms string")
    assert ranked_search(docs, items).columns == ["item_id", "rank", "doc_id", "score"]
    assert [row.doc_id for row in ranked_search(docs, items).collect()] == [1]
