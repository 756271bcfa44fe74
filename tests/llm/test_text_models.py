"""Language, quality, packing and language-model scores against held-out texts, round trips and plain Python."""
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from telemetra.llm import language_id, lm_scoring, packing, quality

WORDS = {"en": "the house and river with green garden".split(), "de": "das haus und der fluss mit garten".split()}
ODD = [(1, None), (2, ""), (3, "  \n "), (4, "12 34 !!"), (5, "word " * 30_000), (6, "same text"), (6, "same text")]


def invented(lang, seed, n=40):
    return " ".join(random.Random(seed).choices(WORDS[lang], k=n))


def test_language_of_held_out_texts(spark):
    rows = [(invented(lang, i), lang) for i in range(30) for lang in WORDS]
    model = language_id.fit(spark.createDataFrame(rows + [(None, "en"), ("x", None)], "text string, lang string"))
    unseen = [(invented(lang, 100 + i), lang, "old") for i in range(20) for lang in WORDS]
    found = language_id.identify(spark.createDataFrame(unseen, "text string, lang string, score string"), model).collect()
    assert all(row.lang == row.lang_pred and 0 <= row.score <= 1 for row in found)
    # an unseen word falls back to the n-grams it shares with known ones
    assert model.predict("gardens")[0] == "en" and model.predict("flussgarten")[0] == "de"


def test_language_of_odd_texts(spark):
    model = language_id.fit(spark.createDataFrame([("house", "en"), ("haus", "de")], "text string, lang string"))
    found = language_id.identify(spark.createDataFrame(ODD, "doc_id long, text string"), model).collect()
    assert len(found) == len(ODD)
    assert {row.doc_id for row in found if row.lang_pred == "und"} == {1, 2, 3, 4}
    none = language_id.fit(spark.createDataFrame([], "text string, lang string"))
    assert none.predict("house") == ("und", 0.0)


def test_quality_of_held_out_texts(spark):
    def text(good, seed):
        plain = invented("en", seed)
        return plain if good else plain.upper().replace(" ", "!! ")
    docs = spark.createDataFrame([(i, text(i % 2, i)) for i in range(200)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(0, None), (1, 1)], "doc_id long, quality int")
    found = quality.score_quality(docs, quality.fit_on_labels(docs, labels)).filter("doc_id >= 100").collect()
    assert all(row.predicted == row.doc_id % 2 and 0 <= row.score <= 1 for row in found)


def test_quality_without_labels_and_of_odd_texts(spark):
    model = quality.fit(spark.createDataFrame([], "text string, quality int"))
    found = quality.score_quality(spark.createDataFrame(ODD, "doc_id long, text string"), model).collect()
    assert [row.score for row in found] == [0.5] * len(ODD)


def test_packed_pieces_rebuild_every_document(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = {i: text for i, text in ODD}
    texts |= {10 + i: invented("en", i, n) + " It's 3.5%, İstanbul... été!" for i, n in enumerate((1, 7, 300, 5000, 900))}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(2)
    pieces = packing.pack(docs, path).collect()
    for doc_id, text in texts.items():
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), dtype="<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert all(zlib.crc32(p.ids) == p.ids_crc32 and p.doc_tokens == len(ids) for p in own)
    for sequence in {p.sequence_id for p in pieces}:
        own = sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert sum(p.length for p in own) in {2**i for i in range(13)}  # no padding at all


def test_ids_of_words_seen_bare_before_they_have_punctuation():
    # made-up text: words that end in marks, in other punctuation, or like a special token
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    words = ["word\u201d", "word\u2026", "\u0939\u093f\u0928\u094d\u0926\u0940", "\u0958", "\u0130", "caf\u00e9", "Plain", "a1", "<|endoftext"]
    known = packing.WordIds(tokenizer)
    for text in [" ".join(words), *(" ".join(word + tail for word in words) for tail in (",", ".", "|>", "'"))]:
        assert np.frombuffer(known.encode([text])[0], dtype="<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_rare_words_keep_their_own_counts_in_a_large_corpus(spark):
    texts = [(1, "the garden " * 600_000), (2, "the heron"), (3, "osprey")]
    found = {r.doc_id: r.log_score for r in lm_scoring.score_texts(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    total = 1_200_003
    assert found[2] == pytest.approx(math.log(600_001 / total) + math.log(0.4 / total))
    assert found[3] == pytest.approx(math.log(1 / total))


def test_scores_equal_plain_stupid_backoff(spark):
    texts = {i: invented("en", i, 12) for i in range(20)} | {50: "green garden unheard of", 51: None, 52: ""}
    words = {i: (text or "").split() for i, text in texts.items()}
    single = Counter(w for own in words.values() for w in own)
    pairs = Counter(p for own in words.values() for p in zip(own, own[1:]))
    documents = Counter(p for own in words.values() for p in set(zip(own, own[1:])))
    total = sum(single.values())

    def score(own):
        result = math.log(single[own[0]] / total) if own else 0
        for pair in zip(own, own[1:]):
            result += math.log(pairs[pair] / single[pair[0]] if documents[pair] > 1 else 0.4 * single[pair[1]] / total)
        return result

    found = lm_scoring.score_texts(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert len(found) == len(texts)
    for row in found:
        assert row.words == len(words[row.doc_id]) and row.log_score == pytest.approx(score(words[row.doc_id]))


def test_scores_do_not_depend_on_how_texts_are_dealt_to_blocks(spark):
    docs = spark.createDataFrame([(i // 2, invented("en", i, 40)) for i in range(60)] + [(99, None)], "doc_id long, text string")
    whole, parts = ({r.doc_id: r for r in lm_scoring.score_texts(docs, block_bytes=size).collect()} for size in (1 << 22, 500))
    assert len(whole) == 31 and whole.keys() == parts.keys()
    for i, row in whole.items():
        assert parts[i].words == row.words and parts[i].log_score == pytest.approx(row.log_score)


def test_scoring_shuffles_little_more_than_the_texts(spark):
    def bytes_on_disk():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return sum(files.apply(i).length() for i in range(files.size()))

    # made-up words, nearly all pairs of which are different
    rng = np.random.default_rng(5)
    texts = [" ".join(f"{word:x}" for word in rng.integers(1 << 20, 1 << 24, 500)) for _ in range(1000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    before = bytes_on_disk()
    assert lm_scoring.score_texts(docs).count() == len(texts)
    assert bytes_on_disk() - before < 4 * sum(map(len, texts))
