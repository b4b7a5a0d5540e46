"""Licence scans against a plain search for phrases, on made-up texts."""

import random
import re

from tidewatch.llm.licences import NOTICES, PHRASES, find_licences

WORDS = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def found(spark, texts):
    rows = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    return {r.doc_id: r for r in find_licences(rows).collect()}


def test_phrases_equal_a_plain_search(spark):
    draw = random.Random(5)
    parts = "all rights reserved cc by general public license CC-BY gnu é KK , \n".split(" ")
    texts = [" ".join(draw.choices(parts, k=draw.randrange(60))) for _ in range(200)] + [None, "", "!?", "all rights", "All rights reserved " * 30_000]
    result = found(spark, texts)
    for i, text in enumerate(texts):
        had = words(text)
        expected = sorted((k, label) for phrase, label in PHRASES.items() for k in range(len(had)) if had[k : k + len(phrase.split())] == phrase.split())
        assert result[i].n_words == len(had)
        assert sorted((f.word, f.label) for f in result[i].found if f.phrase) == expected


def test_every_notice_is_found_and_half_a_notice_is_not(spark):
    for rows, whole in (([f"Some words. {wording} More words." for _, wording, _ in NOTICES], True), ([keys[0] for _, _, keys in NOTICES if len(keys) > 1], False)):
        result = found(spark, rows)
        labels = [label for label, _, keys in NOTICES if whole or len(keys) > 1]
        for i, label in enumerate(labels):
            assert (label in {f.label for f in result[i].found if not f.phrase}) == whole
            assert not whole or max(f.share for f in result[i].found if f.label == label) == 1


def test_key_phrases_must_be_near_each_other_and_in_one_text(spark):
    far = "apache license" + " word" * 40 + " version 2 0"
    result = found(spark, [far, "apache license", "version 2 0", "The Apache License (the new one), Version 2.0"])
    assert [bool(result[i].found) for i in range(4)] == [False, False, False, True]


def test_empty_table(spark):
    assert found(spark, ["x"]).keys() == {0}
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert find_licences(empty).collect() == []
