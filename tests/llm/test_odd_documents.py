"""Texts and ids that once stopped a job or gave a wrong result.  All personal data and secrets here are made up."""

import re

from tidewatch.llm import language, sharding, surrogates


def test_surrogates_end_for_forms_long_domains_and_many_names(spark):
    names = [f"Mr {a}{b}{c}{d}ar" for a in "BDFGKLMNPRSTV" for b in "aeiouy" for c in "bcdfghjklmnprstvwxz" for d in "aeiouyéèüö"]
    texts = ["Password: ____________", "token=_______1", "Write to ana@mail.example.org. Soon.", "x@" + "a." * 50_000 + "com", *[" and ".join(names[i::50]) for i in range(50)]]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.text for r in surrogates.replace_entities(rows, "key made up for the test").collect()}
    assert found[0] == texts[0]
    assert found[1] != texts[1] and found[1].startswith("token=_______")
    assert "ana@" not in found[2] and found[2].endswith(". Soon.")
    assert found[3] != texts[3]
    replaced = [name for i in range(4, 54) for name in found[i].split(" and ")]
    assert len(set(replaced)) == len(names) and not set(replaced) & set(names) and all(re.fullmatch(r"Mr \w+", n) for n in replaced)


def test_no_letter_means_no_language(spark):
    rows = spark.createDataFrame([(1, "½ 12 ² _"), (2, "one ½ two")], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(rows, {"en": [b"one two three"], "de": [b"eins zwei drei"]}).collect()}
    assert found == {1: "und", 2: "en"}


def test_a_null_id_moves_no_other_row(spark):
    rows = [(2**62 + i, "x") for i in range(200)]
    shards = lambda data: {r.doc_id: (r.shard, r.grown_shard) for r in sharding.shard_documents(spark.createDataFrame(data, "doc_id long, text string").coalesce(1)).collect()}
    alone, among = shards(rows), shards([*rows, (None, "x")])
    assert all(among[i] == place for i, place in alone.items()) and None in among
