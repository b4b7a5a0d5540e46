"""Ids of single words against the tokenizer on whole texts."""

from __future__ import annotations

import os

import numpy as np

from tidewatch.llm.packing import WordIds


def test_word_ids_equal_the_tokenizer_and_plain_words_need_no_full_pass(monkeypatch):
    ids = WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    whole = ids.tokenizer
    # Made-up texts: controls, a final sigma, marks that compose, dotted capitals and scripts without case.
    texts = ["It's 42\x1cTAB\tand\x00nul", "ΟΔΟΣ ΣΑΣ", "é É", "İstanbul Ⅷ", "Giá nay GIẢM 漢字かな 한국어", "naïve­ soft"]
    want = [np.array(whole.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert [ids.encode(t) for t in texts] == want
    plain = [0, 4]
    ids.clear()
    monkeypatch.setattr(ids, "tokenizer", None)
    assert [ids.encode(texts[i]) for i in plain] == [want[i] for i in plain]
