"""Token ids against the tiktoken library, and exact round trips."""

from __future__ import annotations

import hashlib
import os
import sys
import unicodedata

import numpy as np
import pytest
import tiktoken

from sensorkit.llm import tokens as T

TEXTS = ["", " ", "Hello  world's  end\n\n\tI'll go ", "über Straße 東京 🙂🙂 a\x00b\x1c\x85 c", "x" * 5000,
         "  \n \n", "1234567 ١٢٣ ²½", "<|endoftext|> as text", "é ‍ ﻿", "==== ---- ____", " 's'S'LL"]


@pytest.fixture(scope="module")
def ranks():
    return T.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], T.VOCABULARY))


@pytest.fixture(scope="module")
def own(ranks):
    return T.Codec(T.sentencepiece_model(ranks))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=T.PRE_TOKENS, mergeable_ranks={t: k for k, t in enumerate(ranks)},
                             special_tokens={})


def test_ids_equal_the_library_and_decode_back(own, library):
    for text in TEXTS:
        ids = own.encode(text)
        assert ids.tolist() == library.encode_ordinary(text), repr(text[:40])
        assert own.decode(ids) == text.encode()


def test_every_character_is_split_alike(own, library):
    known = [chr(c) for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) not in ("Cn", "Cs", "Co")]
    for k in range(0, len(known), 500):
        text = "a".join(known[k:k + 500])
        assert own.encode(text).tolist() == library.encode_ordinary(text), k


def test_column(make_docs, library):
    rows = [(k, t) for k, t in enumerate(TEXTS)] + [(99, None), (0, ""), (None, "a b")]
    got = T.with_tokens(make_docs(rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        ids = library.encode_ordinary(r.text or "")
        assert (r.tokens.n_tokens, r.tokens.ids) == (len(ids), ids)
        assert r.tokens.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.tokens.decoded_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest()
    assert T.with_tokens(make_docs([])).count() == 0
