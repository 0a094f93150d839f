"""Token counts and encodings equal those of the tokenizers library."""

import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from launchcast.llm.bpe_codec import Codec, encode_documents, encoding_digest
from launchcast.llm.token_counts import TokenCounter, count_tokens

ODD = [
    None, "", " ", "  two  spaces \n\n tabs\t\t", "It's we'll THEY'RE", "Été naïve é ΣΑΣ İ",
    "12 345 ٣ ½", "a<|endoftext|>b <|startoftext|> <|endoftext|>", "日本語 \U0001f600\U0001f600", "x" * 5000, "  \x85\x1c\x00",
]


def paths():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "word_bpe_49k.json")


# Code points without a character yet are left out: the libraries know different Unicode versions.
@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.characters(exclude_categories=["Cn", "Cs"]), st.sampled_from("aeinrst ,.'\n\t")), max_size=60))
def test_single_texts_equal_the_library(text):
    counting, encoding = paths()
    counter, codec, expected = _tools(counting, encoding)
    assert counter.count(text) == len(expected[0].encode(text, add_special_tokens=False).ids)
    ids = expected[1].encode(text, add_special_tokens=False).ids
    packed = codec.encode(text)
    assert np.frombuffer(packed, "<u4").tolist() == ids
    assert codec.decode(packed) == expected[1].decode(ids, skip_special_tokens=False)


_LOADED = {}


def _tools(counting, encoding):
    if counting not in _LOADED:
        _LOADED[counting] = (TokenCounter(counting), Codec(encoding),
                             (Tokenizer.from_file(counting), Tokenizer.from_file(encoding)))
    return _LOADED[counting]


def test_documents_with_odd_rows(spark):
    counting, encoding = paths()
    library = Tokenizer.from_file(counting), Tokenizer.from_file(encoding)
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate([*ODD, ODD[3]])], "doc_id long, text string, n_tokens int")
    counts = {r.doc_id: r for r in count_tokens(docs, counting, limit=5).collect()}
    digests = {r.doc_id: r for r in encoding_digest(docs, encoding).collect()}
    assert len(counts) == len(digests) == len(ODD) + 1
    for i, text in enumerate([*ODD, ODD[3]]):
        n = len(library[0].encode(text or "", add_special_tokens=False).ids)
        assert (counts[i].n_tokens, counts[i].over_limit, counts[i].n_bytes) == (n, n > 5, len((text or "").encode()))
        ids = library[1].encode(text or "", add_special_tokens=False).ids
        assert digests[i].n_tokens == len(ids)
        assert digests[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        text_again = library[1].decode(ids, skip_special_tokens=False)
        assert digests[i].decoded_sha256 == hashlib.sha256(text_again.encode()).hexdigest()


def test_empty_table_and_kept_columns(spark):
    counting, encoding = paths()
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert count_tokens(docs, counting).count() == 0
    assert encode_documents(docs, encoding).columns == ["doc_id", "text", "lang", "token_ids", "n_tokens", "decoded"]
