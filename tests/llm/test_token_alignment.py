"""Token alignment against a plain comparison of every pair of tokens of whole texts."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from launchcast.llm.byte_pairs import byte_characters
from launchcast.llm.token_alignment import align_tokens, common_cuts, overlaps

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
pytestmark = pytest.mark.skipif(not os.path.exists(FILES[0]), reason="needs the public vocabularies in TOKENIZER_DIR")


def slow_report(texts):
    first = tokenizers.Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    values = {c: b for b, c in byte_characters().items()}
    as_bytes = lambda i: bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    rows, held = [], Counter()
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        spelt_a, spelt_b = [bytes(values[c] for c in first.id_to_token(i)) for i in a], [as_bytes(i) for i in b]
        if not text or not b"".join(spelt_a) == b"".join(spelt_b) == (" " + text).encode():
            rows.append(None)
            continue
        spans = []
        for spelt in (spelt_a, spelt_b):
            ends = [len(b"".join(spelt[:i + 1])) for i in range(len(spelt))]
            spans.append(list(zip([0, *ends], ends)))
        links = [(i, j) for i, (x, y) in zip(a, spans[0]) for j, (u, v) in zip(b, spans[1]) if x < v and u < y]
        held.update(set(links))
        cuts = sorted({end for _, end in spans[0]} & {end for _, end in spans[1]})
        groups = [[",".join(str(i) for i, (x, y) in zip(ids, side) if low <= x and y <= high) for ids, side in zip((a, b), spans)]
                  for low, high in zip([0, *cuts], cuts)]
        rows.append((len(a), len(b), len(groups), links, ";".join(map("|".join, groups))))
    best = {i: max(n for (x, _), n in held.items() if x == i) for i, _ in held}
    return [(0, 0, 0, 0, 0, 0, "") if row is None else (
        *row[:3], len(row[3]), sum(held[x] == best[x[0]] for x in row[3]), sum(held[x] for x in row[3]), hashlib.sha256(row[4].encode()).hexdigest())
        for row in rows]


def test_report_equals_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    parts = ["cat", "The", "ing", " ", "  ", "\n", "\r\n", "\t", ";", ")", "'s", "42", "é", "é", "한국", "中文", "😀", "\xa0", "<s>", "<|endoftext|>", "<0x0A>", "\x00", "\x1c", "wordlike"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(120)]
    texts += [None, "", " ", "\n", "▁", "an ▁ sign", "a" * 3000, texts[0], texts[0], "the cat " * 500]
    docs = spark.createDataFrame([(i, text, i) for i, text in enumerate(texts)], "doc_id long, text string, n_a long").repartition(3)
    found = {row.doc_id: tuple(row)[1:] for row in align_tokens(docs, *FILES).collect()}
    assert [found[i] for i in range(len(texts))] == slow_report(texts)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokens(docs, *FILES).collect() == []


def test_cuts_and_overlaps():
    assert [cut.tolist() for cut in common_cuts([2, 1, 3, 1], [1, 1, 4, 1])] == [[1, 3, 4], [2, 3, 4]]
    assert overlaps([2, 2, 2], [3, 3]) == [(0, 0), (1, 0), (1, 1), (2, 1)]
