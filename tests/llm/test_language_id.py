"""Held-out accuracy and odd rows of language identification."""

import random

import numpy as np

from launchcast.llm.language_id import KernelClassifier, gram_codes, identify_languages

WORDS = {
    "en": "the and that with from this have were which their about would there".split(),
    "de": "der und nicht mit auch eine werden über schon wieder können müssen".split(),
    "es": "el los que para también después está pero cómo más hacia según".split(),
}


def test_held_out_texts_get_their_language(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        lang = rng.choice(sorted(WORDS))
        text = " ".join(rng.choices(WORDS[lang], k=rng.choice([3, 12, 60])))
        rows.append((i, text, lang, 0.5))
    odd = [(1000, None, "en", 0.1), (1001, "", "en", 0.1), (1002, "12 ½ 345 !?", None, 0.1), (1003, "und nicht mit", None, 0.1),
           (1003, "und nicht mit", None, 0.1), (1004, "the and that " * 50_000, None, 0.1), (None, "der und nicht", "de", 0.1)]
    found = identify_languages(spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score double")).collect()
    assert len(found) == len(rows) + len(odd)
    truth = {i: lang for i, _, lang, _ in rows}
    checked = [r.lang_pred == truth[r.doc_id] for r in found if r.held_out and r.doc_id in truth]
    assert len(checked) > 100 and sum(checked) / len(checked) > 0.98
    by_id = {r.doc_id: (r.lang_pred, r.score) for r in found}
    assert by_id[1000] == by_id[1001] == by_id[1002] == ("und", 0.0)
    assert by_id[1003][0] == "de" and by_id[1004][0] == "en" and 0.5 < by_id[1004][1] <= 1


def test_without_labels_nothing_is_determined(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in identify_languages(docs).collect()] == [(1, False, "und", 0.0)]
    assert identify_languages(docs.limit(0)).count() == 0


def test_scores_equal_plain_kernel_regression():
    rng = random.Random(5)
    labels = [lang for lang in WORDS for _ in range(20)]
    sample = [" ".join(rng.choices(WORDS[lang], k=8)) for lang in labels]
    asked = ["the and that", "日本語の文章です the", "ß", "über " * 300]
    sets = lambda texts: [{b[i:i + n] for b in [t.lower().encode()] for n in (1, 2, 3) for i in range(len(b) - n + 1)} for t in texts]
    kernel = lambda a, b: np.array([[len(x & y) / np.sqrt(len(x) * len(y)) for y in b] for x in a])
    grams = sets(sample)
    within = kernel(grams, grams)
    target = np.where(np.array(labels)[:, None] == np.array(sorted(WORDS)), 1.0, -1.0)
    weights = np.linalg.solve(within @ within + 1e-3 * len(labels) * within + 1e-6 * np.eye(len(labels)), within @ target)
    model = KernelClassifier([np.unique(gram_codes(t)) for t in sample], labels, landmarks=20)
    found = model.score(asked)
    assert np.allclose(found, kernel(sets(asked), grams) @ weights, atol=0.02)
    assert found[1].max() < found[0].max() - 0.3  # a text in a strange script is not English for one word
