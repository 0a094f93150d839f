"""The stages together, on a small corpus with one case for each."""

import random

from corpus_pipeline import STAGES, run


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghijklmnopqrst", k=6)) for _ in range(3000)]
    draw = lambda n: " ".join(rng.choices(words, k=n))
    clean = [draw(120) for _ in range(20)]
    passage, item = draw(60), draw(30)
    texts = [*clean, None, "12 34", clean[0], clean[1] + "!", f"{draw(50)} {passage}", f"{draw(50)} {passage} {draw(50)}", passage[:300], f"{draw(80)} {item} {draw(40)}"]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: r for r in run(spark, str(tmp_path)).collect()}
    assert sorted(found) == [*range(20), 24, 25]
    assert all(found[i].text == clean[i] for i in range(20))
    assert passage in found[24].text and passage not in found[25].text
    assert all(r.n_tokens > 0 and r.n_chars == len(r.text) and len(r.token_ids) == 4 * r.n_tokens for r in found.values())


def test_empty_corpus_passes_all_stages(spark, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in STAGES:
        docs = stage(spark, docs, str(tmp_path))
    assert docs.count() == 0


def test_repeated_passages_are_cut_once_per_text(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a b", "en", "s", 3)], "doc_id long, text string, lang string, source string, n_chars long")
    cut = dict(STAGES)["repeated passages"](spark, docs, str(tmp_path))
    assert cut._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_documents_take_the_language_found(spark, tmp_path):
    rng = random.Random(2)
    draw = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(60))
    rows = [(i, draw("abcdefgh" if i % 2 else "qrstuvwx"), "en" if i % 2 else "de", "s", 359) for i in range(40)]
    rows += [(40, draw("qrstuvwx"), None, "s", 359), (41, "12 34", "en", "s", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = dict(STAGES)["language identification"](spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {r.doc_id: r.lang for r in kept.collect()} == {i: "en" if i % 2 else "de" for i in range(41)}
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_short_benchmark_items_delete_nothing(spark, tmp_path):
    item = "one two three four five six seven eight nine ten"
    spark.createDataFrame([(1, "Paris"), (2, item), (3, None), (4, "nine words " * 4 + "here")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = ["Paris is a city. " * 10, f"So: {item}!", "nine words nine words nine words nine words here", None]
    docs = spark.createDataFrame([(i, t, "en", "s", 9) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    assert {r.doc_id for r in dict(STAGES)["benchmark leaks"](spark, docs, str(tmp_path)).collect()} == {0, 2, 3}


def test_a_cut_spares_replacement_characters(spark, tmp_path):
    passage = "é".join(f"word{i}" for i in range(40))
    texts = [passage, f"bad \ufffd char ü{passage[3:]}ü here", "é" + passage.encode()[200:].decode("utf-8", "ignore") + "€"]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    kept = {r.doc_id: r for r in dict(STAGES)["repeated passages"](spark, docs, str(tmp_path)).collect()}
    assert kept[0].text == passage
    assert kept[1].text == "bad \ufffd char üü here"
    assert kept[2].text in ("€", "é€")
    assert all(r.n_chars == len(r.text) for r in kept.values())
