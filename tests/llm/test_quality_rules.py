"""Quality counts against plain counting, and verdicts against exact quartiles of each group."""

import random
import re

import numpy as np

from launchcast.llm import quality_rules
from launchcast.llm.quality_rules import COUNTS, MEASURES, count_text, measure, merge_sketches, quality_report, rate_documents, sketch_measures, thresholds


def slow_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + step for i, window in enumerate(windows) if windows.count(window) > 1 for step in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    repeated = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines), repeated, len(inside)


def test_counts():
    rng = random.Random(2)
    texts = ["".join(rng.choices(["a ", "b ", "ab ", "é ", "#", "\n", "\n\n", "\x0b", "\xa0", "a b a b\n"], k=rng.randrange(40))) for _ in range(400)]
    for text in [None, "", " \n ", "one", "a a a", "a a a a", "x y z x y z", *texts]:
        assert count_text(text) == slow_counts(text), text
    assert count_text("a b c " * 400_000)[-1] == 1_200_000


def corpus():
    """Made-up texts: two languages whose usual word lengths differ, and some junk."""
    rng, rows = random.Random(6), []
    for i in range(400):
        lang, size = ("aa", 3) if i % 2 else ("bb", 9)
        words = ["".join(rng.choices("abcdefghijklmnop", k=size + rng.randrange(3))) for _ in range(80 + rng.randrange(80))]
        rows.append((i, " ".join(words), lang, f"s{i % 4 // 2}"))
    long = " ".join("".join(rng.choices("abcdefghijklmnop", k=10)) for _ in range(100))
    rows += [(1000, long, "aa", "s0"), (1001, long, "bb", "s0"), (1002, rows[2][1].replace(" ", "%% "), "bb", "s1"), (1003, "one two " * 100, "aa", "s0"),
             (1004, None, None, None), (1005, "", "aa", None), (1006, long, None, None), (1006, long, None, None)]
    return rows


def test_thresholds_follow_the_group(spark):
    docs = spark.createDataFrame(corpus(), "doc_id long, text string, lang string, source string")
    found = {row.doc_id: row for row in quality_report(docs).collect()}
    assert [i for i in range(400) if not found[i].kept] == []
    assert [found[i].kept for i in range(1000, 1007)] == [False, True, False, False, False, False, True]
    assert [found[i].base_failed for i in range(1000, 1007)] == [False, False, False, True, True, True, False]
    # Small groups have exact quartiles, so verdicts equal those of a plain computation.
    rated = [row for row in rate_documents(docs).toPandas().groupby(["lang", "source"]) for row in [row[1]]]
    for group in rated:
        good = group[~group.base_failed]
        inside = np.ones(len(good), bool)
        for name, (_, least) in MEASURES.items():
            low, high = np.quantile(good[name], [0.25, 0.75], method="inverted_cdf")
            reach = quality_rules.REACH * max(high - low, least)
            inside &= good[name].between(low - reach, high + reach)
        assert (good.kept == inside).all()


def test_sketches_of_parts_merge(spark):
    docs = spark.createDataFrame(corpus(), "doc_id long, text string, lang string, source string")
    measured = measure(docs).cache()
    parts = merge_sketches(*(sketch_measures(measured.where(f"doc_id % 3 = {i}")) for i in range(3)))
    order = lambda df: sorted(df.collect(), key=str)
    assert order(thresholds(parts)) == order(thresholds(sketch_measures(measured)))


def test_clashing_columns_and_no_rows(spark):
    docs = spark.createDataFrame(corpus()[:50], "doc_id long, text string, lang string, source string").selectExpr("*", "1 AS kept", "2 AS n_words", "3 AS word_length_low")
    assert rate_documents(docs).columns == ["doc_id", "text", "lang", "source", "word_length_low", *COUNTS, "base_failed", *MEASURES, "kept"]
    assert rate_documents(docs).count() == 50
    assert quality_report(docs.limit(0)).count() == 0
