"""Language identification with string kernels.

Two texts are as similar as the share of byte n-grams (one to three bytes, presence only)
they have in common. A bounded sample of labelled texts provides landmarks (Nyström
approximation) and the weights of one kernel ridge regression per language; all texts are
then scored in batches by matrix products.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from launchcast.sources.tables import read_table

UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")
#: Codes of one-, two- and three-byte strings follow each other.
_TWO, _THREE, _CODES = 1 << 8, (1 << 8) + (1 << 16), (1 << 8) + (1 << 16) + (1 << 24)


def gram_codes(text: str) -> np.ndarray:
    """Codes of all n-grams of the lower-cased text, repeats included."""
    one = np.frombuffer(text.lower().encode("utf-8"), np.uint8).astype(np.int32)
    two = (one[:-1] << 8) + one[1:]
    return np.concatenate([one, _TWO + two, _THREE + (two[:-1] << 8) + one[2:]])


class KernelClassifier:
    """One-versus-rest kernel ridge regression on landmark kernels."""

    def __init__(self, grams: list[np.ndarray], labels: list[str], landmarks: int, ridge: float = 1e-3):
        """``grams`` are the distinct n-gram codes of each sample text, ``labels`` their languages.

        The first ``landmarks`` texts of each language become landmarks.
        """
        self.languages = sorted(set(labels))
        rank = pd.Series(labels).groupby(labels).cumcount().to_numpy()
        chosen = np.flatnonzero(rank < landmarks)
        self.codes = np.unique(np.concatenate([grams[i] for i in chosen]))
        known = np.zeros((len(grams), len(self.codes)), np.float32)
        for row, codes in zip(known, grams):
            row[np.searchsorted(self.codes, codes[np.isin(codes, self.codes)])] = 1
        sizes = np.array([len(g) for g in grams])
        self.landmarks = _unit(known[chosen], sizes[chosen])
        kernel = (_unit(known, sizes) @ self.landmarks.T).astype(np.float64)
        target = np.where(np.array(labels)[:, None] == np.array(self.languages), 1.0, -1.0)
        within = kernel[chosen]
        normal = kernel.T @ kernel + ridge * len(grams) * within + 1e-6 * np.eye(len(chosen))
        self.weights = np.linalg.solve(normal, kernel.T @ target).astype(np.float32)
        self._column = None

    def __getstate__(self):
        return self.__dict__ | {"_column": None}

    def score(self, texts: list[str], block: int = 256) -> np.ndarray:
        """A value per text and language, near 1 for the text's language and -1 for others."""
        if self._column is None:  # built once per worker: the column of each code, the last for unknown ones
            self._column = np.full(_CODES, len(self.codes), np.min_scalar_type(len(self.codes)))
            self._column[self.codes] = np.arange(len(self.codes))
        out = []
        for start in range(0, len(texts), block):
            part = texts[start:start + block]
            known = np.zeros((len(part), len(self.codes) + 1), np.float32)
            strange = np.zeros(len(part))
            for i, text in enumerate(part):
                codes = gram_codes(text)
                columns = self._column[codes]
                known[i, columns] = 1
                strange[i] = len(np.unique(codes[columns == len(self.codes)]))
            known = known[:, :-1]
            out.append(_unit(known, known.sum(axis=1) + strange) @ self.landmarks.T @ self.weights)
        return np.concatenate(out) if out else np.empty((0, len(self.languages)))


def _unit(rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Rows scaled by the number of distinct n-grams of each text, also those that no landmark has."""
    return rows / np.sqrt(np.maximum(sizes, 1))[:, None].astype(np.float32)


def fit_classifier(labelled: DataFrame, per_language: int = 300, landmarks: int = 32) -> KernelClassifier | None:
    """A classifier learned from up to ``per_language`` texts of each language.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; rows with a null text or language are
    not used, and without any row there is no classifier. The sample is spread by a hash of
    ``doc_id``, so it does not depend on how the table is stored.
    """
    usable = labelled.select("doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = usable.select("doc_id", "lang").withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)

    @F.pandas_udf("array<int>")
    def distinct_grams(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: np.unique(gram_codes(t)))

    sample = usable.drop("lang").join(F.broadcast(chosen), "doc_id").select("lang", "place", "doc_id", distinct_grams("text").alias("grams"))
    rows = sorted(sample.collect(), key=lambda r: (r.lang, r.place, r.doc_id))
    if not rows:
        return None
    return KernelClassifier([np.array(r.grams, np.int64) for r in rows], [r.lang for r in rows], landmarks)


def language_column(spark: SparkSession, text: Column, classifier: KernelClassifier | None) -> Column:
    """Struct of ``lang_pred`` and ``score`` (0 to 1) for ``text``.

    Null texts, texts without a letter, and all texts where there is no classifier are
    ``und`` with score 0.
    """
    shared = spark.sparkContext.broadcast(classifier)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        found = pd.DataFrame({"lang_pred": UNDETERMINED, "score": np.zeros(len(texts))})
        has_letter = texts.map(lambda t: t is not None and bool(_LETTER.search(t))).to_numpy(bool)
        if model is not None and has_letter.any():
            values = model.score(texts[has_letter].tolist())
            found.loc[has_letter, "lang_pred"] = np.array(model.languages, object)[values.argmax(axis=1)]
            found.loc[has_letter, "score"] = np.clip((values.max(axis=1) + 1) / 2, 0, 1).astype(float)
        return found

    return predict(text)


def held_out(folds: int = 4, fold: int = 2) -> Column:
    """Whether a document is kept from training, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def identify_languages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` of every document.

    Learns from the labelled documents that are not held out. One row per input row; a row
    without ``doc_id`` is never used for training. Other columns are ignored.
    """
    classifier = fit_classifier(docs.where(~held_out()))
    found = language_column(docs.sparkSession, F.col("text"), classifier)
    return docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score")


def language_id_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every stored document."""
    return identify_languages(read_table(spark, folder, "documents"))
