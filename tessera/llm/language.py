"""Language identification with a string kernel."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tessera.llm.ngrams import DIMS, dense, labelled_sample, presence

UNDETERMINED = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray  # n-grams x landmarks, each column of length 1
    weights: np.ndarray  # landmarks x languages

    def values(self, rows: np.ndarray) -> np.ndarray:
        """One regression value for each text and language: two matrix products."""
        kernel = rows @ self.landmarks / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))
        return kernel @ self.weights


def fit_language(docs: DataFrame, rows: int = 8_000, landmarks: int = 256, ridge: float = 1e-3,
                 id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """One-versus-rest kernel ridge regression on at most ``rows`` documents with a language.

    The kernel of two texts is the cosine of their n-gram presence rows for
    n = 1, 2 and 3 (a blended spectrum).  The Nystrom method describes each text
    by its kernel values with ``landmarks`` texts of the sample, so the fit needs
    no matrix of all pairs.  Only languages of the sample can be predicted.
    """
    found, marks = labelled_sample(docs, docs, rows, id_col, text_col, lang_col)
    languages = sorted(set(marks))
    if not languages:
        return LanguageModel([UNDETERMINED], np.zeros((DIMS, 1), np.float32), np.zeros((1, 1), np.float32))
    picked = dense([found[i] for i in np.random.default_rng(11).permutation(len(found))[:landmarks]])
    picked = (picked / np.sqrt(np.maximum(picked.sum(axis=1, keepdims=True), 1))).T
    model = LanguageModel(languages, picked, np.eye(picked.shape[1], dtype=np.float32))
    kernel = np.concatenate([model.values(dense(found[i:i + 256])) for i in range(0, len(found), 256)]).astype(np.float64)
    target = np.array([[1.0 if mark == language else -1.0 for language in languages] for mark in marks])
    among = picked.T.astype(np.float64) @ picked
    weights = np.linalg.solve(kernel.T @ kernel + ridge * len(found) * (among + 1e-6 * np.eye(len(among))), kernel.T @ target)
    model.weights = weights.astype(np.float32)
    return model


def predict_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_out: str = "lang_pred",
                     score_out: str = "score") -> DataFrame:
    """Add the language of the whole text and a score from 0 to 1 (the softmax of the languages' values).

    A text that is null or has no letter is ``und`` with score 0.  Existing
    columns with the names of the outputs are replaced.
    """
    @arrow_udf("struct<lang string, score double>")
    def predict(texts: pa.Array) -> pa.Array:
        values = np.concatenate([model.values(found) for found in presence(texts)] or [np.zeros((0, 1))])
        shares = np.exp(4 * (values - values.max(axis=1, keepdims=True)))
        best = values.argmax(axis=1)
        return pa.StructArray.from_arrays([pa.array([model.languages[k] for k in best], pa.string()),
                                           pa.array((shares.max(axis=1) / shares.sum(axis=1)).astype(float), pa.float64())],
                                          ["lang", "score"])

    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in (lang_out, score_out)]
    guessed = docs.select(*rest, letters.alias("_letters"), predict(text_col).alias("_guess"))
    return guessed.select(*[c for c in guessed.columns if c not in ("_letters", "_guess")],
                          F.when(F.col("_letters"), F.col("_guess.lang")).otherwise(UNDETERMINED).alias(lang_out),
                          F.when(F.col("_letters"), F.col("_guess.score")).otherwise(0.0).alias(score_out))
