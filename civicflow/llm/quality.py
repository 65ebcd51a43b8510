"""Quality rules: fixed limits, then boosted trees over statistics of each text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm import boosting
from civicflow.llm.workers import ship_package
from civicflow.session import read_table

#: Labelled documents that the trees are fitted on, at most: those with the least hash of the id.
TRAINING_ROWS = 20_000
#: The score below which a document goes.
KEEP_SCORE = 0.5
SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: What the trees see, and whether a rise may only lower the score (-1) or is free (0).
FEATURES = {
    "words": 0, "word_length": 0, "symbol_share": -1, "dup_line_share": -1, "repeat_share": -1,
    "upper_share": -1, "exclamation_share": -1, "digit_share": 0, "distinct_share": 0, "stop_share": 0, "line_words": 0,
}
_SPACES = [9, 10, 11, 12, 13, 32]


def repeated_words(words: list[bytes], size: int = REPEAT_WORDS) -> int:
    """How many words lie in a window of ``size`` words that occurs twice or more."""
    if len(words) <= size:
        return 0
    each = np.fromiter(map(hash, words), np.int64, len(words)).astype(np.uint64)
    window = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        window = window * np.uint64(0x9E3779B97F4A7C15) + each[i:i + len(window)]
    found, first, count = np.unique(window, return_inverse=True, return_counts=True)
    if len(found) == len(window):
        return 0
    covered = np.zeros(len(words) + 1, np.int64)
    again = np.flatnonzero(count[first] > 1)
    covered[again] += 1
    covered[again + size] -= 1
    return int((np.cumsum(covered) > 0).sum())


def statistics(text: str) -> tuple[list[int], list[float]]:
    """The counts and the features of one text. Words are runs without ASCII white space."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    chars = int(seen[:128].sum() + seen[192:].sum() - seen[_SPACES].sum())
    symbols, dup, again = int(seen[list(SYMBOLS)].sum()), len(lines) - len(set(lines)), repeated_words(words)
    n, c = max(len(words), 1), max(chars, 1)
    return [len(words), chars, symbols, dup, again], [
        np.log1p(len(words)), chars / n, symbols / c, dup / max(len(lines), 1), again / n, seen[65:91].sum() / c,
        seen[33] / c, seen[48:58].sum() / c, len(set(words)) / n, (seen[44] + seen[46]) / n, np.log1p(n / max(len(lines), 1))]


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS,
                id_col: str = "doc_id", text_col: str = "text") -> boosting.Forest:
    """Trees fitted on at most ``rows`` labelled documents. Labels other than 0 and 1 are ignored."""
    ship_package(docs.sparkSession)
    chosen = (labels.where(F.col("quality").isin(0, 1)).select(F.col("doc_id").alias("doc_id"), "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = pd.DataFrame([statistics(t)[1] for t in batch["text"]], columns=list(FEATURES), dtype=float)
            yield out.assign(quality=batch["quality"].to_numpy(), doc_id=batch["doc_id"].to_numpy())

    # at most `rows` ids and labels are broadcast
    kinds = ", ".join(f"{name} double" for name in FEATURES) + f", quality int, doc_id {texts.schema['doc_id'].dataType.simpleString()}"
    sample = texts.join(F.broadcast(chosen), "doc_id").mapInPandas(features, kinds).toPandas()
    sample = sample.sort_values(["doc_id", *FEATURES], ignore_index=True)
    return boosting.fit(sample[list(FEATURES)].to_numpy(float), sample["quality"].to_numpy(float), list(FEATURES.values()))


def score_quality(docs: DataFrame, model: boosting.Forest, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts, score and verdict for each row.

    The fixed limits fail a text of under 20 words, or with over 30 % of its words in
    repeated windows; so NULL and empty texts fail. Others are kept by their score.
    """
    ship_package(docs.sparkSession)
    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            both = [statistics(t) for t in batch["text"]]
            out = pd.DataFrame([b[0] for b in both], columns=COUNTS, dtype="int64")
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            out["base_failed"] = (out["n_words"] < 20) | (100 * out["n_repeat_words"] > 30 * out["n_words"])
            out["score"] = model.score(np.array([b[1] for b in both], float).reshape(-1, len(FEATURES)))
            out["kept"] = ~out["base_failed"] & (out["score"] >= KEEP_SCORE)
            yield out

    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in COUNTS)
    return texts.mapInPandas(judge, kind + ", base_failed boolean, score double, kept boolean")


def keep_good(docs: DataFrame, model: boosting.Forest, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass the limits and the trees, with all their columns."""
    ship_package(docs.sparkSession)
    @F.pandas_udf("boolean")
    def good(texts: pd.Series) -> pd.Series:
        both = [statistics(t) for t in texts]
        score = model.score(np.array([b[1] for b in both], float).reshape(-1, len(FEATURES)))
        return pd.Series([n >= 20 and 100 * again <= 30 * n and s >= KEEP_SCORE for ((n, _, _, _, again), _), s in zip(both, score)], dtype=bool)

    return docs.where(good(F.coalesce(text_col, F.lit(""))))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdicts of all documents, by trees fitted on the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    return score_quality(docs, fit_quality(docs, read_table(spark, tables_dir, "labels")))
