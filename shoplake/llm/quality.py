"""Quality rules: counts that any text can be held against, and a classifier for what
the counts do not show.

The classifier is a hashed n-gram logistic regression fitted on labelled rows, with
calibrated probabilities, scored in Arrow batches against a fixed threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructType

from shoplake.llm.rows import with_text_column
from shoplake.llm.textmodel import TextClassifier, fit_classifier, labelled_sample

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
#: A text fails if over this share of its words lies in repeated windows.
MAX_REPEATED_PERCENT = 50
WINDOW_WORDS = 3

RESULT = StructType()
for _name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"):
    RESULT = RESULT.add(_name, LongType())
RESULT = RESULT.add("base_failed", BooleanType()).add("quality", DoubleType()).add("kept", BooleanType())


def repeated_words(words: list[bytes], size: int = WINDOW_WORDS) -> int:
    """Words in windows of ``size`` that occur at least twice. Windows get numbers by
    joining the number of all but their last word with that of the last."""
    if len(words) <= size:
        return 0
    number = {w: i for i, w in enumerate(set(words))}
    single = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    window = single
    for k in range(1, size):
        window = np.unique(window[:-1] * len(number) + single[k:], return_inverse=True)[1]
    again = np.bincount(window)[window] > 1
    inside = np.zeros(len(words), bool)
    for k in range(size):
        inside[k:k + len(again)] |= again
    return int(inside.sum())


def measures(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, lines equal to an earlier one and words
    in repeated windows. Words end at ASCII white space."""
    words = text.split()
    points = np.frombuffer(b"".join(words), np.uint8)
    lines = [x for x in text.split(b"\n") if x.strip()]
    return (len(words), int(np.count_nonzero((points & 0xC0) != 0x80)), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 3000) -> TextClassifier:
    """Fitted on at most ``sample_rows`` documents whose ``quality`` is 0 or 1."""
    labels = labels.selectExpr("doc_id", "cast(quality as string) label")
    return fit_classifier(labelled_sample(docs, labels, sample_rows), ["1"])


def judge_quality(docs: DataFrame, model: TextClassifier, text_col: str = "text", threshold: float = 0.5,
                  name: str = "judged") -> DataFrame:
    """``docs`` with a struct ``name``: the counts, ``base_failed`` (too few words or too
    much repetition), the calibrated probability ``quality`` and ``kept``.

    NULL is an empty text; it has no words and fails. Repeated rows are judged alike. Texts
    count whole, however long. An empty table gives an empty result, and an older column
    ``name`` is replaced.
    """
    def compute(texts: list[bytes | None]) -> pa.Array:
        rows = []
        for text in texts:
            counts = measures(text or b"")
            failed = counts[0] < MIN_WORDS or 100 * counts[4] > MAX_REPEATED_PERCENT * counts[0]
            good = float(model.probabilities(text or b"")[0])
            rows.append((*counts, failed, good, not failed and good >= threshold))
        columns = zip(*rows, strict=True) if rows else [[] for _ in RESULT]
        kinds = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.bool_()]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], RESULT.names)

    return with_text_column(docs, text_col, name, RESULT, compute)
