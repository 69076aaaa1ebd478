"""Periodic runs: stretches of words that repeat with a short period, such as a line
printed over and over.

A run has period p and at least ``LEAST_REPEATS`` times p words, so its words match those
p further on over a stretch of known least length. An index of word n-grams that are no
longer than this stretch meets every run: the next place of such an n-gram lies just one
period ahead. Each such pair of places is a seed on the diagonal of its lag. A seed is
extended word by word to both ends of the stretch, unless an earlier extension at the same
lag has already covered it.

n-grams double in length from one index to the next, and each length serves the lags up to
itself. An n-gram is named by its two halves; names of texts never meet. Places whose
n-gram occurs once are dropped from all longer indexes, so ordinary text ends after two.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from shoplake.llm.rows import with_text_column

#: A run has this many periods and this many words at least.
LEAST_REPEATS, LEAST_WORDS = 4, 6
#: Words matching those one period ahead number 5 at least, so runs repeat n-grams of 4.
_SHORTEST = 4
#: Texts are indexed together up to this many words; a longer one alone.
_SLICE_WORDS = 300_000

_RUN = {"start": LongType(), "length": LongType(), "period": LongType()}
FOUND = StructType([StructField("runs", ArrayType(StructType([StructField(k, t) for k, t in _RUN.items()]))),
                    StructField("collapsed", StringType())])


def _match_end(words: np.ndarray, at: int, lag: int) -> int:
    """The first place from ``at`` on whose word differs from the one ``lag`` further on."""
    size = 16
    while True:
        ahead = words[at + lag:at + lag + size]
        differ = words[at:at + len(ahead)] != ahead
        if differ.any():
            return at + int(differ.argmax())
        at += len(ahead)
        if len(ahead) < size:
            return at
        size *= 4


def _extended(words: np.ndarray, seeds: np.ndarray, lags: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """Runs (start, length, period) on the diagonals of the seeds: n-grams of ``size``
    words at ``seeds`` that recur ``lags`` further on."""
    order = np.lexsort((seeds, lags))
    seeds, lags = seeds[order], lags[order]
    # Seeds side by side lie in one stretch: only the first and the last place matter.
    first = np.ones(len(seeds), bool)
    first[1:] = (np.diff(seeds) != 1) | (np.diff(lags) != 0)
    starts = np.flatnonzero(first)
    lasts = np.append(starts[1:], len(seeds)) - 1
    backwards, n = words[::-1], len(words)
    covered: dict[int, int] = {}
    runs = []
    for start, last, lag in zip(seeds[starts].tolist(), seeds[lasts].tolist(), lags[starts].tolist(), strict=True):
        if start < covered.get(lag, 0):
            continue
        end = _match_end(words, last + size, lag)
        start = n - lag - _match_end(backwards, n - lag - start, lag)
        covered[lag] = end
        length = end - start + lag
        if length >= max(LEAST_WORDS, LEAST_REPEATS * lag):
            runs.append((start, length, lag))
    return runs


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, length, smallest period) of ``words``, small integers that are equal
    where the words are, by start, then period."""
    names = np.where(np.bincount(words, minlength=1)[words] > 1, words, -1) if len(words) else words
    at = np.flatnonzero(names >= 0)
    size, runs = 1, []
    while len(at):
        at = at[at + size < len(words)]
        at = at[names[at + size] >= 0]
        pair = names[at] * np.int64(len(words)) + names[at + size]
        order = np.argsort(pair, kind="stable")
        pair, place = pair[order], at[order]
        again = pair[1:] == pair[:-1]
        size *= 2
        if size >= _SHORTEST:
            lag = np.diff(place)
            seed = again & (lag <= size) & (lag > (size // 2 if size > _SHORTEST else 0))
            if seed.any():
                runs += _extended(words, place[:-1][seed], lag[seed], size)
        repeated = np.zeros(len(place), bool)
        repeated[1:] |= again
        repeated[:-1] |= again
        names[:] = -1
        names[place[repeated]] = np.concatenate([[0], np.cumsum(~again)])[: len(place)][repeated]
        at = np.sort(place[repeated])
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _numbered(words: list[bytes], offset: int) -> np.ndarray:
    """Each word as the place where it first occurs, counted from ``offset``."""
    first = dict(zip(reversed(words), range(offset + len(words) - 1, offset - 1, -1), strict=True))
    return np.fromiter(map(first.__getitem__, words), np.int64, len(words))


def _collapsed(words: list[bytes], runs: list[dict[str, int]]) -> bytes:
    """The words without those of each run beyond its first period."""
    kept = np.ones(len(words), bool)
    for run in runs:
        kept[run["start"] + run["period"]:run["start"] + run["length"]] = False
    return b" ".join([w for w, k in zip(words, kept.tolist(), strict=True) if k] if runs else words)


def _describe(texts: list[bytes | None]) -> pa.Array:
    found, todo, size = [], [], 0

    def finish() -> None:
        starts = np.cumsum([0, *map(len, todo)])
        numbered = [_numbered(words, at) for words, at in zip(todo, starts.tolist(), strict=False)]
        runs: list[list[dict[str, int]]] = [[] for _ in todo]
        for start, length, period in find_runs(np.concatenate([np.empty(0, np.int64), *numbered])):
            text = int(np.searchsorted(starts, start, "right")) - 1
            runs[text].append({"start": start - int(starts[text]), "length": length, "period": period})
        found.extend({"runs": r, "collapsed": _collapsed(w, r)} for w, r in zip(todo, runs, strict=True))
        todo.clear()

    for text in texts:
        words = (text or b"").split()
        if todo and size + len(words) > _SLICE_WORDS:
            finish()
            size = 0
        todo.append(words)
        size += len(words)
    finish()
    kind = pa.struct([("runs", pa.list_(pa.struct([(k, pa.int64()) for k in _RUN]))), ("collapsed", pa.binary())])
    return pa.array(found, kind).cast(pa.struct([("runs", kind.field("runs").type), ("collapsed", pa.string())]))


def periodic_runs(docs: DataFrame, text_col: str = "text", name: str = "periodic") -> DataFrame:
    """``docs`` with a column ``name``: the ``runs`` of each text (first word from 0, length
    and smallest period in words; by start, then period) and its ``collapsed`` text, which
    keeps one period of each run and joins words by one space.

    Words end at ASCII white space. Texts count whole, however long; each is handled in
    one piece, in time about proportional to its length. A NULL or empty text has no runs
    and an empty ``collapsed``. Rows are independent of each other: repeated rows are each
    returned, an empty table gives an empty result, and an older column ``name`` is replaced.
    """
    return with_text_column(docs, text_col, name, FOUND, _describe)


def run_digests(found: DataFrame, id_col: str = "doc_id", name: str = "periodic") -> DataFrame:
    """Per row of ``periodic_runs``: the number of runs, the longest one (of equal ones the
    first, then that of the smallest period) with its exponent in thousandths, and digests of
    all runs and of the collapsed text."""
    runs = F.col(f"{name}.runs")
    longest = F.array_max(F.transform(runs, lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"),
                                                               (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform(runs, lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"])), "")
    return (found.select(F.col(id_col), F.size(runs).cast("long").alias("n_runs"), longest.alias("_longest"),
                         F.sha2(listed, 256).alias("runs_sha256"), F.sha2(F.col(f"{name}.collapsed"), 256).alias("collapsed_sha256"))
            .select(id_col, "n_runs", (-F.col("_longest.start")).alias("start"), "_longest.length", (-F.col("_longest.period")).alias("period"),
                    F.expr("1000 * _longest.length div -_longest.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256"))
