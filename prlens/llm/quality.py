"""Quality rules: plain counts, then robust multivariate outliers per language and source.

Every document gets a vector of transformed statistics. Per (language, source)
a minimum-covariance-determinant (MCD) estimate gives the centre and the
scatter of the bulk of the documents, which junk can't pull away, and a
document is rejected when its Mahalanobis distance from that bulk is too
large. Vectors are rounded to a fixed grid, so a group of any size becomes a
bounded table of grid cells with exact row counts: every document counts, a
hot source is summed before the shuffle, and results don't depend on the
order of rows.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prlens.llm.stored import stored
from prlens.llm.wordspans import Words, byte_slices, covered, mix, window_hashes, window_starts

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

CORE_SHARE = 0.75          # share of a group that the MCD estimate is fitted to
MIN_GROUP = 200            # smaller groups use the estimate of their language, then of all documents
STARTS = 30                # random starts of the search for the smallest determinant
CUTOFF = 30.0              # squared Mahalanobis distance beyond which a document is an outlier
#: Grid step, greatest grid value and least standard deviation of each statistic.
FEATURES = {
    "word_length": (0.02, 200, 0.12),     # log of the mean word length
    "symbol_rate": (0.05, 60, 0.10),      # square root of symbols per word
    "repeat_lines": (0.05, 20, 0.15),     # square root of the share of repeated lines
    "repeat_words": (0.05, 20, 0.15),     # square root of the share of repeated words
    "capital_rate": (0.05, 20, 0.07),     # square root of capitals per character
    "echo_rate": (0.05, 20, 0.07),        # square root of the share of words equal to the one before
}

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
              "n_lines", "n_capitals", "n_echoes")
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_IS_CAPITAL = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_SALT = np.uint64(0x9FB21C651E98DF25)


def text_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts per row over its whole text: words, their characters, symbols, repeats, capitals."""

    def measure(batches):
        for batch in batches:
            for part in byte_slices(batch, text):
                yield pa.RecordBatch.from_arrays(
                    [part.column(key), *map(pa.array, _measure(part.column(text)))], [key, *STATISTICS])

    counts = ", ".join(f"{name} long" for name in STATISTICS)
    return docs.select(key, text).mapInArrow(
        measure, f"`{key}` {docs.schema[key].dataType.simpleString()}, {counts}")


def _measure(column: pa.Array) -> list[np.ndarray]:
    words = Words(column)
    n, docs = len(words.counts), words.documents

    def per_document(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return np.diff(sums[words.offsets])

    in_word = np.zeros(len(words.data) + 1, np.int64)
    np.add.at(in_word, words.starts, 1)
    np.subtract.at(in_word, words.ends, 1)
    in_word = np.cumsum(in_word)[:-1] > 0
    chars = per_document(in_word & ((words.data & 0xC0) != 0x80))

    breaks = np.flatnonzero(words.data == 10)
    starts = np.union1d(words.offsets[:-1], breaks + 1)
    starts = starts[starts < len(words.data)]
    ends = np.append(starts[1:], len(words.data))[:len(starts)]
    ends = ends - (words.data[ends - 1] == 10)
    with_word = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[with_word], ends[with_word]
    line_docs = np.searchsorted(words.offsets, starts, "right") - 1
    _, once = np.unique(mix(words.hasher(starts, ends) + line_docs.astype(np.uint64) * _SALT), return_index=True)
    n_lines = np.bincount(line_docs, minlength=n)
    dup_lines = n_lines - np.bincount(line_docs[once], minlength=n)

    at = window_starts(words.first, REPEAT_WINDOW)
    hashes = words.hashes()
    windows = window_hashes(hashes, REPEAT_WINDOW)[at] + docs[at].astype(np.uint64) * _SALT
    _, index, times = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = covered(at[times[index] > 1], REPEAT_WINDOW, len(words))
    repeat_words = np.bincount(docs[repeated], minlength=n)

    echo = (hashes[1:] == hashes[:-1]) & (docs[1:] == docs[:-1])
    echoes = np.bincount(docs[1:][echo], minlength=n)

    return [np.asarray(x, np.int64) for x in (
        words.counts, chars, per_document(_IS_SYMBOL[words.data]), dup_lines, repeat_words, n_lines,
        per_document(_IS_CAPITAL[words.data]), echoes)]


def _grid_columns() -> dict:
    """Grid value of each transformed statistic."""
    words = F.greatest("n_words", F.lit(1))
    values = {
        "word_length": F.log(F.greatest("word_chars", F.lit(1)) / words),
        "symbol_rate": F.sqrt(F.col("n_symbols") / words),
        "repeat_lines": F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))),
        "repeat_words": F.sqrt(F.col("n_repeat_words") / words),
        "capital_rate": F.sqrt(F.col("n_capitals") / F.greatest("word_chars", F.lit(1))),
        "echo_rate": F.sqrt(F.col("n_echoes") / words),
    }
    return {name: F.least(F.round(values[name] / step), F.lit(most)).cast("int")
            for name, (step, most, _) in FEATURES.items()}


def minimum_covariance(points: np.ndarray, weights: np.ndarray, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Centre and inverse scatter of the ``CORE_SHARE`` of weighted points with the smallest determinant.

    Concentration steps from the coordinatewise medians and from random small
    subsets; the best result is kept. Least variances keep constant statistics
    invertible.
    """
    least = np.diag([sd ** 2 for _, _, sd in FEATURES.values()])
    core = CORE_SHARE * weights.sum()
    p = points.shape[1]

    def fit(w):
        centre = w @ points / w.sum()
        apart = points - centre
        return centre, (apart * w[:, None]).T @ apart / w.sum() + least

    def distances(centre, scatter):
        apart = points - centre
        return np.einsum("ij,ij->i", apart @ np.linalg.inv(scatter), apart)

    def nearest(centre, scatter):
        order = np.argsort(distances(centre, scatter), kind="stable")
        before = np.cumsum(weights[order]) - weights[order]
        w = np.zeros(len(weights))
        w[order] = np.clip(core - before, 0, weights[order])
        return fit(w)

    rng = np.random.Generator(np.random.PCG64(seed))
    order = np.argsort(points, axis=0, kind="stable")
    middle = [points[order[np.searchsorted(np.cumsum(weights[order[:, j]]), weights.sum() / 2), j], j]
              for j in range(p)]
    tries = [(np.array(middle), least)]
    for _ in range(STARTS):
        chosen = rng.choice(len(points), size=p + 1, p=weights / weights.sum())
        tries.append(fit(np.bincount(chosen, minlength=len(points)).astype(float)))
    tries = [nearest(*nearest(*start)) for start in tries]
    best = None
    for centre, scatter in sorted(tries, key=lambda x: np.linalg.det(x[1]))[:5]:
        size = np.linalg.det(scatter)
        while True:
            centre, scatter = nearest(centre, scatter)
            smaller = np.linalg.det(scatter)
            if smaller >= size * (1 - 1e-9):
                break
            size = smaller
        if best is None or smaller < best[0]:
            best = smaller, centre, scatter
    return best[1], np.linalg.inv(best[2])


def quality_verdicts(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     lang: str = "lang", source: str = "source") -> DataFrame:
    """Statistics and verdict of every document.

    Columns: the key, the counts of :func:`text_statistics`, ``base_failed``
    (under 20 words, or over 30 % of them in repeated 8-word windows),
    ``distance`` (squared Mahalanobis distance from the bulk of the group; null
    when the base rules failed) and ``kept``. A null text has no words. Nulls
    in language or source form groups of their own. An empty table gives an
    empty result. Rows that repeat a key are judged one by one.
    """
    groups = docs.select(F.struct(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(source).alias("source"))
                         .alias("row"), F.col(text).alias("text"))
    measured = text_statistics(groups, "row", "text")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rows = measured.select(
        F.col("row.key").alias(key), F.col("row.lang").alias("_lang"), F.col("row.source").alias("_source"),
        *STATISTICS, failed.alias("base_failed"),
        *(column.alias(f"_{name}") for name, column in _grid_columns().items()))
    rows = stored(rows)  # small rows that are read twice; the texts are not read again
    grid = [f"_{name}" for name in FEATURES]
    cells = rows.filter(~F.col("base_failed")).groupBy("_lang", "_source", *grid).count()
    estimates = group_estimates(cells, grid)

    apart = [F.col(c) * F.lit(step) - F.col("_centre")[i]
             for i, (c, (step, _, _)) in enumerate(zip(grid, FEATURES.values()))]
    p = len(grid)
    distance = sum(apart[i] * apart[j] * F.col("_inverse")[i * p + j] for i in range(p) for j in range(p))
    same = F.col("_lang").eqNullSafe(F.col("_for_lang")) & F.col("_source").eqNullSafe(F.col("_for_source"))
    judged = rows.join(estimates, same, "left").withColumn("distance", F.when(~F.col("base_failed"), distance))
    return judged.select(
        key, *STATISTICS, "base_failed", "distance",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CUTOFF)).alias("kept"))


def group_estimates(cells: DataFrame, grid: list[str]) -> DataFrame:
    """MCD estimate for each (language, source), from its grid cells.

    A group under ``MIN_GROUP`` documents takes the cells of its language, and
    a language under that size those of all documents.
    """
    nothing = F.lit(None).cast("string")
    pools = {2: (F.col("_lang"), F.col("_source")), 1: (F.col("_lang"), nothing), 0: (nothing, nothing)}
    sizes = cells.groupBy("_lang", "_source").agg(F.sum("count").alias("_n"))
    by_lang = cells.groupBy(F.col("_lang").alias("_l")).agg(F.sum("count").alias("_n_lang"))
    level = F.when(F.col("_n") >= MIN_GROUP, 2).when(F.col("_n_lang") >= MIN_GROUP, 1).otherwise(0)
    groups = sizes.join(by_lang, F.col("_lang").eqNullSafe(F.col("_l"))).select(
        F.col("_lang").alias("_for_lang"), F.col("_source").alias("_for_source"), level.alias("_level"),
        F.when(level > 0, F.col("_lang")).alias("_fit_lang"), F.when(level > 1, F.col("_source")).alias("_fit_source"))
    flat = reduce(DataFrame.union, (
        cells.select(F.lit(level).alias("level"), lang.alias("l"), source.alias("s"), *grid, "count")
        .groupBy("level", "l", "s", *grid).agg(F.sum("count").alias("count")) for level, (lang, source) in pools.items()))

    steps = np.array([step for step, _, _ in FEATURES.values()])

    def fit(pool: pd.DataFrame) -> pd.DataFrame:
        pool = pool.sort_values(grid)
        centre, inverse = minimum_covariance(pool[grid].to_numpy(float) * steps, pool["count"].to_numpy(float))
        return pd.DataFrame({"level": [pool["level"].iloc[0]], "l": [pool["l"].iloc[0]], "s": [pool["s"].iloc[0]],
                             "_centre": [centre.tolist()], "_inverse": [inverse.ravel().tolist()]})

    fitted = flat.groupBy("level", "l", "s").applyInPandas(
        fit, "level int, l string, s string, _centre array<double>, _inverse array<double>")
    same = (F.col("_level") == F.col("level")) & F.col("_fit_lang").eqNullSafe(F.col("l")) \
        & F.col("_fit_source").eqNullSafe(F.col("s"))
    return groups.join(fitted, same).select("_for_lang", "_for_source", "_centre", "_inverse")
