"""Language identification with character language models.

One interpolated Kneser-Ney model per language is learned from labelled texts.
All models share sorted arrays of n-gram hashes with one column of
log-probabilities per language, so that scoring a text is a binary search and a
sum.  The hashes are of the characters themselves, so every script keeps all its
letters.  The language with the lowest cross-entropy per character wins; a text
that fits even the winner much worse than labelled texts do is rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast.session import checkpoint_dir

UNKNOWN = "und"
TEXTS_AT_ONCE = 256
GAP = 32  # stands for a run of anything but letters
LETTERS = 150_000  # about as many as Unicode has; the share of a letter that was never seen
HASH_RANGES = 12  # bits; texts are counted in so many ranges of their hashes before any are ranked
# An n-gram's hash is a polynomial of its characters' hashes, so that its context's hash follows from it.
_BASE, _SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_UNBASE = np.uint64(pow(int(_BASE), -1, 1 << 64))
PREDICTION = T.StructType([
    T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType()),
    T.StructField("cross_entropy", T.DoubleType()), T.StructField("accepted", T.BooleanType())])


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4")


def _letter_table() -> np.ndarray:
    """The small letter of each Unicode letter, and a gap for any other character."""
    return np.fromiter((ord(c.lower()[0]) if c.isalpha() else GAP for c in map(chr, range(0x110000))),
                       dtype=np.uint32, count=0x110000)


def _letters(text: str, table: np.ndarray) -> np.ndarray:
    """The letters of a text, each run of anything else as one gap, in a gap at both ends."""
    found = np.concatenate([[GAP], table[_points(text)], [GAP]])
    return found[np.concatenate([[True], (found[1:] != GAP) | (found[:-1] != GAP)])]


def runs_of(letters: np.ndarray, order: int) -> np.ndarray:
    """Hashes of the last 1 to ``order`` letters, a row for each length, at each place from ``order - 1`` on."""
    codes = letters.astype(np.uint64) * _SPREAD
    codes = (codes ^ (codes >> np.uint64(32))) * _SPREAD
    n = len(codes) - order + 1
    out, power = np.zeros((order, n), dtype=np.uint64), np.uint64(1)
    for k in range(order):
        out[k] = codes[order - 1 - k: order - 1 - k + n] * power + (out[k - 1] if k else np.uint64(0))
        power = np.uint64(int(power) * int(_BASE) % (1 << 64))
    return out


def _contexts(runs: np.ndarray) -> np.ndarray:
    """The hash of each run without its last letter."""
    return (runs[-1] - runs[0]) * _UNBASE


@dataclass
class LanguageModel:
    """Learned tables; ``grams[k]`` and ``logp[k]`` hold the (k + 1)-grams of all languages."""

    langs: list[str]
    order: int
    table: np.ndarray
    grams: list[np.ndarray] = field(default_factory=list)
    logp: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    backoff: list[np.ndarray] = field(default_factory=list)
    # Cross-entropy of labelled texts by language: mean, spread between texts, spread of one character.
    usual: np.ndarray | None = None
    # How many of those spreads above the mean a text may lie, by language.
    tolerance: np.ndarray | None = None

    def log_probabilities(self, runs: np.ndarray) -> np.ndarray:
        """How likely each run's last letter is after the others; a row per column of ``runs``, a column per language."""
        k = len(runs)
        if k == 0:
            return np.full((runs.shape[1], len(self.langs)), -np.log(LETTERS), dtype=np.float32)
        at, hit = _find(self.grams[k - 1], runs[-1])
        out = self.logp[k - 1][at]
        if not hit.all():
            missing = runs[:, ~hit]
            at, known = _find(self.contexts[k - 1], _contexts(missing))
            out[~hit] = self.log_probabilities(missing[:-1]) + np.where(known[:, None], self.backoff[k - 1][at], 0)
        return out

    def cross_entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character for each text and language, and the number of characters scored."""
        total, count = np.zeros((len(texts), len(self.langs))), np.zeros(len(texts), dtype=np.int64)
        room, pad = max(1 << 14, (1 << 18) // max(1, len(self.langs))), np.full(self.order - 2, GAP, dtype=np.uint32)

        def flush(parts: list[tuple[int, np.ndarray]]) -> None:
            runs = [runs_of(letters, self.order) for _, letters in parts]
            n = [r.shape[1] for r in runs]
            logp = self.log_probabilities(np.concatenate(runs, axis=1))
            sums = np.add.reduceat(logp, np.cumsum([0, *n[:-1]]), axis=0, dtype=np.float64)
            for (doc, _), row, own in zip(parts, sums, n):
                total[doc] -= row
                count[doc] += own

        held, parts = 0, []
        for doc, text in enumerate(texts):
            letters = _letters(text or "", self.table)
            if len(letters) < 2:
                continue
            letters = np.concatenate([pad, letters])
            for lo in range(0, len(letters) - self.order + 1, room):  # long texts piece by piece
                piece = letters[lo: lo + room + self.order - 1]
                parts.append((doc, piece))
                held += len(piece)
                if held >= room:
                    flush(parts)
                    held, parts = 0, []
        if parts:
            flush(parts)
        return total / np.maximum(count, 1)[:, None], count

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """``lang, score, cross_entropy, accepted`` of each text."""
        if not self.langs:
            return pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0, "cross_entropy": np.nan,
                                 "accepted": False})
        rate, count = self.cross_entropies(texts)
        known = count > 0
        best = rate.argmin(axis=1)
        lowest = rate[np.arange(len(texts)), best]
        # The posterior for even odds, as if no text held more than 64 independent characters.
        score = 1 / np.exp((lowest[:, None] - rate) * np.minimum(count, 64)[:, None]).sum(axis=1)
        mean, between, within = self.usual[best].T
        limit = mean + self.tolerance[best] * np.sqrt(between**2 + within**2 / np.maximum(count, 1))
        return pd.DataFrame({
            "lang": np.where(known, np.array(self.langs, dtype=object)[best], UNKNOWN),
            "score": np.where(known, score, 0.0),
            "cross_entropy": np.where(known, lowest, np.nan), "accepted": known & (lowest <= limit)})


def _find(keys: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, codes), len(keys) - 1)
    return at, keys[at] == codes


def _kneser_ney(counts: dict[str, tuple[np.ndarray, np.ndarray]], model: LanguageModel) -> None:
    """Fill the model's tables from each language's distinct runs and how often they occur."""
    levels = []  # by language, then by length: runs and counts
    for own in counts.values():
        lengths = [own]
        for k in range(model.order - 1, 0, -1):  # a shorter run counts the letters seen before it
            runs = lengths[-1][0]
            _, first, n = np.unique(runs[k - 1], return_index=True, return_counts=True)
            lengths.append((runs[:k, first], n))
        levels.append(lengths[::-1])
    for k in range(1, model.order + 1):
        runs = np.concatenate([own[k - 1][0] for own in levels], axis=1)
        grams, first = np.unique(runs[-1], return_index=True)
        runs = runs[:, first]
        contexts, inside = np.unique(_contexts(runs), return_inverse=True)
        shorter = np.exp(model.log_probabilities(runs[:-1]).astype(np.float64))
        logp = np.empty((len(grams), len(levels)), dtype=np.float32)
        backoff = np.zeros((len(contexts), len(levels)), dtype=np.float32)
        for j, own in enumerate(levels):
            seen_runs, n = own[k - 1]
            once, twice = (n == 1).sum(), (n == 2).sum()
            discount = min(0.95, max(0.05, once / max(1, once + 2 * twice)))
            at = np.searchsorted(contexts, _contexts(seen_runs))
            total = np.bincount(at, weights=n, minlength=len(contexts))
            spare = np.where(total > 0, discount * np.bincount(at, minlength=len(contexts)) / np.maximum(total, 1), 1)
            seen = np.zeros(len(grams))
            seen[np.searchsorted(grams, seen_runs[-1])] = n - discount
            logp[:, j] = np.log(seen / np.maximum(total[inside], 1) + spare[inside] * shorter[:, j])
            backoff[:, j] = np.log(spare)
        model.grams.append(grams)
        model.logp.append(logp)
        model.contexts.append(contexts)
        model.backoff.append(backoff)


def _lowest_keys(rows: DataFrame, most: int) -> dict[str, int]:
    """By language, the hash up to which its ``most`` texts with the lowest hashes lie.

    Texts are first counted by ranges of hashes, so only those in a language's lowest ranges are ranked.
    """
    keys = rows.select("lang", "key", F.shiftright("key", 64 - HASH_RANGES).alias("range")).distinct().checkpoint()
    before = Window.partitionBy("lang").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    low = keys.groupBy("lang", "range").count().withColumn("before", F.sum("count").over(before)).where(
        F.coalesce("before", F.lit(0)) < most).select("lang", "range")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    last = keys.join(low, ["lang", "range"]).withColumn("rank", rank).where(F.col("rank") <= most).groupBy("lang").agg(
        F.max("key").alias("key"))
    return {r.lang: r.key for r in last.collect()}


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", order: int = 4,
          texts_per_language: int = 2000, margin: float = 1.5) -> LanguageModel:
    """Learn from at most ``texts_per_language`` whole texts of each language.

    The texts are those with the lowest hash, so the choice is repeatable.  Every
    tenth is left out of the counts and used to calibrate rejection: a language's
    limit is ``margin`` times the 99% quantile of the deviations of its own texts
    among them.  Texts that another language fits better are not used for that.
    Rows with a null text or language are ignored.  Without any usable row the model knows no
    language and answers ``und``.  ``order`` is 3 to 5 characters.
    """
    if not 3 <= order <= 5:
        raise ValueError("order must be 3, 4 or 5")
    checkpoint_dir(labelled.sparkSession)
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"),
                           F.xxhash64(text_col).alias("key")).where(
        "text is not null and lang is not null and text rlike '\\\\p{L}'")
    last = _lowest_keys(rows, texts_per_language)
    model = LanguageModel([], order, _letter_table())
    if not last:
        return model
    limits = F.create_map(*[F.lit(x) for pair in last.items() for x in pair])
    sample = rows.where(F.col("key") <= limits[F.col("lang")]).dropDuplicates(["lang", "key"]).checkpoint()

    shared = labelled.sparkSession.sparkContext.broadcast(model.table)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pad = np.full(order - 2, GAP, dtype=np.uint32)
        for batch in batches:
            for lang, group in batch.groupby("lang"):
                runs = np.concatenate([runs_of(np.concatenate([pad, _letters(t, shared.value)]), order) for t in group["text"]], axis=1)
                _, first, n = np.unique(runs[-1], return_index=True, return_counts=True)
                yield pd.DataFrame({"lang": lang, "runs": list(runs[:, first].T.astype(np.int64)), "n": n})

    held = F.pmod(F.col("key"), F.lit(10)) == 0
    seen = sample.where(~held).select("lang", "text").mapInPandas(count, "lang string, runs array<long>, n long").groupBy(
        "lang", "runs").agg(F.sum("n").alias("n")).toPandas()
    if seen.empty:
        return model
    counts = {}
    for lang, group in seen.groupby("lang"):
        counts[lang] = np.stack(group["runs"].to_list()).T.astype(np.uint64), group["n"].to_numpy()
    model.langs = list(counts)
    _kneser_ney(counts, model)
    _calibrate(sample.where(held), model, margin)
    return model


def _calibrate(held: DataFrame, model: LanguageModel, margin: float) -> None:
    """Set what cross-entropy is usual for each language, and how far off a text may be."""
    shared = held.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rate, n = shared.value.cross_entropies(batch["text"].tolist())
            own = rate[np.arange(len(batch)), [shared.value.langs.index(x) for x in batch["lang"]]]
            yield pd.DataFrame({"lang": batch["lang"], "rate": own, "n": n, "fits": own <= rate.min(axis=1)})

    found = held.where(F.col("lang").isin(model.langs)).select("lang", "text").mapInPandas(
        measure, "lang string, rate double, n long, fits boolean").toPandas()
    usual, tolerance = [], []
    for lang in model.langs:
        own = found[found["lang"] == lang]
        if own["fits"].any():
            own = own[own["fits"]]
        rate, n = own["rate"].to_numpy(), own["n"].to_numpy()
        mean = np.median(rate) if len(own) else np.log(LETTERS)
        usual.append((mean, 0.1, 1.5))  # nats: floors of the spreads
        far = (rate - mean) / np.sqrt(0.1**2 + 1.5**2 / n)
        # The lower neighbour, so that one odd text among few does not count.
        tolerance.append(margin * max(6.0, np.quantile(far, 0.99, method="lower") if len(own) else 0.0))
    model.usual, model.tolerance = np.array(usual), np.array(tolerance)


def predictor(spark: SparkSession, model: LanguageModel) -> Callable[[Column], Column]:
    """A function from a text column to a struct ``lang, score, cross_entropy, accepted``.

    ``lang`` is ``und`` with score 0, and not accepted, for a null text or one
    without a letter.  ``score`` lies between 0 and 1.
    """
    shared = spark.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(texts.slice(lo, TEXTS_AT_ONCE).to_pylist())
                 for lo in range(0, max(1, len(texts)), TEXTS_AT_ONCE)]
        return pa.StructArray.from_arrays([
            pa.array(column, type=kind, from_pandas=True) for column, kind in zip(
                (pd.concat(found)[f.name] for f in PREDICTION), (pa.string(), pa.float64(), pa.float64(), pa.bool_()))],
            names=PREDICTION.names)

    predict.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    udf = F.arrow_udf(predict, PREDICTION)
    return lambda text: udf(text.cast("string"))
