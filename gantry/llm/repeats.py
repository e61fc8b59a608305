"""Passages that occur in several documents, found with a distributed sparse suffix array."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gantry.llm.near_dedup import _mix
from gantry.llm.text import Kept, hash_word, plain_words
from gantry.session import new_run_dir

#: Fewest words of a repeated passage.
MIN_WORDS = 50
SEED_WORDS = 4
#: Most suffixes with one head that are compared pair by pair; where there are more, their passages are matched by hash.
PAIRED = 6
SUFFIXES_AT_ONCE = 20_000
SUFFIXES = "head long, following binary, doc_id long, at int, before binary, n_words int, first int, last int"
SPANS = "doc_id long, start int, end int, other_id long, passage long"
ORDER = ["head", "doc_id", "at"]
NO_ID = -(1 << 63)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Grams:
    """Rolling hashes of word n-grams in any text up to the longest seen so far."""

    def __init__(self):
        self.up, self.down = _powers(_BASE, 1024), _powers(_INVERSE, 1024)

    def of(self, words: np.ndarray, size: int) -> np.ndarray:
        if len(words) > len(self.up):
            self.up, self.down = _powers(_BASE, 2 * len(words)), _powers(_INVERSE, 2 * len(words))
        sums = np.concatenate([np.zeros(1, np.uint64), np.add.accumulate(words * self.up[: len(words)])])
        return _mix((sums[size:] - sums[:-size]) * self.down[: len(words) - size + 1])


def _shape(min_words: int) -> tuple[int, int]:
    """Words of a suffix's head, and the window from which one suffix is kept: a passage holds a kept head whole."""
    head = min_words // 2 + 1
    return head, min_words - head + 1


def kept_positions(words: np.ndarray, head: int, window: int, grams: _Grams) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions whose seed has the least hash of some window: the same ones in every copy of a passage.

    With each come the first and the last window that it stands for; every window has one position.
    """
    last = len(words) - head + 1
    if last < window:
        return (np.empty(0, np.int64),) * 3
    seeds = grams.of(words, min(SEED_WORDS, head))[:last]
    views = np.lib.stride_tricks.sliding_window_view(seeds, window)
    at, first, n = np.unique(views.argmin(axis=1) + np.arange(len(views)), return_index=True, return_counts=True)
    return at, first, first + n - 1


def _suffixes(min_words: int):
    head, window = _shape(min_words)
    around = window - 1

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memory, grams = Kept(hash_word, 500_000), _Grams()
        offsets = np.arange(around)
        for batch in batches:
            parts = []
            for doc_id, text, space in zip(batch["doc_id"], batch["text"], batch["space"], strict=True):
                found = plain_words(text)
                words = np.fromiter(map(memory.__getitem__, found), np.uint64, len(found))
                at, first, last = kept_positions(words, head, window, grams)
                if len(at):
                    heads = grams.of(words, head)[at] ^ _mix(np.array([space], np.int64).view(np.uint64))
                    short = np.concatenate([np.zeros(around, np.uint16), words.astype(np.uint16), np.zeros(around, np.uint16)])
                    after = short[at[:, None] + around + head + offsets]
                    before = short[at[:, None] + around - 1 - offsets]
                    parts.append((heads, after, np.full(len(at), doc_id), at, before, np.full(len(at), len(words)), first, last))
                if sum(len(p[0]) for p in parts) >= SUFFIXES_AT_ONCE:
                    yield _frame(parts, around)
                    parts = []
            if parts:
                yield _frame(parts, around)

    return run


def _frame(parts: list[tuple], around: int) -> pd.DataFrame:
    heads, after, doc_id, at, before, n_words, first, last = (np.concatenate(x) for x in zip(*parts, strict=True))

    def packed(x):
        data, size = np.ascontiguousarray(x).tobytes(), 2 * around
        return [data[i : i + size] for i in range(0, len(data), size)]

    return pd.DataFrame({"head": heads.view(np.int64), "following": packed(after), "doc_id": doc_id, "at": at.astype(np.int32),
                         "before": packed(before), "n_words": n_words.astype(np.int32),
                         "first": first.astype(np.int32), "last": last.astype(np.int32)})


def _shared_length(x: np.ndarray, y: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many leading words are equal, up to ``most``."""
    differ = x != y
    return np.minimum(np.where(differ.any(axis=1), differ.argmax(axis=1), x.shape[1]), most)


def _none(like: np.ndarray) -> pd.array:
    return pd.array(np.zeros(len(like), np.int64), "Int64").take(np.full(len(like), -1), allow_fill=True)


def _passages(rows: pd.DataFrame, after: np.ndarray, before: np.ndarray) -> pd.DataFrame:
    """Every shortest passage that the suffixes stand for, with a hash of its words."""
    around = after.shape[1]
    factors = _mix(np.arange(1, 2 * around + 2).astype(np.uint64)) | np.uint64(1)

    def sums(words, by):
        return np.concatenate([np.zeros((len(words), 1), np.uint64), np.cumsum(words * by, axis=1, dtype=np.uint64)], axis=1)

    heads, docs, at, first, last = (rows[c].to_numpy() for c in ("head", "doc_id", "at", "first", "last"))
    counts = last - first + 1
    i = np.repeat(np.arange(len(rows)), counts)
    start = first[i] + np.arange(len(i)) - np.repeat(np.cumsum(counts) - counts, counts)
    left = at[i] - start
    words = sums(before, factors[:around])[i, left] + sums(after, factors[around:-1])[i, around - left]
    names = _mix(heads.view(np.uint64)[i] + words + left.astype(np.uint64) * factors[-1])
    # Nullable integers: frames that are joined with others would turn plain ones into rounded numbers.
    return pd.DataFrame({"doc_id": docs[i], "start": start, "end": _none(i), "other_id": _none(i), "passage": pd.array(names.view(np.int64), "Int64")})


def _compare(rows: pd.DataFrame, min_words: int) -> pd.DataFrame:
    """Matches among the few suffixes with a head, extended to both sides; for frequent heads, the passages to match."""
    head, window = _shape(min_words)
    around, n = window - 1, len(rows)
    after = np.frombuffer(b"".join(rows["following"]), np.uint16).reshape(n, around)
    before = np.frombuffer(b"".join(rows["before"]), np.uint16).reshape(n, around)
    heads, docs, at, size = (rows[c].to_numpy() for c in ("head", "doc_id", "at", "n_words"))
    starts = np.flatnonzero(np.concatenate([[True], heads[1:] != heads[:-1]]))
    sizes = np.diff(np.append(starts, n))
    frequent = sizes > PAIRED
    # More suffixes with the first and the last head may stand in other batches or tasks.
    frequent[[0, -1]] = True
    frequent = np.repeat(frequent, sizes)
    found = [_passages(rows[frequent], after[frequent], before[frequent])]
    for step in range(1, min(PAIRED, n)):
        i = np.flatnonzero((heads[step:] == heads[:-step]) & (docs[step:] != docs[:-step]) & ~frequent[step:])
        j = i + step
        right = _shared_length(after[i], after[j], np.minimum(size[i] - at[i], size[j] - at[j]) - head)
        left = _shared_length(before[i], before[j], np.minimum(at[i], at[j]))
        long = left + head + right >= min_words
        for a, b in ((i, j), (j, i)):
            found.append(pd.DataFrame({"doc_id": docs[a], "start": at[a] - left, "end": pd.array(at[a] + head + right, "Int64"),
                                       "other_id": pd.array(docs[b], "Int64"), "passage": _none(a)})[long])
    return pd.concat(found).astype({"end": "Int32"})


def _matches(min_words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield _compare(batch, min_words)

    return run


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, space: Column | None = None) -> DataFrame:
    """Passages of at least ``min_words`` words that also occur in another document.

    One row per passage: ``doc_id``, ``start`` and ``end`` (word positions, end
    exclusive), ``n_words`` and ``other_id``, a document that shares part of it.
    Documents without such a passage have no row. Words are runs of letters,
    digits and non-ASCII characters, lower-cased in A-Z. With ``space``, only
    documents of equal value are compared.

    Suffixes are kept where a short seed has the least hash of its
    surroundings, which depends on the words alone: every passage holds the
    head of a kept one. They are sorted over the cluster by their heads, ties by
    document, so that a passage of any frequency spreads over many tasks. The few
    suffixes that share a rare head are compared with each other and extended to
    both sides. Around frequent heads, and those at the borders of a
    sorted batch, every passage of ``min_words`` words is looked up by its hash,
    so that nothing depends on how many documents share a part of it.

    Null texts have no words; rows with the same doc_id, or with none, count as
    one document.
    """
    spark, run_dir = docs.sparkSession, new_run_dir(docs.sparkSession, "repeats")
    space = F.lit(0) if space is None else F.xxhash64(space)
    streams = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text", space.cast("long").alias("space"))
    suffixes = streams.mapInPandas(_suffixes(min_words), SUFFIXES)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    suffixes.repartitionByRange(parts, *ORDER).sortWithinPartitions(*ORDER).mapInPandas(_matches(min_words), SPANS).write.parquet(run_dir)
    found = spark.read.parquet(run_dir)
    passages = found.filter("passage is not null").select("passage", "doc_id", "start")
    # Read back from files, so that Spark can split the join where one passage is very frequent.
    shared_dir = new_run_dir(spark, "shared-passages")
    passages.groupBy("passage").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high").write.parquet(shared_dir)
    matched = passages.join(spark.read.parquet(shared_dir).hint("merge"), "passage").select(
        "doc_id", "start", (F.col("start") + min_words).alias("end"), F.when(F.col("doc_id") == F.col("low"), F.col("high")).otherwise(F.col("low")).alias("other_id"))
    spans = found.filter("passage is null").drop("passage").unionByName(matched)

    by_doc = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(by_doc.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("new", (F.coalesce(reached, F.lit(-1)) < F.col("start")).cast("int"))
        .withColumn("passage", F.sum("new").over(by_doc.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "passage").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("other_id").alias("other_id"))
        .select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "start", "end", (F.col("end") - F.col("start")).alias("n_words"),
                F.nullif("other_id", F.lit(NO_ID)).alias("other_id"))
    )
