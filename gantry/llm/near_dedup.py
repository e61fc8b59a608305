"""Groups of nearly equal texts, found by ProbMinHash signatures of weighted word shingles."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gantry.llm.components import connected_components
from gantry.llm.text import Kept, hash_word, plain_words
from gantry.session import broadcast_if_small, new_run_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Two texts of similarity 0.8 share at least one of the bands in 99.99 % of cases, of 0.9 always but for one in 10^9.
BANDS, ROWS = 24, 5
#: Characters and number of the texts that are compared with each other at once, and shingles whose shares are multiplied together.
BLOCK_CHARS, BLOCK_TEXTS, COLUMNS_AT_ONCE = 1_000_000, 500, 4096
#: Most shingles or registers that are worked on together, and words whose hashes a task remembers.
SHINGLES_AT_ONCE, WORDS_KEPT = 100_000, 100_000
_ODD = np.array([pow(0x9E3779B97F4A7C15, i + 1, 1 << 64) for i in range(max(SHINGLE_WORDS, ROWS))], np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_weights(text: str | None, memory: dict) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of a text and how often each occurs; a shorter text is one shingle."""
    words = plain_words(text)
    hashes = np.fromiter(map(memory.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    if not size:
        return hashes, np.empty(0)
    joined = sum(hashes[i : len(hashes) - size + 1 + i] * _ODD[i] for i in range(size))
    names, counts = np.unique(_mix(joined), return_counts=True)
    return names, counts.astype(float)


def probability_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """The exact probability Jaccard similarity of two weighted shingle sets; two empty sets are equal."""
    if not len(a[0]) or not len(b[0]):
        return float(len(a[0]) == len(b[0]))
    _, at_a, at_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    if not len(at_a):
        return 0.0
    x, y = a[1][at_a], b[1][at_b]
    # For shared shingle i: 1 / sum over j of max(x_j / x_i, y_j / y_i). With r_j = x_j / y_j sorted, each maximum
    # is the left term for r_j > r_i and the right one otherwise.
    only_x, only_y = a[1].sum() - x.sum(), b[1].sum() - y.sum()
    ratio = x / y
    order = np.argsort(ratio, kind="stable")
    x, y, ratio = x[order], y[order], ratio[order]
    above_x = x.sum() - np.cumsum(x)
    up_to_y = np.cumsum(y)
    return float((1 / ((above_x + only_x) / x + (up_to_y + only_y) / y)).sum())


def signatures(sets: list[tuple[np.ndarray, np.ndarray]], size: int) -> np.ndarray:
    """ProbMinHash signatures: per register, the shingle that arrives first.

    Every shingle sends arrivals to random registers, as a Poisson process
    whose rate is its weight. A shingle stops once its next arrival is later
    than the first one of every register of its text.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s[0]) for s in sets])
    names, rates = np.concatenate([s[0] for s in sets]), np.concatenate([s[1] for s in sets])
    first, winner = np.full(len(sets) * size, np.inf), np.zeros(len(sets) * size, np.uint64)
    times, turn = np.zeros(len(names)), 0
    while len(names):
        turn += 1
        drawn = _mix(names + np.uint64(turn * 0x9E3779B97F4A7C15 % (1 << 64)))
        times = times - np.log(((drawn >> np.uint64(11)) + 0.5) * 2.0**-53) / rates
        latest = first.reshape(-1, size).max(axis=1)
        keep = np.flatnonzero(times < latest[owner])
        owner, names, rates, times, drawn = owner[keep], names[keep], rates[keep], times[keep], drawn[keep]
        register = owner * size + (_mix(drawn) % np.uint64(size)).astype(np.int64)
        np.minimum.at(first, register, times)
        won = first[register] == times
        winner[register[won]] = names[won]
    return winner.reshape(-1, size)


def _bands(signed: np.ndarray) -> np.ndarray:
    """One key for each band of registers."""
    return (signed.reshape(-1, BANDS, ROWS) * _ODD[:ROWS]).sum(axis=2, dtype=np.uint64)


def _signed(size: int, keys: Callable[[np.ndarray], np.ndarray]):
    """A function of texts that returns the keys of their signatures, each different for every place in it; none for a text without words."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        memory = Kept(hash_word, WORDS_KEPT)
        for texts in batches:
            out: list[np.ndarray] = []
            waiting: list[tuple[np.ndarray, np.ndarray]] = []

            def finish(waiting=waiting, out=out) -> None:
                filled = [s for s in waiting if len(s[0])]
                if filled:
                    found = keys(signatures(filled, size))
                    made = iter(_mix(found ^ _mix(np.arange(1, found.shape[1] + 1).astype(np.uint64))).view(np.int64))
                out.extend(next(made) if len(s[0]) else np.empty(0, np.int64) for s in waiting)
                waiting.clear()

            shingles = 0
            for text in texts:
                waiting.append(shingle_weights(text, memory))
                shingles += max(len(waiting[-1][0]), size)
                if shingles >= SHINGLES_AT_ONCE:
                    finish()
                    shingles = 0
            finish()
            yield pd.Series(out, dtype=object)

    return F.pandas_udf(run, "array<long>")


def _similar(similarity: float):
    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        memory = Kept(hash_word, WORDS_KEPT)
        for left, right in batches:
            known = Kept(lambda text: shingle_weights(text, memory), 200)
            yield pd.Series([probability_jaccard(known[a], known[b]) >= similarity for a, b in zip(left, right, strict=True)], dtype=bool)

    return F.pandas_udf(run, "boolean")


def _verified(texts: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The pairs of keys whose texts are similar, stored. ``texts`` has ``text_key`` and ``text``, copies included."""
    spark, run_dir = texts.sparkSession, new_run_dir(texts.sparkSession, "near-pairs")
    pairs.write.parquet(f"{run_dir}/pairs")
    pairs = spark.read.parquet(f"{run_dir}/pairs")
    sought = pairs.select(F.explode(F.array("a", "b")).alias("text_key")).distinct()
    texts = texts.join(sought.hint("merge"), "text_key", "left_semi").groupBy("text_key").agg(F.first("text").alias("text"))
    # Pairs and texts both grow with the corpus: shuffled at every size, never broadcast.
    both = (
        pairs.join(texts.select(F.col("text_key").alias("a"), F.col("text").alias("text_a")).hint("merge"), "a")
        .join(texts.select(F.col("text_key").alias("b"), F.col("text").alias("text_b")).hint("merge"), "b")
    )
    both.filter(_similar(similarity)("text_a", "text_b")).select("a", "b").write.parquet(f"{run_dir}/links")
    return spark.read.parquet(f"{run_dir}/links")


def similar_across(left: list[tuple], right: list[tuple], similarity: float) -> list[tuple[int, int]]:
    """Places of similar texts of different parts in two lists of ``(part, shingle set)``, as many as it takes to join all parts that have some.

    If two texts have the shares P and Q of their shingles in common, their
    similarity is at most P * Q / (P + Q - P * Q), and exactly that where no
    shingle repeats. These bounds come from products of whole matrices; only
    pairs that they leave are compared exactly.
    """
    sides = []
    for side in (left, right):
        owner = np.repeat(np.arange(len(side)), [len(names) for _, (names, _) in side])
        sides.append((owner, np.concatenate([names for _, (names, _) in side]), np.concatenate([counts / counts.sum() for _, (_, counts) in side])))
    shared = np.intersect1d(sides[0][1], sides[1][1])
    in_left, in_right = (np.zeros((len(left), len(right)), np.float32) for _ in range(2))
    for at in range(0, len(shared), COLUMNS_AT_ONCE):
        columns, shares = shared[at : at + COLUMNS_AT_ONCE], []
        for (owner, names, share), side in zip(sides, (left, right), strict=True):
            column = np.minimum(np.searchsorted(columns, names), len(columns) - 1)
            has = columns[column] == names
            shares.append(np.zeros((len(side), len(columns)), np.float32))
            shares[-1][owner[has], column[has]] = share[has]
        in_left += shares[0] @ (shares[1] > 0).astype(np.float32).T
        in_right += (shares[0] > 0).astype(np.float32) @ shares[1].T
    # A little less than the threshold, as the sums are rounded.
    near = in_left * in_right >= (similarity - 0.001) * (in_left + in_right - in_left * in_right)
    number = {part: i for i, part in enumerate({part for part, _ in (*left, *right)})}
    group_of = np.arange(len(number))
    of_left, of_right = (np.array([number[part] for part, _ in side]) for side in (left, right))
    found = []
    for a, b in np.argwhere(near & (in_left > 0) & (of_left[:, None] != of_right)).tolist():
        one, other = group_of[of_left[a]], group_of[of_right[b]]
        if one != other and probability_jaccard(left[a][1], right[b][1]) >= similarity:
            group_of[group_of == other] = one
            found.append((a, b))
    return found


def _links_across(similarity: float):
    """A function of the texts of two blocks, or of one, that returns links between their parts."""
    memory = Kept(hash_word, WORDS_KEPT)

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [(part, shingle_weights(text, memory)) for part, text in zip(rows["part"], rows["text"], strict=True)]
        left, right = (np.flatnonzero(rows["block"] == rows[side]) for side in ("low", "high"))
        found = similar_across([sets[i] for i in left], [sets[i] for i in right], similarity)
        keys = rows["text_key"].to_numpy()
        return pd.DataFrame({"a": [keys[left[a]] for a, _ in found], "b": [keys[right[b]] for _, b in found]}, dtype=object)

    return run


def _rest_linked(texts: DataFrame, members: DataFrame, similarity: float) -> DataFrame:
    """Links between the parts of each group, from comparing all its texts of different parts.

    ``members`` has ``hub``, which names the group, ``text_key`` and ``part``;
    ``texts`` has ``text_key`` and ``text``, each once. A group is dealt into
    blocks of about ``BLOCK_CHARS``, or ``BLOCK_TEXTS`` if the texts are short,
    and every two blocks are compared on their own, so that no task holds more
    than two. Texts of the largest part are compared with those of the others
    only.
    """
    chars = F.greatest(F.length("text"), F.lit(BLOCK_CHARS // BLOCK_TEXTS)).alias("chars")
    sized = members.join(texts.select("text_key", chars).hint("merge"), "text_key")
    parts = sized.groupBy("hub", "part").agg(F.sum("chars").alias("chars"))
    groups = parts.groupBy("hub").agg(F.max(F.struct("chars", "part")).alias("main"), F.sum("chars").alias("chars"))
    rest = F.ceil((F.col("chars") - F.col("main.chars")) / BLOCK_CHARS)
    groups = groups.select("hub", F.col("main.part").alias("main"), rest.alias("rest"), F.ceil(F.col("main.chars") / BLOCK_CHARS).alias("most"))
    in_main, drawn = F.col("part") == F.col("main"), F.xxhash64("text_key")
    block = F.when(in_main, F.col("rest") + F.pmod(drawn, F.col("most"))).otherwise(F.pmod(drawn, F.col("rest")))
    others = F.sequence(F.lit(0).cast("long"), F.when(in_main, F.col("rest")).otherwise(F.col("rest") + F.col("most")) - 1)
    dealt = (
        members.join(groups.hint("merge"), "hub").select("hub", "text_key", "part", block.alias("block"), F.explode(others).alias("other"))
        .select("hub", "text_key", "part", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    return dealt.join(texts.hint("merge"), "text_key").groupBy("hub", "low", "high").applyInPandas(_links_across(similarity), "a binary, b binary")


def text_classes(texts: DataFrame, bands: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``node`` and ``root``: the classes of similar texts, for all keys but the roots.

    ``texts`` has ``text_key`` and ``text``, ``bands`` a row per key and band.
    All texts that share a band are candidates. They are first compared with
    one of them, the hub, which mostly joins them all: the work then grows with
    the number of texts and not with the square of a group. Where a band is
    left in several parts, as among texts made from one template that are just
    too different, all its texts of different parts are compared.
    """
    spark, run_dir = texts.sparkSession, new_run_dir(texts.sparkSession, "near-parts")
    # The smallest key is the hub of most bands of a large group, so that its texts meet few hubs.
    hubs = bands.groupBy("band").agg(F.min("text_key").alias("hub"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    bands.join(hubs.hint("merge"), "band").write.parquet(f"{run_dir}/bands")
    bands = spark.read.parquet(f"{run_dir}/bands")
    links = _verified(texts, bands.filter("text_key != hub").select(F.col("hub").alias("a"), F.col("text_key").alias("b")).distinct(), similarity)
    roots = connected_components(links)
    # Two texts were compared with each other; three or more may hide a link that the hub does not have.
    parted = bands.filter("n > 2").join(roots.hint("merge"), F.col("text_key") == F.col("node"), "left").select(
        "text_key", "band", "hub", F.coalesce("root", "text_key").alias("part"))
    unsettled = parted.groupBy("band").agg(F.min("part").alias("least"), F.max("part").alias("most")).filter("least != most")
    parted.join(unsettled.select("band").hint("merge"), "band", "left_semi").select("hub", "text_key", "part").distinct().write.parquet(f"{run_dir}/open")
    opened = spark.read.parquet(f"{run_dir}/open")
    (
        texts.join(broadcast_if_small(opened.select("text_key").distinct()), "text_key", "left_semi").groupBy("text_key").agg(F.first("text").alias("text"))
        .write.parquet(f"{run_dir}/texts")
    )
    _rest_linked(spark.read.parquet(f"{run_dir}/texts"), opened, similarity).write.parquet(f"{run_dir}/links")
    more = spark.read.parquet(f"{run_dir}/links")
    if more.isEmpty():
        return roots
    return connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))


def text_key():
    """The digest that stands for a text; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(F.col("text"), F.lit("")).cast("binary"))).alias("text_key")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The class of near-duplicates of every document, one row each.

    Texts are linked if the probability Jaccard similarity of their five-word
    shingles, weighted by how often they occur, is at least ``similarity``;
    classes are the connected components. Columns: ``doc_id``, ``class_id``
    (the smallest doc_id of the class), ``class_size``, ``kept``, true for
    that document, and ``text_key``, the digest of its text.

    Equal texts share a class, null and empty texts one of their own. Case and
    punctuation do not matter. Rows that repeat doc_id and text share an
    answer; a null doc_id stays only in a class that has no other.
    """
    spark, run_dir = docs.sparkSession, new_run_dir(docs.sparkSession, "near-duplicates")
    texts = docs.select(text_key(), F.coalesce("text", F.lit("")).alias("text"))
    docs.select("doc_id", text_key(), _signed(BANDS * ROWS, _bands)("text").alias("bands")).write.parquet(run_dir)
    rows = spark.read.parquet(run_dir)
    distinct = rows.groupBy("text_key").agg(F.first("bands").alias("bands"))
    roots = text_classes(texts, distinct.select("text_key", F.explode("bands").alias("band")), similarity)
    placed = rows.select("doc_id", "text_key").join(roots, F.col("text_key") == F.col("node"), "left").select(
        "doc_id", "text_key", F.coalesce("root", "text_key").alias("root"))
    classes = placed.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return placed.join(classes, "root").select(
        "doc_id", "class_id", "class_size", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"), "text_key")
