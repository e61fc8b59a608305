"""Log probabilities of texts under a unigram model and a hidden Markov model learnt from the corpus."""

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from gantry.llm import hidden_markov as hmm
from gantry.llm.text import lower_ascii
from gantry.session import new_run_dir

STATES = 8
#: Passes of Baum-Welch over all training documents.
PASSES = 8
#: Most words whose counts every task holds; those of rarer words are joined.
COMMON_WORDS = 400_000
#: Most words that are a class of their own; the others share classes by their last two letters.
OWN_CLASSES = 12_000
SHARED_CLASSES = 4096

ENCODED = (
    StructType().add("classes", "binary").add("n_tokens", "long").add("n_known", "long")
    .add("base", "double").add("inner", "double").add("rare", ArrayType(StringType()))
)


def held_out(key: str = "doc_id") -> Column:
    """Whether a document is kept from training; a null key counts as empty."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % 7 == 2


def _tokens(text: str | None) -> list[bytes]:
    # For bytes, lower() changes A-Z only and split() cuts at ASCII white space only.
    return (text or "").encode("utf-8").lower().split()


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts: Counter = Counter()
        for text in batch["text"]:
            counts.update(_tokens(text))
        yield pd.DataFrame({"word": [w.decode("utf-8") for w in counts], "n": list(counts.values())})


def _shared_class(word: Column) -> Column:
    return (F.crc32(F.right(word, F.lit(2)).cast("binary")) % SHARED_CLASSES).cast("int")


def _common(words: DataFrame) -> pd.DataFrame:
    """The most frequent words, as many as COMMON_WORDS allows without cutting between equal counts."""
    sizes = words.groupBy("n").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("n")).limit(COMMON_WORDS).toPandas()
    fit = sizes["n"][sizes["words"].cumsum() <= COMMON_WORDS]
    least = int(fit.min()) if len(fit) else None
    if least is None:
        return pd.DataFrame({"word": [], "n": []})
    return words.filter(F.col("n") >= least).toPandas().sort_values(["n", "word"], ascending=[False, True], ignore_index=True)


class _Lexicon:
    """What tasks know of the common words: class, count and probability within the class."""

    def __init__(self, common: pd.DataFrame, shared: dict[int, tuple[int, int]], ends: int, tokens: int, distinct: int):
        words = [w.encode("utf-8") for w in common["word"]]
        self.index = {w: i for i, w in enumerate(words)}
        own = min(OWN_CLASSES, len(words))
        self.classes = np.array([i + SHARED_CLASSES + 1 if i < own else self.shared_class(w) for i, w in enumerate(words)] + [0], np.int16)
        counts = np.array([*common["n"], ends], float)
        self.base = np.log10((counts + 1) / (tokens + distinct + 1))
        self.inner = np.zeros(len(counts))
        size = np.array([sum(shared.get(c, (0, 0))) + 1.0 for c in range(SHARED_CLASSES)])
        for i, w in enumerate(words[:own]):  # they are not part of a shared class
            c = self.shared_class(w) - 1
            size[c] -= counts[i] + 1
        self.sizes = size
        self.inner[own:-1] = np.log10((counts[own:-1] + 1) / size[self.classes[own:-1] - 1])
        self.known = counts > 0
        self.class_counts = np.bincount(self.classes, counts, SHARED_CLASSES + 1 + own)

    @staticmethod
    def shared_class(word: bytes) -> int:
        return zlib.crc32(word.decode("utf-8")[-2:].encode("utf-8")) % SHARED_CLASSES + 1

    def encode(self, text: str | None) -> tuple:
        words = _tokens(text)
        ids = np.array([self.index.get(w, -2) for w in words] + [-1], np.int64)
        classes = self.classes[ids]
        rare = np.flatnonzero(ids == -2)
        for i in rare:
            classes[i] = self.shared_class(words[i])
        common = ids[ids != -2]
        return (classes.tobytes(), len(ids), int(self.known[common].sum()), float(self.base[common].sum()),
                float(self.inner[common].sum()), [words[i].decode("utf-8") for i in rare])


def _sequences(column) -> list[np.ndarray]:
    return [np.frombuffer(x, np.int16) for x in column]


def _baum_welch(encoded: DataFrame, model: hmm.HiddenMarkov) -> hmm.HiddenMarkov:
    """One pass over the training documents; tasks send their expected counts, one row per class."""
    classes, states = model.emission.shape
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, some = hmm.no_counts(states, classes), False
        for batch in batches:
            hmm.add_expected(shared.value, _sequences(batch["classes"]), counts)
            some = True
        if some:
            rows = np.concatenate([counts.emission, counts.moves, counts.start[None]])
            used = np.flatnonzero(rows.any(axis=1))
            yield pd.DataFrame({"row": used} | {f"s{k}": rows[used, k] for k in range(states)})

    sums = (
        encoded.filter(~F.col("held_out")).select("classes")
        .mapInPandas(run, ", ".join(["row int", *(f"s{k} double" for k in range(states))]))
        .groupBy("row").agg(*(F.sum(f"s{k}").alias(f"s{k}") for k in range(states))).toPandas()
    )
    rows = np.zeros((classes + states + 1, states))
    rows[sums["row"].to_numpy(int)] = sums[[f"s{k}" for k in range(states)]].to_numpy()
    return hmm.ExpectedCounts(rows[-1], rows[classes:-1], rows[:classes]).model()


def text_log_probabilities(docs: DataFrame, states: int = STATES, passes: int = PASSES) -> DataFrame:
    """How likely each text is: one row per document.

    Tokens are runs of anything but ASCII white space, lower-cased in A-Z, and
    an end. Documents outside the held-out fold are counted (``train_tokens``)
    and train the models. ``base_score`` is the log10 probability under
    unigrams with one added to each count, ``score`` that under a hidden
    Markov model whose states emit classes of tokens; each class gives its
    tokens by frequency, with one added for those never seen.

    Null texts count as empty and consist of the end alone; every input row
    gives a row, also where it repeats another. Counts of the most frequent
    words are held by each task, those of all others are joined.
    """
    spark, run_dir = docs.sparkSession, new_run_dir(docs.sparkSession, "language-model")
    training = docs.filter(~held_out())
    training.select("text").mapInPandas(_count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(f"{run_dir}/words")
    words = spark.read.parquet(f"{run_dir}/words")
    ends = training.count()
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    tokens, distinct = total + ends, distinct + (ends > 0)
    by_class = words.groupBy(_shared_class(F.col("word")).alias("c")).agg(F.sum("n"), F.count(F.lit(1))).collect()  # SHARED_CLASSES rows at most
    lexicon = _Lexicon(_common(words), {r[0]: (r[1], r[2]) for r in by_class}, ends, tokens, distinct)
    shared = spark.sparkContext.broadcast(lexicon)

    @F.pandas_udf(ENCODED)
    def encode(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.encode(t) for t in texts], columns=ENCODED.names)

    docs.select("doc_id", held_out().alias("held_out"), F.monotonically_increasing_id().alias("row_id"), encode("text").alias("e")).select(
        "doc_id", "held_out", "row_id", "e.*").write.parquet(f"{run_dir}/encoded")
    encoded = spark.read.parquet(f"{run_dir}/encoded")

    model = hmm.random_model(states, lexicon.class_counts)
    for _ in range(passes if ends else 0):
        model = _baum_welch(encoded, model)
    final = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def forward(sequences: pd.Series) -> pd.Series:
        return pd.Series(hmm.log_likelihoods(final.value, _sequences(sequences)))

    sizes = spark.createDataFrame([(c, float(s)) for c, s in enumerate(lexicon.sizes)], "c int, size double")
    n = F.coalesce("n", F.lit(0))
    rare = (
        encoded.select("row_id", F.explode("rare").alias("word")).join(words.hint("shuffle_hash"), "word", "left")
        .withColumn("c", _shared_class(F.col("word"))).join(F.broadcast(sizes), "c")
        .groupBy("row_id").agg(
            F.sum((n > 0).cast("long")).alias("known"),
            F.sum(F.log10((n + 1) / F.lit(float(tokens + distinct + 1)))).alias("rare_base"),
            F.sum(F.log10((n + 1) / F.col("size"))).alias("rare_inner"))
    )
    return encoded.join(rare, "row_id", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
        (forward("classes") + F.col("inner") + F.coalesce("rare_inner", F.lit(0.0))).alias("score"))
