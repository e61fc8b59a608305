"""Spelling variants: words that differ in one letter from a much more frequent one."""

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gantry.llm.arrow import arrow_schema
from gantry.llm.text import lower_ascii
from gantry.session import new_run_dir

#: Letters counted together, level by level of the trie; all others make up its last level.
LETTER_GROUPS = ("e", "a", "i", "n", "t", "r", "o", "s", "h", "l", "d", "u", "c", "m", "g", "bp", "wv", "fy", "kqxjz")
#: Words of one length and letter counts that a task searches together, unless the vocabulary exceeds PARTS times as many.
PART_WORDS, PARTS = 10_000, 2_000
#: Words that a trie keeps in one leaf.
LEAF_WORDS = 12
LEVELS = len(LETTER_GROUPS) + 2
FOUND = "word string, n_near long, form_n long, form string"

Trie = dict | list


def letter_counts(word: str) -> bytes:
    """The length of a word and how often each letter group occurs; counts above 255 are taken as 255."""
    counts = [sum(map(word.count, group)) for group in LETTER_GROUPS]
    return bytes(min(255, n) for n in (len(word), *counts, len(word) - sum(counts)))


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced code point turns ``a`` into ``b``; ``b`` is not shorter."""
    more, half = len(b) - len(a), len(a) // 2
    if more > 1 or a == b or (a[:half] != b[:half] and a[half:] != b[half + more :]):
        return False
    at = 0
    while at < len(a) and a[at] == b[at]:
        at += 1
    return a[at + 1 - more :] == b[at + 1 :]


def grow(words: list[tuple], level: int = 0) -> Trie:
    """A trie over entries that begin with their letter counts: one level per count, leaves are lists of entries."""
    if len(words) <= LEAF_WORDS or level == LEVELS:
        return words
    children: dict[int, list] = {}
    for entry in words:
        children.setdefault(entry[0][level], []).append(entry)
    return {count: grow(own, level + 1) for count, own in children.items()}


def lengths(counts: bytes) -> Iterable[tuple[int, int]]:
    """The lengths to search, with how many letters less may be spent: none among longer words, one among equally long."""
    return {min(255, counts[0] + 1): 0, counts[0]: 1}.items()


def search(trie: Trie, counts: bytes) -> Iterator[list[tuple]]:
    """The leaves that may hold a word one edit away which is longer, or as long and not before ``counts`` in order.

    The search starts with a budget: one letter more than the word has
    (surplus) for longer ones, and one more and one less (deficit) for those of
    its length. Of two words that are near, only one finds the other unless
    their counts are equal.
    """
    if isinstance(trie, list):
        yield trie
        return
    stack = [(node, 1, 1, deficit) for length, deficit in lengths(counts) if (node := trie.get(length))]
    while stack:
        node, level, surplus, deficit = stack.pop()
        if isinstance(node, list):
            yield node
            continue
        count = counts[level]
        if child := node.get(count):
            stack.append((child, level + 1, surplus, deficit))
        if surplus and (child := node.get(count + 1)):
            stack.append((child, level + 1, 0, deficit))
        if deficit and not surplus and count and (child := node.get(count - 1)):
            stack.append((child, level + 1, 0, 0))


def _count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: Counter = Counter()
        for counts in map(letter_counts, batch.column("word").to_pylist()):
            found.update(counts[:i] for i in range(LEVELS + 1))
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["prefix", "words"])


def _top_of_trie(words: DataFrame) -> tuple[frozenset[bytes], frozenset[bytes]]:
    """The nodes of the whole trie that hold too many words for one task, and the children of these that do not.

    Both are bounded: a level has at most PARTS nodes with more than one
    PARTS-th of the words, and a node has few children.
    """
    limit = max(PART_WORDS, words.count() // PARTS)
    sizes = words.select("word").mapInArrow(_count_prefixes, "prefix binary, words long").groupBy("prefix").agg(F.sum("words").alias("words"))
    large = sizes.filter(F.col("words") > limit).select("prefix")
    split = frozenset(bytes(r.prefix) for r in large.collect())
    parent = F.expr("substring(prefix, 1, length(prefix) - 1)")
    small = sizes.filter((F.col("words") <= limit) & (F.length("prefix") > 0)).select("prefix", parent.alias("parent"))
    parts = small.join(F.broadcast(large.select(F.col("prefix").alias("parent"))), "parent", "left_semi").select("prefix")
    return split, frozenset(bytes(r.prefix) for r in parts.collect())


def _deal(split: frozenset[bytes], parts: frozenset[bytes]):
    def home(counts: bytes) -> bytes:
        return next((counts[:i] for i in range(LEVELS) if counts[:i] not in split), counts)

    def visited(counts: bytes) -> Iterator[bytes]:
        """The parts that a search enters, by the same budget as within a part."""
        if b"" not in split:
            yield b""
            return
        stack = [(bytes([length]), 1, deficit) for length, deficit in lengths(counts)]
        while stack:
            prefix, surplus, deficit = stack.pop()
            if prefix in parts or (prefix in split and len(prefix) == LEVELS):
                yield prefix
            elif prefix in split:
                count = counts[len(prefix)]
                stack.append((prefix + bytes([count]), surplus, deficit))
                if surplus and count < 255:
                    stack.append((prefix + bytes([count + 1]), 0, deficit))
                if deficit and not surplus and count:
                    stack.append((prefix + bytes([count - 1]), 0, 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, asks, word, n = [], [], [], []
            for text, times in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist(), strict=True):
                counts = letter_counts(text)
                places = [(home(counts), False), *((p, True) for p in set(visited(counts)))]
                part += [p for p, _ in places]
                asks += [a for _, a in places]
                word += [text] * len(places)
                n += [times] * len(places)
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.binary()), pa.array(asks, pa.bool_()), pa.array(word), pa.array(n, pa.int64())], ["part", "asks", "word", "n"])

    return run


def _match():
    schema = arrow_schema(FOUND)

    def better(best: list, word: str, n: int) -> None:
        """Count a near word, and keep the most frequent one (of equals the first in order)."""
        best[0] += 1
        if n > best[1] or (n == best[1] and word < best[2]):
            best[1:] = n, word

    def table(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), schema.types, strict=True)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, stored, trie, out = None, [], None, []
        for batch in batches:
            for own, asks, word, n in zip(*(batch.column(c).to_pylist() for c in ("part", "asks", "word", "n")), strict=True):
                if own != part:
                    out += [(e[1], *e[3]) for e in stored if e[3][0]]
                    part, stored, trie = own, [], None
                counts = letter_counts(word)
                if not asks:
                    stored.append((counts, word, n, [0, 0, ""]))
                    continue
                trie = grow(stored) if trie is None else trie
                mine = [0, 0, ""]
                for leaf in search(trie, counts):
                    for other_counts, other, times, theirs in leaf:
                        if len(other) >= len(word) and (len(other) > len(word) or (counts, word) < (other_counts, other)) and one_edit_apart(word, other):
                            better(mine, other, times)
                            better(theirs, word, n)
                if mine[0]:
                    out.append((word, *mine))
            if out:
                yield table(out)
                out = []
        if out := [(e[1], *e[3]) for e in stored if e[3][0]]:
            yield table(out)

    return run


def near_words(words: DataFrame) -> DataFrame:
    """For every word that has any: ``n_near``, how many words are one edit away, and the most frequent one, ``form``, with its ``form_n``.

    ``words`` has distinct ``word`` and their frequency ``n``. The vocabulary
    forms a trie whose levels are the word's length and the counts of one letter
    group after another. One edit changes these by one surplus and one deficit
    at most. The top of the trie is known to all tasks and deals its parts out;
    each task grows its part, lets the words search it and verifies those in
    the leaves they reach.
    """
    dealt = words.select("word", "n").mapInArrow(_deal(*_top_of_trie(words)), "part binary, asks boolean, word string, n long")
    found = dealt.repartition("part").sortWithinPartitions("part", "asks").mapInArrow(_match(), FOUND)
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))


def text_words(docs: DataFrame, least_length: int = 6) -> DataFrame:
    """``doc_id`` and ``word`` for every run of Latin letters of at least that length, lower-cased in A-Z."""
    found = F.regexp_extract_all(lower_ascii("text"), F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{least_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(found).alias("word"))


def spelling_variants(occurrences: DataFrame, least_length: int = 6, least_n: int = 5, ratio: int = 5) -> DataFrame:
    """The words of a corpus and, for variants, the usual form.

    ``occurrences`` has a row with ``word`` for each occurrence, as from
    :func:`text_words`. Words of fewer than ``least_length`` code points or
    ``least_n`` occurrences are left out. A word's form is the most frequent
    word one edit away (of equals the first in code-point order), if that is at
    least ``ratio`` times as frequent. Columns: ``word``, ``form`` (null if it
    has none), ``root`` (where forms of forms lead; the word itself if it has
    none), ``n``, ``n_near`` and ``form_n``. Null words are no words; an empty
    table gives no rows.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, or forms could lead in a circle")
    spark, run_dir = occurrences.sparkSession, new_run_dir(occurrences.sparkSession, "spelling")
    (
        occurrences.filter(F.char_length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= least_n).write.parquet(f"{run_dir}/words")
    )
    words = spark.read.parquet(f"{run_dir}/words")
    usual = F.col("form_n") >= ratio * F.col("n")
    words.join(near_words(words), "word", "left").select(
        "word", F.when(usual, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("form_n")).alias("form_n")).write.parquet(f"{run_dir}/forms")
    forms = spark.read.parquet(f"{run_dir}/forms")
    # Each round doubles the steps that a link spans; forms grow in frequency by ``ratio``, so there are few.
    links, turn = forms.filter("form is not null").select("word", F.col("form").alias("root")), 0
    while True:
        links.write.parquet(f"{run_dir}/links-{turn}")
        links = spark.read.parquet(f"{run_dir}/links-{turn}")
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(onward, "root", "left_semi").isEmpty():
            break
        links = links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        turn += 1
    return forms.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
