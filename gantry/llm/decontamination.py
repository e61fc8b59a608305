"""Removal of benchmark passages from training documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gantry.llm.text import lower_ascii

#: What separates words in a text whose letters A-Z are lower-cased.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words of a benchmark window; a shorter item is one window.
WINDOW_WORDS = 13
#: Most n-grams of the benchmark that are broadcast (under 100 MB); more are joined by a shuffle.
BROADCAST_NGRAMS = 2_000_000


def _words(text: str) -> Column:
    return F.array_remove(F.split(lower_ascii(text), BETWEEN_WORDS), "")


def _ngrams(words: str, length: int | Column, step: int) -> Column:
    """Structs of position (from 0) and hash of the word n-grams at every ``step``-th position."""
    last = F.size(words) - length
    return F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), last, F.lit(step)), lambda i: F.xxhash64(F.slice(words, i + 1, length)))).otherwise(F.array().cast("array<bigint>"))


def _windows(words: str, length: Column) -> Column:
    """Structs of position and joined text of all windows of ``length`` words."""
    last = F.size(words) - length
    return F.when((last >= 0) & (length > 0), F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(
        i.alias("at"), F.array_join(F.slice(words, i + 1, length), " ").alias("window"))))


def _bounded(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.limit(BROADCAST_NGRAMS + 1).count() <= BROADCAST_NGRAMS else df


def contamination(docs: DataFrame, benchmark: DataFrame, min_percent: int = 5, window: int = WINDOW_WORDS) -> DataFrame:
    """How much of each document consists of benchmark windows.

    Words are runs of letters, digits and non-ASCII characters, lower-cased in
    A-Z. ``n_hit`` counts the document's words inside any occurrence of an
    item's window, ``n_items`` the items that occur, ``items_sha256`` hashes
    their ids; a document is ``contaminated`` if at least ``min_percent`` of
    its words, and at least one, are hit.

    The scan hashes short n-grams at spaced positions, dense enough for every
    window to hold a whole one, and looks them up among those of the
    benchmark. Only documents with such an n-gram are searched for whole
    windows, which are compared as text.

    Null texts have no words. Rows with the same doc_id and text get the same
    answer; an empty benchmark gives no hits.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), _words("text").alias("words")).filter(F.size("words") > 0)
    shortest = items.agg(F.min(F.least(F.size("words"), F.lit(window)))).first()[0] or window
    ngram = (shortest + 1) // 2
    known = _bounded(items.select(F.explode(_ngrams("words", ngram, 1)).alias("ngram")).distinct())

    text_key = F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key")
    keyed = docs.select("doc_id", text_key, _words("text").alias("words"))
    found = (
        keyed.select("doc_id", "text_key", F.explode(_ngrams("words", ngram, shortest - ngram + 1)).alias("ngram"))
        .join(known, "ngram", "left_semi").select("doc_id", "text_key").distinct()
    )
    same = F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("d.text_key") == F.col("f.text_key"))
    suspects = docs.select("doc_id", text_key, "text").alias("d").join(found.alias("f"), same, "left_semi").distinct()

    length = F.least(F.size("words"), F.lit(window))
    sought = _bounded(
        items.select("item_id", length.alias("length"), F.explode(_windows("words", length)).alias("w"))
        .select("item_id", "length", F.col("w.window").alias("window")).distinct())
    lengths = [r[0] for r in items.select(length.alias("length")).distinct().collect()]  # at most ``window`` values
    suspects = suspects.select("doc_id", "text_key", _words("text").alias("words"))
    scans = [suspects.select("doc_id", "text_key", F.explode(_windows("words", F.lit(n))).alias("w")) for n in sorted(lengths)]
    scanned = suspects.select("doc_id", "text_key", F.explode(F.lit(None).cast("array<struct<at:int,window:string>>")).alias("w"))
    for scan in scans:
        scanned = scanned.unionByName(scan)
    hits = scanned.select("doc_id", "text_key", F.col("w.at").alias("at"), F.col("w.window").alias("window")).join(sought, "window")
    covered = (
        hits.select("doc_id", "text_key", "at", "length").distinct()
        .select("doc_id", "text_key", F.explode(F.sequence("at", F.col("at") + F.col("length") - 1)).alias("word"))
        .distinct().groupBy("doc_id", "text_key").agg(F.count(F.lit(1)).alias("n_hit"))
    )
    listed = hits.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    per_doc = covered.alias("f").join(listed.alias("d"), same).select("f.doc_id", "f.text_key", "n_hit", "items")

    counted = docs.select("doc_id", text_key, F.size(_words("text")).cast("long").alias("n_words"))
    n_hit, items_found = F.coalesce("n_hit", F.lit(0).cast("long")), F.coalesce("items", F.array().cast("array<string>"))
    return counted.alias("d").join(per_doc.alias("f"), same, "left").select(
        "d.doc_id", "n_words", n_hit.alias("n_hit"), F.size(items_found).cast("long").alias("n_items"),
        F.sha2(F.array_join(items_found, ",").cast("binary"), 256).alias("items_sha256"),
        ((n_hit > 0) & (n_hit * 100 >= F.col("n_words") * min_percent)).alias("contaminated"))
