"""Exact duplicates of texts, found through a distributed cuckoo-filter index of live digests."""

from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gantry.llm.arrow import arrow_schema
from gantry.llm.cuckoo import DigestIndex
from gantry.llm.text import lower_ascii

#: Parts into which the copies of one text are counted before they meet in the index.
COPY_PARTS = 64
INDEX_SCHEMA = "digest binary, keep_id long, group_size long"
ROWS_OUT = 50_000
#: Most texts that one task indexes, about 250 MB; more texts make more tasks.
INDEX_TEXTS = 1_000_000


def _merge():
    schema = arrow_schema(INDEX_SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, keep, size = DigestIndex(), [], array("q")
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("digest", "keep_id", "group_size", "step"))
            for digest, doc_id, count, step in zip(*columns, strict=True):
                if step == 1:
                    index.delete(digest)
                    continue
                ref = index.find(digest)
                if ref < 0:
                    index.insert(digest)
                    keep.append(doc_id)
                    size.append(count)
                else:
                    size[ref] += count
                    if doc_id is not None and (keep[ref] is None or doc_id > keep[ref]):
                        keep[ref] = doc_id
        refs = [ref for ref, digest in enumerate(index.digests) if digest is not None]
        for at in range(0, len(refs), ROWS_OUT):
            part = refs[at : at + ROWS_OUT]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(([source[r] for r in part] for source in (index.digests, keep, size)), schema.types, strict=True)],
                schema=schema)

    return run


def text_digest() -> Column:
    """The SHA-256 digest of a document's text, lower-cased in A-Z; a null text counts as empty."""
    return F.unhex(F.sha2(lower_ascii("text").cast("binary"), 256))


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``digest`` of each text."""
    return docs.select("doc_id", text_digest().alias("digest"))


def update_index(added: DataFrame, stored: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """The index after an update: ``digest``, ``keep_id`` and ``group_size`` of every live text.

    ``added`` and ``removed`` come from :func:`text_digests`; ``stored`` is an
    earlier result of this function. Removing a digest forgets all its copies,
    then the added rows enter. Copies are counted in parts before the
    shuffle, so a text with any number of copies sends the index a bounded
    number of rows; each task then merges them in the cuckoo filter of its own
    share of the digests.
    """
    part = F.pmod(F.xxhash64("doc_id"), F.lit(COPY_PARTS)).alias("part")
    changes = (
        added.groupBy("digest", part)
        .agg(F.max(F.col("doc_id").cast("long")).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("digest", "keep_id", "group_size", F.lit(2).alias("step"))
    )
    if removed is not None:
        gone = removed.select("digest").distinct()
        changes = changes.unionByName(gone.select(
            "digest", F.lit(None).cast("long").alias("keep_id"), F.lit(0).cast("long").alias("group_size"), F.lit(1).alias("step")))
    if stored is not None:
        changes = changes.unionByName(stored.select("digest", "keep_id", "group_size", F.lit(0).alias("step")))
    parts = (added.count() + (stored.count() if stored is not None else 0)) // INDEX_TEXTS + 1
    few = parts <= int(added.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = changes.repartition("digest") if few else changes.repartition(parts, "digest")
    if stored is not None or removed is not None:
        dealt = dealt.sortWithinPartitions("step")
    return dealt.mapInArrow(_merge(), INDEX_SCHEMA)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Columns: ``doc_id``, ``keep_id`` (the largest doc_id of the group),
    ``group_size``, ``kept`` and ``text_sha256``. Null and empty texts form one
    group. Rows that repeat both doc_id and text count in ``group_size`` and
    share one answer. A null doc_id stays only if its group has no other. An
    empty table gives no rows.
    """
    keyed = text_digests(docs)
    return keyed.join(update_index(keyed), "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
