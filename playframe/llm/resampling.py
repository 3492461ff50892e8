"""Draw the documents that are most like a target text collection, by importance weights.

Runs of words are hashed into buckets.  Counts of the corpus and of the target give each bucket a
gain, kept in one array, and the mean gain of its features weighs a document.  Keyed noise on
top makes the highest scores a random draw by weight, without replacement.

Exact ranks come from sorting by regular samples: each task sorts its own rows, every so many
rows one is a sample, and evenly spaced samples split the order into segments.  Segments are
exchanged and sorted on their own, and the counts of those before them complete the ranks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playframe.llm.storage import persisted

SEGMENT_ROWS = 1 << 20
SAMPLES = 64
PARTITION_BITS = 33

#: Letters of both cases become small ones, digits and all bytes of other characters stay, the rest parts words.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def feature_buckets(text: str | None, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the bucket of each of its runs of one or two words."""
    words = (text or "").encode().translate(_WORDS).split()
    single = list(map(crc32, words))
    # The checksum of two words goes on from that of the first one.
    double = map(crc32, [b" " + word for word in words[1:]], single)
    return len(words), np.array([*single, *double], np.uint32) % np.uint32(buckets)


def _features(docs: DataFrame, buckets: int) -> DataFrame:
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 512):
                rows = batch.slice(low, 512)
                found = [feature_buckets(text, buckets) for text in rows.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([n for n, _ in found], pa.int64()), pa.array([f.astype("<u2").tobytes() for _, f in found], pa.binary())],
                    names=["doc_id", "n_words", "features"],
                )

    return docs.mapInArrow(hashed, "doc_id long, n_words long, features binary")


def _counts(features: DataFrame, buckets: int) -> list[int]:
    """How many features each bucket holds; one row per bucket and task is exchanged."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for low in range(0, batch.num_rows, 512):
                total += np.bincount(np.frombuffer(b"".join(batch.column(0).slice(low, 512).to_pylist()), "<u2"), minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], names=["bucket", "n"])

    counts = [0] * buckets
    for bucket, n in features.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target, every bucket counted once more."""
    all_corpus, all_target, n = sum(corpus), sum(target), len(corpus)
    ratios = (((t + 1) * (all_corpus + n)) / ((s + 1) * (all_target + n)) for s, t in zip(corpus, target))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def keyed_noise(seed: int, doc_id: int | None) -> int:
    """Gumbel noise in thousandths, the same for a document in every run."""
    h = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def _order_keys(score: pd.Series, doc_id: pd.Series, place: pd.Series) -> np.ndarray:
    """Byte strings that sort as rows are ranked: by descending score, then by id and place."""
    columns = (-score, doc_id.astype("Int64").fillna(np.iinfo(np.int64).max), place)
    numbers = np.stack([c.to_numpy(np.int64) for c in columns], axis=1).view(np.uint64) ^ np.uint64(1 << 63)
    return np.ascontiguousarray(numbers.astype(">u8")).view("S24").ravel()


def with_ranks(rows: DataFrame, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """``rows`` with ``rank``: 1, 2, 3 ... by descending ``score``, ties by ascending ``doc_id``, where ``eligible``.

    Rows that agree in both are ranked in any order, and null ids come last among ties.
    """
    spark = rows.sparkSession
    order = [F.desc("eligible"), F.desc("score"), F.asc_nulls_last("doc_id")]
    runs = persisted(rows.sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "ranks")
    drawable = runs.where("eligible")
    total = drawable.count()
    segments = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / segment_rows))
    step = max(1, total // (segments * SAMPLES))
    in_run = F.col("place").bitwiseAND((1 << PARTITION_BITS) - 1)
    samples = drawable.where(in_run % step == step // 2).select("score", "doc_id", "place").toPandas()
    keys = np.sort(_order_keys(samples["score"], samples["doc_id"], samples["place"]))
    splitters = keys[np.arange(1, segments) * len(keys) // segments] if len(keys) else keys

    @F.pandas_udf("long")
    def segment(score: pd.Series, doc_id: pd.Series, place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, _order_keys(score, doc_id, place), side="right"))

    dealt = persisted(drawable.withColumn("segment", segment("score", "doc_id", "place")), "ranks")
    # One row per segment, however many documents there are.
    before = Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    bases = dealt.groupBy("segment").agg(F.count("*").alias("n")).select("segment", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    inside = F.row_number().over(Window.partitionBy("segment").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"), "place"))
    ranked = dealt.withColumn("inside", inside).join(F.broadcast(bases), "segment").withColumn("rank", F.col("base") + F.col("inside"))
    others = runs.where("not eligible").withColumn("rank", F.lit(None).cast("long"))
    return ranked.drop("segment", "inside", "base", "place").unionByName(others.drop("place"))


def importance_draw(
    docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, buckets: int = 10_000, seed: int = 7, segment_rows: int = SEGMENT_ROWS
) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` for every row of ``docs``.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred are drawn, those with
    the highest ``score``; they have a ``rank``, the others null.  ``weight`` is the mean gain of
    a document's features, in thousandths and rounded down, and ``score`` adds the noise.

    Null and empty texts have no features and weight 0.  Repeated rows count and are drawn like any
    other.  Columns other than ``doc_id`` and ``text`` are not read.  An empty target gives weights by
    the corpus alone.
    """
    if not 0 < buckets <= 1 << 16:
        raise ValueError("buckets must be between 1 and 65536")
    own = persisted(_features(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), buckets), "features")
    wanted = _features(target.select(F.lit(None).cast("long").alias("doc_id"), F.col("text").cast("string")), buckets)
    gains = bucket_gains(_counts(own, buckets), _counts(wanted, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 512):
                rows = batch.slice(low, 512)
                found = [gains[np.frombuffer(f, "<u2")] for f in rows.column(2).to_pylist()]
                weights = [int(g.sum()) // len(g) if len(g) else 0 for g in found]
                scores = [w + keyed_noise(seed, i) for w, i in zip(weights, rows.column(0).to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), *(pa.array(c, pa.int64()) for c in ([len(g) for g in found], weights, scores))],
                    names=["doc_id", "n_words", "n_features", "weight", "score"],
                )

    scored = own.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long, score long")
    ranked = with_ranks(scored.withColumn("eligible", F.col("n_words") >= min_words), segment_rows)
    drawn = own.where(F.col("n_words") >= min_words).count() * percent // 100
    return ranked.select("doc_id", "n_words", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
