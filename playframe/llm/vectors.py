"""Near-duplicate embeddings: sign hashing in several tables, exact cosine, components.

Equal vectors are first folded into one, with their number.  Signs of random hyperplanes
put the rest into buckets, once per table.  Members of a bucket first compare all their signs,
a few bytes each; the vectors themselves follow only to where a likely pair meets for the first
time, and exact cosine decides there.  As a pair counts in one table, link counts need no list
of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playframe.llm.components import connected_components, meeting_groups, smallest_reachable
from playframe.llm.storage import persisted

#: A pair at cosine 0.98 shares a table's 16 signs with probability 0.35, and none of 24 tables with 0.00003.
TABLES, SIGNS = 24, 16
BLOCK = 512


def sign_codes(vectors: np.ndarray, seed: int = 11) -> np.ndarray:
    """For each row, ``TABLES`` numbers of ``SIGNS`` bits: on which side of each hyperplane it lies."""
    planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], TABLES * SIGNS))
    sides = (vectors @ planes > 0).reshape(len(vectors), TABLES, SIGNS)
    return (sides << np.arange(SIGNS)).sum(axis=2).astype("<u2")


def most_differing_signs(least_cosine: float) -> int:
    """How many signs of a linked pair can differ: ten standard deviations above the mean at the least cosine."""
    share, signs = np.arccos(np.clip(least_cosine, -1, 1)) / np.pi, TABLES * SIGNS
    return int(np.ceil(signs * share + 10 * np.sqrt(signs * share * (1 - share)) + 1))


def _unit(vector) -> bytes:
    """The vector at length 1, in double precision."""
    v = np.asarray(vector, np.float64)
    v = v / np.abs(v).max()
    return (v / np.sqrt((v * v).sum())).tobytes()


class _Meeting:
    """Vectors that share a bucket of one table: two blocks that meet each other, or one that meets itself."""

    def __init__(self, side: np.ndarray, table: int, codes: list[bytes]):
        self._codes, self._table = np.frombuffer(b"".join(codes), "<u2").reshape(len(side), TABLES), table
        self.left, self.right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        self._alone = not len(self.right)
        if self._alone:
            self.right = self.left

    def differing(self) -> np.ndarray:
        """In how many signs each one on the left differs from each one on the right."""
        signs = np.ascontiguousarray(self._codes).view("<u8")
        return np.bitwise_count(signs[self.left][:, None] ^ signs[self.right][None]).sum(axis=2)

    def pairs(self, near: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Both members of each near pair, and whether no earlier table brought them together."""
        i, j = np.nonzero(np.triu(near, 1) if self._alone else near)
        i, j = self.left[i], self.right[j]
        return i, j, ~(self._codes[i, : self._table] == self._codes[j, : self._table]).any(axis=1)


def _likely(meetings: np.ndarray, members: pa.StructArray, ends: np.ndarray, most: int) -> pa.RecordBatch:
    """Members of each meeting with a likely partner that they meet there first."""
    ids, side, table = (members.field(k).to_numpy(zero_copy_only=False) for k in ("rep", "side", "table"))
    codes, chosen, low = members.field("codes").to_pylist(), np.zeros(len(ids), bool), 0
    for high in ends.tolist():
        met = _Meeting(side[low:high], int(table[low]), codes[low:high])
        i, j, new = met.pairs(met.differing() <= most)
        chosen[low + i[new]] = chosen[low + j[new]] = True
        low = high
    columns = (np.repeat(meetings, np.diff(ends, prepend=0)), ids, side, table)
    return pa.RecordBatch.from_arrays([pa.array(c[chosen]) for c in columns], names=["meeting", "rep", "side", "table"])


def _link_counts(members: pa.StructArray, ends: np.ndarray, least_cosine: float) -> pa.RecordBatch:
    ids, copies, side, table = (members.field(k).to_numpy(zero_copy_only=False) for k in ("rep", "copies", "side", "table"))
    units, codes = (members.field(k).to_pylist() for k in ("unit", "codes"))
    out, low = [], 0
    for high in ends.tolist():
        v = np.frombuffer(b"".join(units[low:high]), np.float64).reshape(high - low, -1)
        met = _Meeting(side[low:high], int(table[low]), codes[low:high])
        i, j, new = met.pairs(v[met.left] @ v[met.right].T >= least_cosine)
        root = smallest_reachable(high - low, i, j)
        n = copies[low:high]
        links = np.bincount(i[new], n[j[new]], high - low) + np.bincount(j[new], n[i[new]], high - low)
        own = ids[low:high]
        told = np.flatnonzero((links > 0) | (root != np.arange(high - low)))
        out.append((own[told], links[told].astype(np.int64), own[root[told]]))
        low = high
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["rep", "links", "tied_to"])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, pa.StructArray, np.ndarray]]:
    """A few meetings at a time: their numbers, all their members, and where those of each end."""
    for batch in batches:
        for low in range(0, batch.num_rows, 64):
            meetings, members = (c.slice(low, 64) for c in batch.columns)
            yield meetings.to_numpy(), members.flatten(), np.cumsum(members.value_lengths().to_numpy(zero_copy_only=False))


def near_vectors(embeddings: DataFrame, least_cosine: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``embeddings``.

    Two vectors are linked when their labels are equal, their lengths agree and their cosine
    is at least ``least_cosine``.  Rows with a null label, and vectors that are null, empty, all
    zero or hold null or non-finite parts, link with nothing.  ``component_id`` is the smallest
    ``vec_id`` reachable over links, ``n_links`` counts the other rows linked directly.  Repeated
    rows are linked to each other like any equal vectors, different vectors may share an id, and
    other columns are not read.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"), "label")
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    usable = F.coalesce(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite, F.lit(False))

    @F.pandas_udf("binary")
    def unit(vectors: pd.Series) -> pd.Series:
        return pd.Series([_unit(v) for v in vectors])

    @F.pandas_udf("binary")
    def codes(units: pd.Series) -> pd.Series:
        sizes = pd.Series([len(u) for u in units])
        out = pd.Series([b""] * len(units), dtype=object)
        for size, at in sizes.groupby(sizes).groups.items():
            found = sign_codes(np.frombuffer(b"".join(units.iloc[at]), np.float64).reshape(len(at), size // 8))
            out.iloc[at] = [c.tobytes() for c in found]
        return out

    # Different vectors can share an id, so each class of equal vectors has a number of its own.
    classes = rows.where(usable).groupBy("label", "v").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    classes = persisted(classes.withColumn("rep", F.monotonically_increasing_id()), "vectors")
    signed = persisted(classes.select("rep", "copies", "label", unit("v").alias("unit")).withColumn("codes", codes("unit")), "vectors")
    # The code of table t stands in bytes 2t and 2t + 1.
    tables = F.explode(F.sequence(F.lit(0), F.lit(TABLES - 1)))
    listed = signed.select("rep", "label", F.octet_length("unit").alias("size"), "codes", tables.alias("table")).select(
        "rep", "label", "size", "table", F.substring("codes", 2 * F.col("table") + 1, F.lit(2)).alias("code")
    )
    bucket = ["label", "size", "table", "code"]
    met = meeting_groups(listed, bucket, "rep", BLOCK).join(signed.select("rep", "codes"), "rep")
    coded = met.groupBy(*bucket, "meeting").agg(F.collect_list(F.struct("rep", "side", "table", "codes")).alias("members"))
    most = most_differing_signs(least_cosine)

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for meetings, members, ends in _slices(batches):
            yield _likely(meetings, members, ends, most)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, members, ends in _slices(batches):
            yield _link_counts(members, ends, least_cosine)

    numbered = coded.select(F.monotonically_increasing_id().alias("meeting"), "members")
    likely = persisted(numbered.mapInArrow(sift, "meeting long, rep long, side int, table int"), "vectors")
    members = F.collect_list(F.struct("rep", "copies", "side", "table", "unit", "codes")).alias("members")
    groups = likely.join(signed.drop("label"), "rep").groupBy("meeting").agg(members)
    told = persisted(groups.mapInArrow(compare, "rep long, links long, tied_to long"), "vectors")
    links = told.groupBy("rep").agg(F.sum("links").alias("links"))
    components = connected_components(told.select(F.col("rep").alias("a"), F.col("tied_to").alias("b")), "vectors")
    linked_ids = components.join(classes.select(F.col("rep").alias("node"), "first_id"), "node")
    named = linked_ids.groupBy("component").agg(F.min("first_id").alias("component_id"))
    result = (
        classes.join(links, "rep", "left")
        .join(components.join(named, "component"), F.col("rep") == F.col("node"), "left")
        .select("label", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "first_id").alias("component_id"))
    )
    linked = rows.where(usable).join(result, ["label", "v"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
