"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit for each bit position of a 64-bit hash, set if most of
the document's word shingles set it.  Documents link when their fingerprints
differ in few bits, and a group is everything that links join.

Finding the links.  Fingerprints within ``d`` bits agree on at least one of
``d + 1`` blocks of bits, so each distinct fingerprint is sent once per block
to the bucket of its value there.  Inside a bucket a hierarchical index finds
the rest: fingerprints are sorted by Gray rank, which puts similar ones side by
side; runs of neighbours share an upper node that holds the bits on which all
of them agree, and so on up to one root.  The search walks pairs of nodes from
the top and drops a pair, with everything below it, as soon as the shared bits
alone differ in more than ``d`` places, or when both sides are already known to
be one group.  A bucket thus reports a spanning set of links, at most one per
fingerprint, never all pairs of a group of copies.

A bucket that holds too many fingerprints is divided again by the blocks of its
remaining bits, which loses no link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.storage import written
from ledgerline.operators.lookups import broadcast_if_small

HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 17
# Distinct fingerprints that one task compares at once, and pairs of nodes it looks at together.
BUCKET_LIMIT = 1 << 19
PAIRS_AT_ONCE = 1 << 20
FAN_OUT = 8
# How often crowded buckets are divided: after three times, members agree on 43 of 64 bits.
DIVISIONS = 3
# Tasks that the members of one large group are dealt to when they get its smallest document.
ROOT_SALTS = 16


def simhash(text: str, shingle_words: int) -> int:
    """Signed 64-bit fingerprint of one text; 0 when it has no words."""
    words = text.encode().lower().split()  # on bytes: A-Z, and the six ASCII white spaces
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    set_bits = np.zeros(64, np.int64)
    for start in range(0, n, SHINGLES_AT_ONCE):
        part = words[start : start + SHINGLES_AT_ONCE + shingle_words - 1]
        columns = [part[i:] for i in range(shingle_words)] if len(part) >= shingle_words else [[w] for w in part]
        shingles = map(b" ".join, zip(*columns))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.dtype(">u8"))
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > n).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Fingerprint (``long``) of every whole text; null counts as empty."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py() or "", shingle_words) for t in texts], pa.int64())

    return fingerprints(text)


class GrayIndex:
    """Buckets of fingerprints, each under a tree of shared bit patterns."""

    def __init__(self, values: np.ndarray, buckets: np.ndarray, distance: int):
        rank = values.copy()
        for shift in (1, 2, 4, 8, 16, 32):
            rank ^= rank >> np.uint64(shift)
        self.order = np.lexsort((rank, buckets))
        self.values, self.distance = values[self.order], distance
        bucket = buckets[self.order]
        # Neighbours in Gray order that are close enough start out as one group.
        close = np.bitwise_count(self.values[1:] ^ self.values[:-1]) <= distance
        first = np.r_[True, (bucket[1:] != bucket[:-1]) | ~close]
        self.group = np.maximum.accumulate(np.where(first, np.arange(len(values)), 0))
        # Levels from the leaves up: where a node's children start, their number, the bits all share.
        self.levels = [(None, None, self.values, np.full(len(values), ~np.uint64(0)))]
        while True:
            _, _, bits, mask = self.levels[-1]
            new = np.r_[True, bucket[1:] != bucket[:-1]]
            if new.all():
                break
            place = np.arange(len(bucket)) - np.maximum.accumulate(np.where(new, np.arange(len(bucket)), 0))
            start = np.flatnonzero(place % FAN_OUT == 0)
            size = np.diff(np.r_[start, len(bucket)])
            differ = np.bitwise_or.reduceat(bits ^ np.repeat(bits[start], size), start)
            shared = np.bitwise_and.reduceat(mask, start) & ~differ
            self.levels.append((start, size, bits[start], shared))
            bucket = bucket[start]

    def one_group(self) -> list[np.ndarray]:
        """Per level, the group that everything below a node belongs to, else -1."""
        out = [self.group]
        for start, _, _, _ in self.levels[1:]:
            low, high = np.minimum.reduceat(out[-1], start), np.maximum.reduceat(out[-1], start)
            out.append(np.where(low == high, low, -1))
        return out

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Make the groups of leaves ``a[i]`` and ``b[i]`` one; a group is named by its first leaf."""
        while True:
            x, y = self.group[a], self.group[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            parent = np.arange(len(self.group))
            np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            self.group = parent[self.group]

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions of fingerprints and of the first one of their group, where they differ."""
        roots = np.arange(len(self.levels[-1][2]))
        waiting = [(len(self.levels) - 1, roots, roots)] if len(self.levels) > 1 else []
        while waiting:
            level, a, b = waiting.pop()
            start, size, _, _ = self.levels[level]
            pairs = size[a] * size[b]
            ends = np.cumsum(pairs)
            if ends[-1] > PAIRS_AT_ONCE and len(a) > 1:
                half = len(a) // 2
                waiting += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
                continue
            which = np.repeat(np.arange(len(a)), pairs)
            nth = np.arange(ends[-1]) - np.repeat(ends - pairs, pairs)
            left = start[a][which] + nth // size[b][which]
            right = start[b][which] + nth % size[b][which]
            level -= 1
            _, _, bits, mask = self.levels[level]
            group = self.one_group()[level]
            keep = (left < right) if level == 0 else (left <= right)
            keep &= (group[left] != group[right]) | (group[left] < 0)
            left, right = left[keep], right[keep]
            apart = np.bitwise_count((bits[left] ^ bits[right]) & mask[left] & mask[right])
            left, right = left[apart <= self.distance], right[apart <= self.distance]
            if level == 0:
                self.join(left, right)
            elif len(left):
                waiting.append((level, left, right))
        tied = np.flatnonzero(self.group != np.arange(len(self.group)))
        return self.order[tied], self.order[self.group[tied]]


def _bucket_links(distance: int):
    """Links inside the buckets of a partition that is sorted by bucket."""

    def compare(values: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
        a, b = GrayIndex(values, buckets, distance).links()
        return pa.record_batch({"a": values[a].view(np.int64), "b": values[b].view(np.int64)})

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, keys = np.empty(0, np.uint64), np.empty((0, 2), np.int64)
        for batch in batches:
            mask, value = batch.column("mask").to_numpy(), batch.column("fingerprint").to_numpy()
            values = np.r_[values, value.view(np.uint64)]
            keys = np.r_[keys, np.c_[mask, value & mask]]
            new = np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]
            last = np.flatnonzero(new)[-1]
            if last >= BUCKET_LIMIT // 4:  # whole buckets only; the last may go on
                yield compare(values[:last], np.cumsum(new[:last]))
                values, keys = values[last:], keys[last:]
        if len(values):
            yield compare(values, np.cumsum(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]))

    return links


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _blocks(free: int, count: int) -> list[int]:
    """Masks that divide the set bits of ``free`` into ``count`` blocks of about equal size."""
    bits = [i for i in range(64) if free >> i & 1]
    cuts = [round(i * len(bits) / count) for i in range(count + 1)]
    return [sum(1 << b for b in bits[i:j]) for i, j in zip(cuts, cuts[1:])]


def fingerprint_links(fingerprints: DataFrame, distance: int, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links ``(a, b)`` that join all distinct ``fingerprint`` values within ``distance`` bits into groups."""
    everything = (1 << 64) - 1
    masks = _blocks(everything, distance + 1)
    rows = fingerprints.select(
        "fingerprint", F.explode(F.array(*[F.lit(_signed(m)).cast("long") for m in masks])).alias("mask")
    )
    found = []
    for division in range(DIVISIONS + 1):
        bucket = [F.col("mask"), F.expr("fingerprint & mask").alias("value")]
        crowded = written(
            rows.groupBy(*bucket).count().where(F.col("count") > bucket_limit).select("mask", "value"), "crowded"
        )
        last = division == DIVISIONS or crowded.isEmpty()
        keyed = rows.select("fingerprint", *bucket)
        small = keyed if last else keyed.join(crowded, ["mask", "value"], "left_anti")
        found.append(
            small.repartition("mask", "value")
            .sortWithinPartitions("mask", "value")
            .select("mask", "fingerprint")
            .mapInArrow(_bucket_links(distance), "a long, b long")
        )
        if last:
            break
        deeper = {m: [m | b for b in _blocks(everything & ~m, distance + 1)] for m in masks}
        finer = F.create_map(
            *[x for m, parts in deeper.items() for x in (
                F.lit(_signed(m)).cast("long"), F.array(*[F.lit(_signed(p)).cast("long") for p in parts]))]
        )
        rows = keyed.join(crowded, ["mask", "value"], "left_semi").select(
            "fingerprint", F.explode(finer[F.col("mask")]).alias("mask")
        )
        masks = sorted({p for parts in deeper.values() for p in parts})
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links


def near_duplicates(fingerprints: DataFrame, distance: int = 3) -> DataFrame:
    """Groups of documents whose fingerprints link, directly or through others.

    ``fingerprints`` has ``doc_id`` and ``fingerprint`` and should be a written
    table, since it is read several times.  Returns its columns with
    ``component_id``, the smallest ``doc_id`` of the group; ids that are null
    are ignored there, so a group of only such documents has a null id.
    Repeated rows stay and share a group.  An empty table gives an empty one.
    """
    distinct = written(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "fingerprints"
    )
    roots = written(connected_components(fingerprint_links(distinct, distance)), "groups")
    linked = roots.join(distinct, roots["node"] == distinct["fingerprint"])
    firsts = linked.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    # A group's root stands once per salt, so that the members of a large group meet it in many tasks.
    firsts = firsts.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(ROOT_SALTS - 1))))
    salt = F.pmod(F.xxhash64("fingerprint"), F.lit(ROOT_SALTS)).cast("int")
    groups = (
        distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
        .withColumn("salt", salt)
        .join(firsts, ["root", "salt"], "left")
        .select("fingerprint", F.when(F.col("root").isNull(), F.col("first_doc")).otherwise(F.col("component_id")).alias("component_id"))
    )
    return fingerprints.join(groups, "fingerprint").select(*fingerprints.columns, "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one row of every group of near-duplicates: the one of the smallest ``doc_id``.

    All columns are kept, and of repeated rows one stays.  Rows with a null
    ``doc_id`` go if their group has others.
    """
    names = docs.columns
    numbered = written(
        docs.select(
            F.struct(*[F.col(f"`{c}`") for c in names]).alias("doc"),
            fingerprint(F.col("text"), shingle_words).alias("fingerprint"),
        ).withColumn("doc_row", F.monotonically_increasing_id()),
        "documents",
    )
    # Among equal ids the row number decides; a null id comes last.
    order = F.struct(F.col("doc.doc_id").isNull().alias("missing"), F.col("doc.doc_id").alias("id"), "doc_row")
    rows = numbered.select(order.alias("doc_id"), "fingerprint")
    dropped = near_duplicates(rows, distance).where(F.col("component_id.doc_row") != F.col("doc_id.doc_row"))
    dropped = written(dropped.select(F.col("doc_id.doc_row").alias("doc_row")), "dropped")
    # Documents are shuffled only if those to drop are too many to broadcast.
    return numbered.join(broadcast_if_small(dropped), "doc_row", "left_anti").select("doc.*")
