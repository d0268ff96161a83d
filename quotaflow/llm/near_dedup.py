"""Near-duplicate documents by SimHash, found with a vantage-point tree.

A document's fingerprint takes the majority of its shingles' hashes bit by bit.
The tree splits the space of fingerprints: at every node, those within the
median distance of a vantage point go left and the others right. By the
triangle inequality a fingerprint whose distance is further from the median
than the radius cannot have a partner on the other side. So each leaf becomes a
shard that holds its own fingerprints and, as visitors, those of other leaves
that lie close enough to one of the borders between them.

The tree has a fixed depth, so a fingerprint visits as many shards on average
however many there are. Shards are cut further by exact keys: of six blocks of
bits, two fingerprints at most four bits apart share two at least, so they meet
under one of the fifteen pairs of blocks. The tree is laid out on a bounded
sample; every fingerprint is routed through it, and the links found are exact
whatever the sample was.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.llm.common import documents, saved, schema_of, with_columns
from quotaflow.llm.components import connected_components

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
TREE_DEPTH = 3
TREE_SAMPLE = 50_000
SHARED_BLOCKS = 2
BUCKET_ROWS = 200_000
FEW = 8  # members of a group that are compared with one another at once


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash as a signed number; 0 for a text without words. A-Z count
    as lower case, and a text of fewer words than a shingle is one shingle."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()][:max(1, len(words) - shingle_words + 1)]
    stops = (ends[shingle_words - 1:] - 1).tolist() or [len(line)]
    votes = np.zeros(64, np.int64)
    for i in range(0, len(starts), 50_000):
        hashes = [xxh64_intdigest(line[a:b], HASH_SEED) for a, b in zip(starts[i:i + 50_000], stops[i:i + 50_000], strict=True)]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(starts)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()]
            yield with_columns(batch.select(["doc_id"]), fingerprint=pa.array(found, pa.int64()))

    return docs.select("doc_id", "text").mapInArrow(hashed, schema_of(docs.select("doc_id"), "fingerprint long"))


def distance(points: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ point)


class VantageTree:
    """Splits ``depth`` times, but not where a border would run through nearly
    all fingerprints."""

    def __init__(self, sample: np.ndarray, depth: int, radius: int):
        self.radius, self.nodes, self.leaves = radius, [], 0
        self.root = self.split(sample, depth, np.random.default_rng(0))

    def split(self, sample: np.ndarray, depth: int, random: np.random.Generator) -> int:
        """Number of the new node, or minus one minus the number of a new leaf."""
        if depth and len(sample) > 8:
            vantage = sample[random.integers(len(sample))]
            away = distance(sample, vantage)
            median = int(np.median(away))
            near = away <= median
            border = np.abs(away.astype(int) - median) <= self.radius
            if 0 < near.sum() < len(sample) and border.mean() < 0.95:
                self.nodes.append(None)
                at = len(self.nodes) - 1
                left, right = self.split(sample[near], depth - 1, random), self.split(sample[~near], depth - 1, random)
                self.nodes[at] = (vantage, median, left, right)
                return at
        self.leaves += 1
        return -self.leaves

    def route(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Point index, leaf, and whether the leaf is the point's own. Of two
        leaves with a common border only the later one's points visit the other."""
        found = []
        waiting = [(self.root, np.arange(len(points)), np.ones(len(points), bool))]
        while waiting:
            node, at, own = waiting.pop()
            if not len(at):
                continue
            if node < 0:
                found.append((at, np.full(len(at), -node - 1), own))
                continue
            vantage, median, left, right = self.nodes[node]
            away = distance(points[at], vantage).astype(int)
            near = away <= median
            # Points right of the border visit the left side, and visitors go wherever partners may be.
            to_left = near | (away <= median + self.radius)
            to_right = ~near | (~own & (away > median - self.radius))
            waiting.append((left, at[to_left], (own & near)[to_left]))
            waiting.append((right, at[to_right], (own & ~near)[to_right]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.array([], int),) * 3


def shard_links(own: np.ndarray, visitors: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect, within one shard, whatever is connected by pairs with
    at least one of the shard's own points. Each found point leaves the search,
    so a group of close copies costs few comparisons and one link per copy."""
    links = []
    while len(own):
        first, own = own[0], own[1:]
        queue = [(first, True)]
        while queue:
            point, is_own = queue.pop()
            close = distance(own, point) <= radius
            reached = [(x, True) for x in own[close]] if close.any() else []
            if reached:
                own = own[~close]
            if is_own and len(visitors):
                close = distance(visitors, point) <= radius
                if close.any():
                    reached += [(x, False) for x in visitors[close]]
                    visitors = visitors[~close]
            links += [(first, x) for x, _ in reached]
            queue += reached
    return links


class BlockKeys:
    """Exact keys for points at most ``radius`` bits apart: cut into ``radius`` +
    ``SHARED_BLOCKS`` blocks of bits, they share ``SHARED_BLOCKS`` blocks at least."""

    def __init__(self, radius: int):
        edges = np.linspace(0, 64, radius + SHARED_BLOCKS + 1).round().astype(int).tolist()
        self.blocks = [np.uint64((1 << b) - (1 << a)) for a, b in pairwise(edges)]
        self.masks = np.array([np.bitwise_or.reduce(c) for c in combinations(self.blocks, SHARED_BLOCKS)], np.uint64)

    def first_shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of the first key that two points share."""
        return np.argmax(((a ^ b)[:, None] & self.masks) == 0, axis=1)


def group_links(key: np.ndarray, number: np.ndarray, own: np.ndarray, points: np.ndarray, keys: BlockKeys, radius: int) -> np.ndarray:
    """Links within the groups of equal ``key``. Small groups compare all members,
    and a pair counts under the first key that it shares; large ones are searched
    from point to point."""
    order = np.argsort(key, kind="stable")
    key, number, own, points = key[order], number[order], own[order], points[order]
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    sizes = np.diff(np.r_[starts, len(key)])
    few = np.repeat(sizes <= FEW, sizes)
    links = []
    for step in range(1, min(FEW, sizes.max())):
        at = np.flatnonzero((key[step:] == key[:-step]) & few[step:] & (own[step:] | own[:-step]))
        a, b = points[at], points[at + step]
        close = np.bitwise_count(a ^ b) <= radius
        at, a, b = at[close], a[close], b[close]
        first = keys.first_shared(a, b) == number[at]
        links.append(np.column_stack([a[first], b[first]]))
    for start, size in zip(starts[sizes > FEW].tolist(), sizes[sizes > FEW].tolist(), strict=True):
        values, is_own = points[start:start + size], own[start:start + size]
        links.append(np.array(shard_links(values[is_own], values[~is_own], radius), np.uint64).reshape(-1, 2))
    return np.concatenate(links) if links else np.empty((0, 2), np.uint64)


def similar_fingerprints(points: DataFrame, radius: int = RADIUS, depth: int = TREE_DEPTH, sample: int = TREE_SAMPLE) -> DataFrame:
    """Links ``a``, ``b`` that join all of the different ``points(fingerprint)``
    which a chain of steps of at most ``radius`` bits connects."""
    total = points.count()
    some = points.select("fingerprint").where(F.pmod(F.xxhash64("fingerprint"), F.lit(max(1, total // sample))) == 0).limit(2 * sample)
    tree = VantageTree(some.toPandas()["fingerprint"].to_numpy(np.int64).view(np.uint64), depth, radius)
    keys = BlockKeys(radius)
    buckets = 1 + total * len(keys.masks) * (depth + 1) // BUCKET_ROWS

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own_points = batch.column("fingerprint").to_numpy().view(np.uint64)
            at, shard, own = tree.route(own_points)
            for number, mask in enumerate(keys.masks):
                # The key of a group: shard, pair of blocks and their bits, mixed into one number.
                key = ((own_points[at] & mask) + np.uint64(number + 1)) * np.uint64(0x9E3779B97F4A7C15) ^ shard.astype(np.uint64)
                key = (key ^ key >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
                yield pa.RecordBatch.from_pydict({
                    "bucket": ((key >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64), "key": key.view(np.int64),
                    "number": np.full(len(at), number, np.int8), "own": own.astype(bool), "fingerprint": own_points[at].view(np.int64)})

    def linked(bucket: pa.Table) -> pa.Table:
        key, number, own, values = (bucket.column(c).to_numpy() for c in ("key", "number", "own", "fingerprint"))
        links = group_links(key, number, own.astype(bool), values.view(np.uint64), keys, radius).view(np.int64)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    shards = points.select("fingerprint").mapInArrow(routed, "bucket long, key long, number byte, own boolean, fingerprint long")
    return shards.groupBy("bucket").applyInArrow(linked, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of
    ``docs(doc_id, text)``: the smallest doc_id that links of at most ``radius``
    differing bits lead to. Null, empty and blank texts share the fingerprint 0
    and link like any other. Rows without doc_id name no component; one that
    holds no other rows has none. Repeated rows come back as often."""
    found = saved(fingerprints(docs, shingle_words), "fingerprints")
    points = saved(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "points")
    groups = connected_components(similar_fingerprints(points, radius))
    named = points.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = saved(named.join(smallest, "component").select("fingerprint", "component_id"), "components")
    return found.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The rows of ``docs`` with one document of each group: that of the smallest
    doc_id, once if its row repeats. Rows without doc_id all stay."""
    first = near_duplicates(docs, shingle_words, radius).where("doc_id = component_id").select(F.col("doc_id").alias("__first")).distinct()
    kept = docs.join(first, docs["doc_id"] == F.col("__first")).dropDuplicates(["__first"]).select(*[docs[c] for c in docs.columns])
    return kept.unionByName(docs.where(docs["doc_id"].isNull()))


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(documents(spark, tables)).withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
