"""Near-duplicate documents by min-max hashing.

A signature keeps the minimum and the maximum of a document's shingle hashes
under each permutation, so it needs half the hash evaluations of plain
MinHash.  Both agree between two documents with a probability equal to their
Jaccard similarity.  The values are cut into bands; documents that share a
band are candidates, and every link is confirmed on the full shingle sets.

Texts with equal sets are one node.  In a bucket, all nodes are first compared
with the smallest one, the hub, which settles most groups of near copies with
one comparison per member.  Only nodes that this leaves outside their bucket's
largest group are then compared with the members that are not yet connected to
them, so no link that could join two groups is missed and no group is expanded
into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.common import written
from reelrank.llm.shingles import mixed, shingle_set

#: Links need this Jaccard similarity, in percent.
MIN_SIMILARITY = 75
#: 40 bands of 5 values miss a pair of similarity 0.75 once in 50,000.
BANDS, BAND_VALUES = 40, 5
PERMUTATIONS = BANDS * BAND_VALUES // 2
_FACTORS = np.random.default_rng(6).integers(0, 2 ** 63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_FACTORS = np.random.default_rng(7).integers(0, 2 ** 63, (BANDS, BAND_VALUES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: The second comparison reads one byte of every value, eight to a word.  At similarity
#: 0.75 a quarter of the 200 differs; 80 are 5 standard deviations more.
SKETCH_WORDS, MAX_DIFFERENT = 2 * PERMUTATIONS // 8, 80
#: Before that it reads a bitmap: each shingle flips one bit.  Two bitmaps differ in at most
#: as many bits as their sets in shingles, so the bitmaps never rule out a link.
PARITY_WORDS = 16
_ROWS_AT_ONCE = 4096


def min_max_signature(shingles: np.ndarray) -> np.ndarray:
    """Minima and then maxima of the set under every permutation."""
    low = np.full(PERMUTATIONS, np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(PERMUTATIONS, np.uint64)
    for start in range(0, len(shingles), _ROWS_AT_ONCE):
        permuted = shingles[start:start + _ROWS_AT_ONCE, None] * _FACTORS
        np.minimum(low, permuted.min(axis=0), out=low)
        np.maximum(high, permuted.max(axis=0), out=high)
    return np.concatenate([low, high])


def parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of the set's shingles falls on each bit."""
    bits = np.bincount((shingles % np.uint64(64 * PARITY_WORDS)).astype(np.int64), minlength=64 * PARITY_WORDS)
    return np.packbits((bits & 1).astype(np.uint8)).view(np.int64)


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            shingles = shingle_set(text)
            if not len(shingles):
                rows.append((0, 0, 0, None, None))
                continue
            signature = min_max_signature(shingles)
            bands = mixed((signature.reshape(BANDS, BAND_VALUES) * _BAND_FACTORS).sum(axis=1, dtype=np.uint64))
            sketch = (signature >> np.uint64(31)).astype(np.uint8)
            rows.append((len(shingles), int(shingles.sum(dtype=np.uint64).astype(np.int64)),
                         int(mixed(shingles).sum(dtype=np.uint64).astype(np.int64)),
                         bands.view(np.int64), np.concatenate([parity_bitmap(shingles), sketch.view(np.int64)])))
        out = pd.DataFrame(rows, columns=["n_shingles", "set_a", "set_b", "bands", "sketch"])
        out.insert(0, "doc_id", batch["doc_id"])
        yield out


def _linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The pairs whose full sets are similar enough; pairs of one hub follow each other."""
    hub, hub_set = None, None
    for batch in batches:
        keep = []
        for a, text_a, text_b in zip(batch["a"], batch["text_a"], batch["text_b"]):
            if hub != (a, text_a):
                hub, hub_set = (a, text_a), shingle_set(text_a)
            other = shingle_set(text_b)
            shared = len(np.intersect1d(hub_set, other, assume_unique=True))
            keep.append(100 * shared >= MIN_SIMILARITY * (len(hub_set) + len(other) - shared))
        yield batch.loc[keep, ["a", "b"]]


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The candidate pairs ``a, b`` that are links."""
    sides = [texts.select(F.col("node").alias(side), F.col("text").alias(f"text_{side}")) for side in "ab"]
    return (pairs.join(sides[1], "b").join(sides[0], "a").select("a", "b", "text_a", "text_b")
            .mapInPandas(_linked, "a long, b long"))


def _different_bytes(x: Column, y: Column) -> Column:
    """In how many of their eight bytes two longs differ: each byte's bits are gathered in its lowest."""
    bits = x.bitwiseXOR(y)
    for shift in (4, 2, 1):
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
    return F.bit_count(bits.bitwiseAND(F.lit(0x0101010101010101)))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` (its smallest node) of every node of the links ``a, b``.

    Alternates two steps: each node hands its smallest neighbour to its larger
    neighbours, then to its smaller ones.  Both keep the components and turn
    them into stars around their smallest nodes.
    """
    edges, before = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct(), None
    while True:
        both = edges.union(edges.select("to", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("to")).alias("least"))
        edges = (both.join(least, "node").where("to > node")
                 .select(F.col("to").alias("node"), F.col("least").alias("to")).distinct())
        least = edges.groupBy("node").agg(F.min("to").alias("least"))
        edges = written(edges.join(least, "node")
                        .select(F.explode(F.array(F.struct("node", F.col("least").alias("to")),
                                                  F.struct(F.col("to").alias("node"), F.col("least").alias("to")))).alias("edge"))
                        .select("edge.*").where("node > to").distinct(), "components")
        now = edges.agg(F.count("node"), F.bit_xor(F.xxhash64("node", "to"))).first()
        if now == before:
            return (edges.withColumnRenamed("to", "component")
                    .union(edges.select("to", "to").distinct()))
        before = now


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document.

    ``component_id`` is the smallest id that links lead to, and ``kept`` marks
    the document that bears it.  Documents without words are linked with
    nothing.  Rows that repeat an id are one node of the graph.  A row without
    an id takes part in no group: it is kept and has no component.
    """
    sketches = written(docs.select("doc_id", "text").mapInPandas(
        _sketch, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch array<long>"), "sketches")
    same_set = ["n_shingles", "set_a", "set_b"]
    nodes = written(sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*same_set)
                    .agg(F.min("doc_id").alias("node"), F.any_value("bands").alias("bands"),
                         F.any_value("sketch").alias("sketch")), "nodes")
    buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    hubs = (buckets.groupBy("bucket").agg(F.min("node").alias("hub"), F.max("node").alias("last"))
            .where("hub < last").drop("last"))
    members = written(buckets.join(hubs, "bucket"), "buckets")
    texts = written(docs.select(F.col("doc_id").alias("node"), "text")
                    .join(members.select("node").distinct(), "node"), "candidate-texts")

    to_hub = members.where("node > hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    first = written(_confirmed(to_hub, texts), "links")
    group = connected_components(first)
    placed = members.join(group, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("group"))
    largest = (placed.groupBy("bucket", "group").agg(F.count("node").alias("size"))
               .groupBy("bucket").agg(F.max(F.struct("size", "group")).alias("largest"), F.count("group").alias("groups"))
               .where("groups > 1").select("bucket", F.col("largest.group").alias("largest")))
    grouped = written(placed.join(largest, "bucket").join(nodes.select("node", "n_shingles", "sketch"), "node"), "apart")
    x, y = grouped.where("group <> largest").alias("x"), grouped.alias("y")
    words = [(F.get("x.sketch", i), F.get("y.sketch", i)) for i in range(PARITY_WORDS + SKETCH_WORDS)]
    flipped = sum(F.bit_count(a.bitwiseXOR(b)) for a, b in words[:PARITY_WORDS])
    different = sum(_different_bytes(a, b) for a, b in words[PARITY_WORDS:])
    smaller, larger = F.least("x.n_shingles", "y.n_shingles"), F.greatest("x.n_shingles", "y.n_shingles")
    apart = (x.join(y, (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.group") != F.col("y.group"))
                    & ((F.col("y.group") == F.col("y.largest")) | (F.col("x.node") < F.col("y.node")))
                    & (100 * smaller >= MIN_SIMILARITY * larger)
                    & ((100 + MIN_SIMILARITY) * flipped <= (100 - MIN_SIMILARITY) * (smaller + larger))
                    & (different <= MAX_DIFFERENT))
             .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
             .distinct().join(to_hub, ["a", "b"], "left_anti"))
    component = connected_components(first.union(written(_confirmed(apart, texts), "links")))

    found = nodes.join(component, "node", "left").select(*same_set, F.coalesce("component", "node").alias("group"))
    component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("group", "doc_id"))
    return (sketches.select("doc_id", *same_set).join(found, same_set, "left")
            .select("doc_id", "n_shingles", component_id.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group; rows that repeat id and text are one document."""
    copies = near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return (docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
            .dropDuplicates(["doc_id", "text"]))
