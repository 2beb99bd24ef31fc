"""Mix sources to target weights by weighted sampling without replacement.

Every source gets a word target from its weight.  A target of several times
the source's size is met by complete epochs first; the rest is a fraction of
one more epoch, sampled by the method of Efraimidis and Spirakis: each
document draws the key ``-ln(u) / quality``, and documents are taken in key
order until their summed sizes reach the remaining target.

The running sum over a source is computed in two levels, so that no source
has to fit into one task: keys fall into bins, the bins of a source are summed
first, and only the documents of one bin are sorted together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.common import carried, words, written

#: Weights of the sources in the order of their names, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
#: How often a document may be repeated at most.
MAX_EPOCHS = 3
#: Key bins of each source.
BINS = 1024
#: Bins are equally likely on average over documents of these qualities, so no quality crowds into a few.
BIN_QUALITIES = (1.0, 0.5, 0.25, 0.1, 0.05)


def size_and_quality(text: Column) -> dict[str, Column]:
    """``size``: words of the text; ``quality``: its share of distinct words, 0.05 at least."""
    found = words(text)
    distinct = F.size(F.array_distinct(found)) / F.greatest(F.size(found), F.lit(1))
    return {"size": F.size(found).cast("long"), "quality": F.greatest(distinct, F.lit(0.05))}


def key_share(key: Column) -> Column:
    """The share of documents with lower keys, if all ``BIN_QUALITIES`` are equally frequent."""
    return sum(1 - F.exp(-key * q) for q in BIN_QUALITIES) / len(BIN_QUALITIES)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``source_key, source_size, target`` from the sizes of the sources.

    The targets share the corpus size by weight.  A target stops at
    ``max_epochs`` times its source's size and the excess goes to the others
    by weight, until none is above.  In the order of size per weight the
    capped sources come first, so one pass over the sources finds them.
    """
    by_name = Window.orderBy("source_key")
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), "source_key")
    everything = Window.partitionBy(F.lit(0))
    listed = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (sizes.withColumn("weight", F.get(listed, (F.row_number().over(by_name) - 1) % len(weights)))
              .withColumn("cap", (F.col("source_size") * max_epochs).cast("double"))
              .withColumn("total", F.sum("source_size").over(everything).cast("double")))
    before = F.coalesce(F.sum("cap").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    capped = (ranked.withColumn("level", (F.col("total") - before) / weight_left)
              .withColumn("capped", F.col("cap") <= F.col("level") * F.col("weight")))
    spare = F.col("total") - F.sum(F.when(F.col("capped"), F.col("cap")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("capped"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("capped"), F.col("cap")).otherwise(
        F.least("cap", F.col("weight") * F.try_divide(spare, open_weight)))
    return capped.select("source_key", "source_size", target.alias("target"))


def mix(docs: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, max_epochs: int = MAX_EPOCHS,
        seed: int = 17, bins: int = BINS, carry: list[str] | None = None) -> DataFrame:
    """``doc, size, source_size, target, copies`` of every document.

    ``doc`` holds the input's columns, or those named by ``carry``.
    ``docs`` has ``doc_id``, ``text`` and ``source``; a null source is a
    source of its own, the last one.  ``copies`` says how often the mix takes
    the document.  The last document of a source is taken if that brings the
    source nearer to its target.  Null and empty texts have size 0 and add
    nothing.  Keys are hashes of id and text, so reruns agree; of equal rows
    it is undefined which one is taken, not how many.  Sources are a short
    list: their targets are worked out in one task.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) + 0.5) / float(2 ** 53)
    keyed = (docs.select(carried(docs, carry), "doc_id", "text",
                         F.coalesce(F.concat(F.lit("1"), F.col("source")), F.lit("2")).alias("source_key"))
             .withColumns(size_and_quality(F.col("text")))
             .withColumn("key", -F.log(uniform) / F.col("quality"))
             .withColumn("bin", F.least(F.floor(key_share(F.col("key")) * bins), F.lit(bins - 1)).cast("int"))
             .drop("text"))
    binned = written(keyed.groupBy("source_key", "bin").agg(F.sum("size").alias("bin_size")), "mixing-bins")
    targets = source_targets(binned.groupBy("source_key").agg(F.sum("bin_size").alias("source_size")),
                             weights, max_epochs)
    earlier = Window.partitionBy("source_key").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    epochs = F.least(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(max_epochs))
    starts = (binned.withColumn("bin_start", F.coalesce(F.sum("bin_size").over(earlier), F.lit(0)))
              .join(targets, "source_key")
              .withColumn("epochs", F.coalesce(epochs, F.lit(0)).cast("int"))
              .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
              .drop("bin_size"))
    in_bin = (Window.partitionBy("source_key", "bin").orderBy("key", "doc_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    middle = F.col("bin_start") + F.sum("size").over(in_bin) - F.col("size") / 2
    return (keyed.join(starts, ["source_key", "bin"])
            .withColumn("copies", F.col("epochs") + (middle <= F.col("rest")).cast("int"))
            .select("doc", "size", "source_size", "target", "copies"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as the mix takes it."""
    taken = mix(docs, **options).where("copies > 0 and size > 0")
    return (taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("doc.*"))
