"""Mix the sources of a corpus to target weights, in equal blocks of words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tourlens.llm.storage import stored
from tourlens.llm.words import WORD_PATTERN, text_bytes, text_slices, words_of

BLOCK_WORDS = 32
# A source with a target of fewer words is filled word by word, as blocks would miss its target.
SMALL_TARGET = 64 * BLOCK_WORDS
# A source of n words is dealt to about sqrt(n / SHARD_UNIT) shards, so that neither the
# number of shards nor the size of one grows as fast as the source.
SHARD_UNIT = 4_000


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target``: words to take from each row of ``source_size`` and ``weight``.

    Together the targets make ``share`` times all sizes, in proportion to the weights. None
    exceeds ``most`` times its source's size; the excess goes to the others by weight.
    """
    cap = F.col("source_size") * most
    # Filled in the order in which sources reach their cap, the common level is the greatest
    # of the levels that follow from taking the first k sources as full.
    order = W.orderBy(cap / F.col("weight"), "source_size", F.col("source").asc_nulls_last())
    before = order.rowsBetween(W.unboundedPreceding, -1)
    every = W.partitionBy()
    total = F.sum("source_size").over(every) * share
    level = ((total - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    return (sources.withColumn("level", level).withColumn("level", F.max("level").over(every))
            .withColumn("target", F.least(cap, F.col("level") * F.col("weight")).cast("double")).drop("level"))


def apportion(parties: DataFrame, group: list[str], key: list[str], votes: str, seats: Column) -> DataFrame:
    """Add ``quota``: each party's share of its group's ``seats`` by the Sainte-Laguë method.

    The seats go to the highest quotients votes / 1, 3, 5, ... Ties go to the lesser ``key``.
    Most quotients are certain to win, so only about two for each party are ranked.
    """
    whole = W.partitionBy(*group)
    known = (parties.withColumn("seats", seats.cast("long"))
             .withColumn("all_votes", F.sum(votes).over(whole)).withColumn("parties", F.count("*").over(whole)))
    won = lambda places: F.floor(F.col(votes) * places / F.col("all_votes") + 0.5).cast("long")
    sure = F.greatest(F.lit(0), won(F.greatest(F.lit(0), F.col("seats") - F.col("parties") / 2 - 1)))
    known = (known.withColumn("sure", F.when(F.col(votes) > 0, sure).otherwise(0))
             .withColumn("possible", F.when(F.col(votes) > 0, won(F.col("seats") + F.col("parties") / 2 + 1)).otherwise(0))
             .withColumn("open", F.col("seats") - F.sum("sure").over(whole)))
    quotient = F.col(votes) / (2 * F.col("seat") - 1)
    ranked = (known.withColumn("seat", F.explode_outer(F.when(
                  F.col("possible") > F.col("sure"), F.sequence(F.col("sure") + 1, "possible"))))
              .withColumn("place", F.row_number().over(whole.orderBy(quotient.desc_nulls_last(), *key, "seat"))))
    return (ranked.groupBy(*parties.columns, "sure")
            .agg(F.count_if(F.col("seat").isNotNull() & (F.col("place") <= F.col("open"))).alias("more"))
            .select(*parties.columns, (F.col("sure") + F.col("more")).alias("quota")))


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.5, most: int = 2, seed: int = 17,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: ``doc_id, source, size, source_size, target, taken``, and the columns ``keep``.

    ``weights`` has one row per source: ``source`` and a positive ``weight``. ``target`` is what
    the mix should take from the document's source (see ``source_targets``), ``taken`` the
    words it takes of the document, repeats counted, at most ``most`` times its size.

    Documents are dealt to shards of their source, and the mix is cut into blocks of
    ``BLOCK_WORDS`` words, or of one word for sources with a small target. Blocks are
    apportioned to the sources and then to their shards; a shard fills its quota from its documents in seeded order, starting again when it is used
    up. The same input and seed give the same mix.

    A null text has size 0; a null source is a source like others, and one that ``weights``
    lacks takes part with weight 1. Rows may repeat; ``keep`` orders those of one doc_id and size.
    """
    sized = stored(docs.select(
        *keep, "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"))
        .withColumn("order", F.xxhash64(F.lit(seed), "doc_id", "size")), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = totals.join(weights.toDF("name", "weight"), F.col("source").eqNullSafe(F.col("name")), "left").drop("name")
    sources = source_targets(sources.fillna({"weight": 1}), share, most)
    sources = apportion(sources, [], ["source"], "target", F.round(F.sum("target").over(W.partitionBy()) / BLOCK_WORDS))
    small = F.col("target") < SMALL_TARGET
    sources = sources.withColumns({"quota": F.when(small, F.round("target").cast("long")).otherwise(F.col("quota")),
                                   "block": F.when(small, 1).otherwise(BLOCK_WORDS)})
    sources = stored(sources.withColumn("shards", F.greatest(F.lit(1), F.ceil(F.sqrt(F.col("source_size") / SHARD_UNIT)))
                                        .cast("long")), "sources")

    own = F.col("source").eqNullSafe(F.col("name"))
    dealt = (sized.join(sources.withColumnRenamed("source", "name").drop("weight"), own).drop("name")
             .withColumn("shard", F.pmod(F.xxhash64("order"), "shards")))
    shards = dealt.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"), F.first("quota").alias("blocks"),
                                                    F.first("block").alias("block"))
    quotas = (apportion(shards, ["source"], ["shard"], "shard_size", F.col("blocks"))
              .select(F.col("source").alias("name"), F.col("shard").alias("part"), "shard_size",
                      F.least(F.col("quota") * F.col("block"), F.col("shard_size") * most).alias("words")))
    line = W.partitionBy("source", "shard").orderBy("order", "doc_id", "size", *keep).rowsBetween(W.unboundedPreceding, -1)
    placed = (dealt.withColumn("start", F.coalesce(F.sum("size").over(line), F.lit(0)))
              .join(quotas, own & (F.col("shard") == F.col("part"))))
    rest = F.col("words") % F.col("shard_size") - F.col("start")
    taken = F.floor(F.col("words") / F.col("shard_size")) * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))
    return placed.select("doc_id", "source", "size", "source_size", "target",
                         F.when(F.col("size") > 0, taken).otherwise(0).cast("long").alias("taken"), *keep)


def take_mix(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix of ``mix_sources`` takes them: whole copies, then a beginning for what is left.

    A document that is taken more than once gives several rows. Every row is a document of its
    own, also where ``doc_id`` is null or repeats; the whole words that a beginning holds keep
    the white space between them.
    """
    # Rows are told apart by a number that is stored once. It depends on how they are dealt to
    # partitions, so a hash of their content comes before it in the order of the mix.
    content = [f.name for f in docs.schema if "map<" not in f.dataType.simpleString()]
    rows = stored(docs.withColumns({"_content": F.xxhash64(*content), "_row": F.monotonically_increasing_id()}), "rows")
    taken = (mix_sources(rows, weights, keep=("_content", "_row"), **options).where("taken > 0")
             .select("_row", F.struct("size", "taken").alias("_mix")))
    part = F.col("_mix.taken") % F.col("_mix.size")
    whole = F.array_repeat(F.lit(None).cast("long"), F.floor(F.col("_mix.taken") / F.col("_mix.size")).cast("int"))
    copies = F.concat(whole, F.when(part > 0, F.array(part)).otherwise(F.array().cast("array<long>")))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return rows.join(taken, "_row").select(*docs.columns, F.explode(copies).alias("_words")).mapInArrow(_beginnings, kinds)


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut ``text`` after ``_words`` words where that is not null."""
    for part in text_slices(batches):
        found, wanted = words_of(part["text"]), part["_words"]
        cut = np.flatnonzero(wanted.is_valid().to_numpy(zero_copy_only=False))
        _, offsets = text_bytes(part["text"])
        ends = found.end[found.first[cut] + wanted.drop_null().to_numpy() - 1]
        texts = [found.data[a:b].tobytes().decode() for a, b in zip(offsets[cut], ends)]
        texts = pc.replace_with_mask(part["text"], wanted.is_valid(), pa.array(texts, part["text"].type))
        names = [n for n in part.schema.names if n != "_words"]
        yield pa.RecordBatch.from_arrays([texts if n == "text" else part[n] for n in names], names)


def cycled_weights(docs: DataFrame, cycle: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """``source, weight``: the sources in code point order, null last, with repeating weights."""
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    return (docs.select("source").distinct()
            .withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int"))))
