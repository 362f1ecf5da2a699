"""Mine phrases whose words occur together more often than chance, by dynamic itemset counting.

The corpus is dealt into shards that are scanned one after another, round and round. Single
words are counted from the start. A longer phrase becomes active as soon as its parts without
the last and without the first word are both known to be frequent; it is then counted for one
full round, whichever shard that starts with. So lengths overlap in time, and phrases with a
rare part, by far the most, are never counted.

Which phrases are frequent is kept in a table of a fixed number of cells, each with the shard
scan from which its phrases are known. Phrases that share a cell may become active without
need, which costs time and changes no result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tourlens.llm.storage import stored
from tourlens.llm.words import LOWER, Words, run_hashes, runs, text_bytes, text_slices
from tourlens.session import new_location

# Cells for frequent phrases: 16 MB. More of them keep the number of needless phrases low in corpora
# with tens of millions of frequent phrases.
CELL_BITS = 24
NEVER = 255
# With more shards phrases become active sooner, and fewer of them are counted at a time.
SHARDS = 3

_STOPS = np.zeros(256, bool)
_STOPS[list(b".,;:!?\n\x0b\x0c\r")] = True
_GAPS = _STOPS.copy()
_GAPS[[9, 32]] = True


def phrase_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Lower-cased (A-Z) words between spaces, tabs and stops, and at each word the number of its piece.

    Pieces end at stops and at the end of a text.
    """
    data, offsets = text_bytes(texts)
    found = runs(LOWER[data], offsets, ~_GAPS[data])
    stops = np.cumsum(_STOPS[data])[found.start] if len(data) else np.zeros(0, np.int64)
    doc = np.repeat(np.arange(len(offsets) - 1), found.counts())
    changes = (np.diff(stops, prepend=0) != 0) | (np.diff(doc, prepend=0) != 0)
    return found, np.cumsum(changes)


def _salts(langs: pa.Array) -> np.ndarray:
    """A 64-bit number for each row's language, which keeps equal phrases of two languages apart."""
    found = langs.dictionary_encode()
    salts = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in found.dictionary.to_pylist()]
    return np.array(salts, np.uint64)[found.indices.to_numpy(zero_copy_only=False)]


def _cells(hashes: np.ndarray, cells: int) -> np.ndarray:
    """The cell of each hash in a table of ``cells``, a power of two."""
    return (hashes >> np.uint64(65 - cells.bit_length())).astype(np.int64)


def _phrases(found: Words, raw: bytes, place: np.ndarray, k: int) -> pa.Array:
    """The ``k`` words from each place on, joined by single spaces."""
    begin, end = found.start[place], found.end[place + k - 1]
    letters = np.concatenate(([0], np.cumsum(found.end - found.start)))
    phrases = [raw[a:b] for a, b in zip(begin.tolist(), end.tolist())]
    for i in np.flatnonzero(end - begin > letters[place + k] - letters[place] + k - 1).tolist():
        phrases[i] = b" ".join(phrases[i].split())
    return pa.array(phrases, pa.binary()).cast(pa.string())


def _count(known, scan: int, shards: int, longest: int):
    """Occurrences of the phrases that are active in this scan, with the scan in which they became so."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        since = known.value
        for part in text_slices(batches):
            found, piece = phrase_words(part["text"])
            if not len(piece):
                continue
            hashes = found.hashes()
            doc = np.repeat(np.arange(part.num_rows), found.counts())
            salt = _salts(part["lang"])[doc]
            raw = found.data.tobytes().replace(b"\t", b" ")
            at, start = np.arange(len(piece)), np.zeros(len(piece), np.uint8)
            for k in range(1, longest + 1):
                grams = run_hashes(hashes, at, at + k) ^ salt[at]
                now = np.flatnonzero(scan < start.astype(np.int64) + shards)
                _, first, counts = np.unique(grams[now], return_index=True, return_counts=True)
                if len(first):
                    place = at[now[first]]
                    yield pa.RecordBatch.from_arrays(
                        [part["lang"].take(pa.array(doc[place])), _phrases(found, raw, place, k), pa.array(start[now[first]].astype(np.int16)), pa.array(counts)], ["lang", "phrase", "start", "n"])
                # A phrase one word longer needs two frequent ones that start at neighbouring words. It isn't
                # met before these are active themselves, even if other phrases have marked their cells earlier.
                level = np.full(len(piece) + 1, NEVER, np.uint8)
                level[at] = np.maximum(since[_cells(grams, len(since))], start)
                both = np.maximum(level[:-1], level[1:])
                at = np.flatnonzero((both <= scan) & (piece == np.append(piece[k:], np.full(min(k, len(piece)), -1))))
                start = both[at]
    return run


def _trim(known):
    """Stretches of three words and more in which every two neighbours are frequent, as pieces of a text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        since = known.value
        for part in text_slices(batches):
            found, piece = phrase_words(part["text"])
            doc = np.repeat(np.arange(part.num_rows), found.counts())
            at = np.flatnonzero(piece[:-1] == piece[1:])
            at = at[since[_cells(run_hashes(found.hashes(), at, at + 2) ^ _salts(part["lang"])[doc[at]], len(since))] != NEVER]
            opens = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(piece[at], prepend=-1) != 0))
            last = np.append(opens[1:], len(at)) - 1
            opens, last = at[opens[last > opens]], at[last[last > opens]] + 1
            raw = found.data.tobytes()
            stretches = [raw[a:b] for a, b in zip(found.start[opens].tolist(), found.end[last].tolist())]
            bounds = np.searchsorted(doc[opens], np.arange(part.num_rows + 1))
            full = np.flatnonzero(np.diff(bounds))
            texts = [b"\n".join(stretches[bounds[i]:bounds[i + 1]]) for i in full.tolist()]
            yield pa.RecordBatch.from_arrays([part["lang"].take(pa.array(full)), pa.array(texts, pa.binary()).cast(pa.string()),
                                              part["shard"].take(pa.array(full))], ["lang", "text", "shard"])
    return run


def _phrase_cells(cells: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, _ = phrase_words(batch["phrase"])
            hashes = run_hashes(found.hashes(), found.first[:-1], found.first[1:]) ^ _salts(batch["lang"])
            yield pa.RecordBatch.from_arrays([pa.array(_cells(hashes, cells))], ["cell"])
    return run


def _mark(since: np.ndarray, frequent: DataFrame, scan: int) -> bool:
    """Enter the phrases found frequent by now into the table; whether any is new."""
    cells = frequent.mapInArrow(_phrase_cells(len(since)), "cell long")
    place = F.col("cell") + 1  # Spark's bitmaps count from 1
    bits = cells.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    new = False
    for row in bits.collect():  # one bit for each cell: 2 MB
        bucket = np.frombuffer(row["bits"], np.uint8)
        cells = np.flatnonzero(np.unpackbits(bucket, bitorder="little")) + (row["bucket"] - 1) * 8 * len(bucket)
        cells = cells[since[cells] == NEVER]
        since[cells] = scan + 1
        new |= len(cells) > 0
    return new


def frequent_phrases(docs: DataFrame, least: int, longest: int, shards: int = SHARDS,
                     cell_bits: int = CELL_BITS) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words with at least ``least`` occurrences, and all words of each language.

    Columns: ``lang``, ``phrase`` (joined by spaces) and ``n``; ``lang`` and ``words``.
    """
    spark = docs.sparkSession
    path = new_location(spark, "shards")
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text").where("text IS NOT NULL")
    (texts.withColumn("shard", (F.monotonically_increasing_id() % shards).cast("int"))
     .write.partitionBy("shard").parquet(path))
    corpus = spark.read.schema("lang string, text string, shard int").parquet(path)

    since = np.full(1 << cell_bits, NEVER, np.uint8)
    counting, complete, words = None, [], None
    scan, last = 0, shards - 1
    while scan <= last:
        known = spark.sparkContext.broadcast(since)
        if scan == 2 * shards:  # all phrases of two words are counted; the others lie where these are frequent
            corpus = stored(corpus.mapInArrow(_trim(known), corpus.schema), "frequent_text")
        shard = corpus.where(F.col("shard") == scan % shards).select("lang", "text")
        counts = shard.mapInArrow(_count(known, scan, shards, longest), "lang string, phrase string, start short, n long")
        counts = counts if counting is None else counts.union(counting)
        counts = stored(counts.groupBy("lang", "phrase").agg(F.max("start").alias("start"), F.sum("n").alias("n")), "phrase_counts")
        known.unpersist()
        finished = F.col("start") == scan - shards + 1
        frequent = F.col("n") >= least
        if scan == shards - 1:
            words = counts.where(finished).groupBy("lang").agg(F.sum("n").alias("words"))
        extensible = counts.where(frequent & (F.size(F.split("phrase", " ")) < longest))
        if _mark(since, extensible.select("lang", "phrase"), scan):
            last = scan + shards  # phrases that become active now are counted in every shard
        complete.append(counts.where(finished & frequent).select("lang", "phrase", "n"))
        counting = counts.where(~finished)
        scan += 1
    return reduce(DataFrame.union, complete), words


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, shards: int = SHARDS) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words by how much their parts attract each other.

    Columns: ``lang``, ``rank``, ``phrase``, ``a`` (its occurrences, ``least`` or more), ``l`` and ``r``
    (those of its two parts), ``n`` (all words of the language) and ``score`` = floor(1000 a n / (l r)).
    A phrase is cut where its score is least, at the first such place. A phrase is left out if a
    longer frequent one holds it at least as often as it occurs. Higher scores come first, then more
    occurrences, then the phrase in byte order.

    Letters A-Z count as lower case; no phrase reaches over a stop or line break. A null language is
    ``und``; null and empty texts have no words. Rows that repeat count each. Other columns are
    not looked at.
    """
    found, words = frequent_phrases(docs, least, longest, shards)
    found = stored(found, "phrases")
    parts = F.split("phrase", " ")
    phrases = found.withColumnRenamed("n", "a").withColumn("parts", parts).where(F.size("parts") > 1)

    def joined(start, length):
        return F.array_join(F.slice("parts", start, length), " ")

    shorter = F.explode(F.array(joined(F.lit(1), F.size("parts") - 1), joined(F.lit(2), F.size("parts") - 1)))
    inside = (phrases.where(F.size("parts") > 2).select("lang", shorter.alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    cuts = (phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("parts") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("left"),
                    joined(F.col("k") + 1, F.size("parts") - F.col("k")).alias("right"))
            .join(found.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(found.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
            .join(words.withColumnRenamed("words", "n"), "lang"))
    # Products may pass 64 bits; decimals hold 38 digits.
    score = F.expr("CAST(a AS DECIMAL(19, 0)) * CAST(n * 1000 AS DECIMAL(19, 0)) div (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    kept = scored.join(inside, ["lang", "phrase"], "left").where("longer IS NULL OR longer < a").select("lang", "phrase", "a", "n", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
