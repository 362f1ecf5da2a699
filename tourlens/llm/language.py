"""Language of documents by a linear-chain conditional random field over their words.

Every word of a text gets a probability for each language by forward-backward, so texts
that switch languages are labelled word by word; a document's language is the one that
holds most of its words. The model is small: scores of hashed word features (prefixes,
suffixes, character n-grams, and the word itself as a learned lexicon) and of transitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tourlens.llm.storage import stored
from tourlens.llm.words import Words, mix, run_hashes, runs, text_bytes, text_slices

UNDETERMINED = "und"

# The model is fitted on at most this many labelled documents of each language.
TRAINING_DOCUMENTS = 600
# Training sequences are spliced from texts of different languages, so that switches are learned.
SEQUENCE = 40
SWITCH = 1 / 12
STEPS = 500
BATCH = 256

FEATURE_BITS = 17
# Bytes of the prefixes, suffixes and n-grams that are features.
AFFIXES = (1, 2, 3, 4)
GRAMS = (2, 3)

_BYTE_VALUES = np.random.Generator(np.random.PCG64(5)).integers(1, 2**64, 256, dtype=np.uint64)
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[128:] = True


def letter_runs(texts: pa.Array) -> Words:
    """Words of lower-cased letters; bytes of characters beyond ASCII count as letters."""
    data, offsets = text_bytes(pc.utf8_lower(texts.cast(pa.large_string())))
    return runs(data, offsets, _LETTER[data])


def word_features(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words together, and where each word's features start."""
    values, shift = _BYTE_VALUES[data], np.uint64(64 - FEATURE_BITS)
    length = end - start
    number = lambda hashes, kind: (mix(hashes ^ np.uint64(kind * 0x51ED2701)) >> shift).astype(np.int64)
    fixed = [number(run_hashes(values, start, end), 1)]
    for k in AFFIXES:
        fixed.append(number(run_hashes(values, start, np.minimum(start + k, end)), 2 + k))
        fixed.append(number(run_hashes(values, np.maximum(end - k, start), end), 20 + k))
    counts = [np.maximum(length - k + 1, 0) for k in GRAMS]
    at = np.concatenate(([0], np.cumsum(len(fixed) + sum(counts))))
    out = np.empty(at[-1], np.int64)
    for i, column in enumerate(fixed):
        out[at[:-1] + i] = column
    place = at[:-1] + len(fixed)
    for k, n in zip(GRAMS, counts):
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        begin = np.repeat(start, n) + step
        out[np.repeat(place, n) + step] = number(run_hashes(values, begin, begin + k), 40 + k)
        place = place + n
    return out, at[:-1]


@dataclass
class LanguageModel:
    """Learned scores; ``weights`` has a row per language, ``change[i, j]`` scores i before j."""

    languages: list[str]
    weights: np.ndarray
    change: np.ndarray

    def emissions(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        features, at = word_features(data, start, end)
        return np.stack([np.add.reduceat(w[features], at) for w in self.weights], 1)


def forward_backward(scores: np.ndarray, first: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Probability of each label for each item of the sequences that start at ``first``.

    Sequences of any length run side by side, longest first: step t handles item t of all
    that have one.
    """
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    begin, length = first[:-1][order], length[order]
    active = np.searchsorted(-length, -np.arange(1, length[0] + 1), "right") if len(length) else []
    item = np.exp(scores - scores.max(1, keepdims=True))
    step = np.exp(change - change.max())
    forward = np.empty_like(item)
    state = np.ones((len(begin), scores.shape[1]), item.dtype)
    for t, n in enumerate(active):
        at = begin[:n] + t
        state = (state[:n] @ step if t else state[:n]) * item[at]
        state /= state.sum(1, keepdims=True)
        forward[at] = state
    state = np.ones((len(begin), scores.shape[1]), item.dtype)
    for t in range(len(active) - 1, -1, -1):
        at = begin[:active[t]] + t
        forward[at] *= state[:active[t]]
        back = (state[:active[t]] * item[at]) @ step.T
        state[:active[t]] = back / back.sum(1, keepdims=True)
    return forward / forward.sum(1, keepdims=True)


def _learned_words(texts: list[str], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts as numbers, the features of each number and where they start, and each word's label."""
    known, words, features, counts, owner = np.zeros(0, np.uint64), [], [], [], []
    rows = pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), pa.array(labels)], ["text", "label"])
    for part in text_slices([rows], size=500_000):
        found = letter_runs(part["text"])
        hashes = run_hashes(_BYTE_VALUES[found.data], found.start, found.end)
        distinct, sample = np.unique(hashes, return_index=True)
        new = ~np.isin(distinct, known)
        if new.any():
            numbers, at = word_features(found.data, found.start[sample[new]], found.end[sample[new]])
            features.append(numbers.astype(np.int32))
            counts.append(np.diff(np.append(at, len(numbers))))
            known = np.concatenate((known, distinct[new]))
        words.append(hashes)
        owner.append(np.repeat(part["label"].to_numpy(), found.counts()))
    if not len(known):
        none = np.zeros(0, np.int64)
        return none, none, none, none
    order = np.argsort(known)
    number = order[np.searchsorted(known, np.concatenate(words), sorter=order)].astype(np.int32)
    counts = np.concatenate(counts)
    return number, np.concatenate(features), np.cumsum(counts) - counts, np.concatenate(owner)


def fit(texts: list[str], labels: list[str], seed: int = 3) -> LanguageModel:
    """Maximize the conditional likelihood of spliced sequences by adaptive gradient steps."""
    languages = sorted(set(labels))
    words, features, at, owner = _learned_words(texts, np.searchsorted(languages, labels))
    n_features = np.diff(np.append(at, len(features)))
    streams = [np.flatnonzero(owner == k) for k in range(len(languages))]
    usable = np.array([k for k, s in enumerate(streams) if len(s)])
    model = LanguageModel(languages, np.zeros((len(languages), 1 << FEATURE_BITS), np.float32),
                          np.zeros((len(languages), len(languages))))
    if not len(usable):
        return model
    rng = np.random.default_rng(seed)
    squares, change_squares = np.full(model.weights.shape, 1e-3, np.float32), np.full(model.change.shape, 1e-3)
    first = np.arange(BATCH + 1) * SEQUENCE
    for _ in range(STEPS):
        # Labels switch at random; each stretch reads on in a random place of its language.
        switch = rng.random((BATCH, SEQUENCE)) < SWITCH
        switch[:, 0] = True
        stretch = np.cumsum(switch) - 1
        label = usable[rng.integers(0, len(usable), stretch[-1] + 1)][stretch]
        sizes = np.array([len(s) for s in streams])[label]
        place = (rng.random(stretch[-1] + 1)[stretch] * sizes).astype(np.int64) + np.arange(len(stretch))
        items = np.empty(len(stretch), np.int64)
        for k in usable:
            items[label == k] = words[streams[k][place[label == k] % len(streams[k])]]

        distinct, which = np.unique(items, return_inverse=True)
        n = n_features[distinct]
        own = np.cumsum(n) - n
        used = features[np.repeat(at[distinct] - own, n) + np.arange(n.sum())]
        scores = np.stack([np.add.reduceat(w[used], own) for w in model.weights], 1)[which].astype(np.float64)
        chance = forward_backward(scores, first, model.change)
        truth = np.eye(len(languages))[label]
        inner = np.arange(len(label)) % SEQUENCE < SEQUENCE - 1
        # Expected transitions under the model, from neighbouring probabilities.
        pair = chance[inner][:, :, None] * np.exp(model.change) * chance[1:][inner[:-1]][:, None, :]
        pair /= pair.sum((1, 2), keepdims=True)
        seen = truth[inner].T @ truth[1:][inner[:-1]]
        slope = (seen - pair.sum(0)) / BATCH
        change_squares += slope**2
        model.change += 0.1 * slope / np.sqrt(change_squares)
        for k in range(len(languages)):
            error = np.bincount(which, (truth - chance)[:, k], len(distinct)) / BATCH
            slope = np.bincount(used, np.repeat(error, n), 1 << FEATURE_BITS).astype(np.float32)
            squares[k] += slope**2
            model.weights[k] += 0.1 * slope / np.sqrt(squares[k])
    return model


def train(docs: DataFrame, per_language: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Fit on the ``text`` and ``lang`` of a fixed sample: ``per_language`` documents of each language.

    Rows with a null text or lang are passed over.
    """
    # The ids are chosen before any text is read.
    place = F.row_number().over(W.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = stored(docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang")
                    .withColumn("place", place).where(F.col("place") <= per_language).select("doc_id").distinct(), "sample")
    rows = (docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
            .join(F.broadcast(chosen), "doc_id", "left_semi").orderBy("doc_id", "lang").collect())
    return fit([r["text"] for r in rows], [r["lang"] for r in rows])


def _predict(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model.value
        for part in text_slices(batches, "_text", 4_000_000):
            found = letter_runs(part["_text"])
            share = np.zeros((part.num_rows, max(1, len(m.languages))))
            full = np.flatnonzero(found.counts())
            if len(full) and m.languages:
                hashes = run_hashes(_BYTE_VALUES[found.data], found.start, found.end)
                _, sample, word = np.unique(hashes, return_index=True, return_inverse=True)
                scores = m.emissions(found.data, found.start[sample], found.end[sample])[word]
                chance = forward_backward(scores, found.first[np.append(full, part.num_rows)], m.change.astype(np.float32))
                share[full] = np.add.reduceat(chance, found.first[full], dtype=np.float64) / found.counts()[full, None]
            best = share.argmax(1)
            letters = pc.fill_null(pc.match_substring_regex(part["_text"], r"\p{L}"), False).to_numpy(zero_copy_only=False)
            known = letters & (share.max(1) > 0)
            languages = np.array([*m.languages, UNDETERMINED], object)
            yield pa.RecordBatch.from_arrays([
                *[part[c] for c in part.schema.names if c != "_text"],
                pa.array(languages[np.where(known, best, len(m.languages))], pa.string()),
                pa.array(np.where(known, np.minimum(share.max(1), 1), 0.0))],
                [*[c for c in part.schema.names if c != "_text"], "lang_pred", "score"])
    return run


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """One row per document: the columns ``keep`` (or ``doc_id``), ``lang_pred`` and ``score``.

    Only ``text`` is looked at.

    ``score`` is the mean probability of the language over the words of the whole text. A text
    that is null or has no letter is ``UNDETERMINED`` with score 0. Rows may repeat.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    keep = keep or ["doc_id"]
    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return (docs.select(*keep, F.col("text").alias("_text"))
            .mapInArrow(_predict(shared), f"{kinds}, lang_pred string, score double"))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fixed quarter of documents that a model never learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))
