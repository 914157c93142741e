"""Languages of the words in code-switched text, by a linear-chain random field.

Each word is scored for every language by its affixes, its n-grams and, if the
training texts hold it, by itself.  Learned transitions tie neighbouring words
together, and forward and backward passes over the whole text give every word
its probability of belonging to each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from transitlake.llm.tables import text_slices

UNDETERMINED = "und"
GRAMS = 1 << 15
"""Weights that affixes and n-grams share by their hash."""

GRAM_BYTES = (2, 3, 4)
SAMPLE_ROWS, SAMPLE_CHARS = 2048, 1500
"""The field is fitted on stretches of at most so many characters from so many documents."""

STEPS, BATCH_TEXTS, TEXT_WORDS, PIECE_WORDS, RATE = 250, 48, 64, 16, 0.15
CHUNK_WORDS = 256


@dataclass
class Vocabulary:
    """Distinct words as features.  Word k has rows ``first[k]`` to ``first[k + 1]`` of
    ``grams``, which number the n-grams that start at each of its bytes; those that begin
    or end with the blank around the word are its affixes."""

    grams: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> Vocabulary:
        words = words.cast(pa.large_binary())
        offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
        inside = np.ones(offsets[-1] - offsets[0] + len(words) + max(GRAM_BYTES), bool)
        blanks = offsets - offsets[0] + np.arange(len(words) + 1)
        inside[blanks] = False
        inside[blanks[-1]:] = False
        text = np.full(len(inside), 0x20, np.uint32)
        text[inside] = np.frombuffer(words.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        size, blank_count = int(blanks[-1]), np.append(0, np.cumsum(~inside))
        grams = np.zeros((size, len(GRAM_BYTES)), np.int32)
        for column, width in enumerate(GRAM_BYTES):
            hashed = np.full(size, width, np.uint32)
            for k in range(width):
                hashed = hashed * np.uint32(0x01000193) ^ text[k:k + size]
            hashed = (hashed ^ hashed >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
            across = blank_count[width - 1:width - 1 + size] > blank_count[1:1 + size]
            grams[:, column] = np.where(across, GRAMS, hashed >> np.uint32(17))
        return cls(grams, blanks)

    def rows(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The gram rows of some words, end to end, and where each word's begin."""
        sizes = self.first[words + 1] - self.first[words]
        begin = np.cumsum(sizes) - sizes
        return np.arange(sizes.sum()) + np.repeat(self.first[words] - begin, sizes), begin


@dataclass
class LanguageField:
    """Weights of n-grams, of known words (the last row is for all others), of a switch from
    one language to another and of the first word's language."""

    languages: list[str]
    known: pa.Array
    grams: np.ndarray
    words: np.ndarray
    switch: np.ndarray
    begin: np.ndarray

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Each distinct word's score for every language; zero without a letter."""
        vocabulary = Vocabulary.of(words)
        if not len(words):
            return np.zeros((0, len(self.languages)))
        scores = sum(self.grams[column] for column in vocabulary.grams.T)
        scores = np.add.reduceat(scores, vocabulary.first[:-1], axis=0)
        place = pc.fill_null(pc.index_in(words, value_set=self.known), len(self.known)).to_numpy()
        return scores + self.words[place]


def messages(scores: np.ndarray, starts: np.ndarray, switch: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the words up to each word, and those behind it, say about its language.

    The product of both is proportional to the word's probability of each
    language.  ``starts`` are the first words of the texts, at which the chain begins anew.
    The words are cut into chunks that are passed over side by side; the chunks' own
    products link them, so the result is exact for texts of any length."""
    n, size = scores.shape
    width = -(-max(n, 1) // CHUNK_WORDS)
    local = np.ones((width * CHUNK_WORDS, size))
    local[:n] = np.exp(scores - scores.max(1, keepdims=True))
    new = np.zeros(len(local), bool)
    new[starts] = True
    new[n:] = True
    local = local.reshape(width, CHUNK_WORDS, size).swapaxes(0, 1)
    new = new.reshape(width, CHUNK_WORDS).T[:, :, None]
    move, begin = np.exp(switch), np.exp(begin - begin.max())

    def forward(state: np.ndarray, step: int) -> np.ndarray:
        """States (chunks, ..., languages) after one more word."""
        fresh = new[step] if state.ndim == 2 else new[step][:, None]
        state = np.where(fresh, state.sum(-1, keepdims=True) * begin, state @ move)
        return state * (local[step] if state.ndim == 2 else local[step][:, None])

    through = np.broadcast_to(np.eye(size), (width, size, size))
    for step in range(CHUNK_WORDS):
        through = forward(through, step)
        through = through / through.sum((1, 2), keepdims=True)
    ahead, behind = np.ones((width, size)), np.ones((width, size))
    for k in range(1, width):
        ahead[k] = ahead[k - 1] @ through[k - 1]
        ahead[k] /= ahead[k].sum()
        behind[-1 - k] = through[-k] @ behind[-k]
        behind[-1 - k] /= behind[-1 - k].sum()
    upto, after = np.empty_like(local), np.empty_like(local)
    for step in range(CHUNK_WORDS):
        ahead = forward(ahead, step)
        ahead /= ahead.sum(1, keepdims=True)
        upto[step] = ahead
    for step in range(CHUNK_WORDS - 1, -1, -1):
        after[step] = behind
        behind = behind * local[step]
        behind = np.where(new[step], behind @ begin[:, None], behind @ move.T)
        behind /= behind.sum(1, keepdims=True)
    return tuple(side.swapaxes(0, 1).reshape(-1, size)[:n] for side in (upto, after))


def shares(values: np.ndarray) -> np.ndarray:
    """Each row divided by its sum."""
    return values / values.sum(1, keepdims=True)


def fit_field(texts: list[str], languages: list[str]) -> LanguageField:
    """Learn the weights from texts in one language each.

    Words of several texts are spliced into code-switched sequences, so that the
    transitions are learned along with the rest, by stochastic gradient ascent on
    the likelihood of the words' languages."""
    names = sorted(set(languages))
    split = [text.lower().encode().split() for text in texts]
    flat = pa.array([word for words in split for word in words], pa.binary()).dictionary_encode()
    place, vocabulary = flat.indices.to_numpy(), Vocabulary.of(flat.dictionary)
    count = np.bincount(place, minlength=len(flat.dictionary))
    kept = np.flatnonzero(count > 1)
    known = np.full(len(count), len(kept))
    known[kept] = np.arange(len(kept))
    size = len(names)
    field = LanguageField(names, flat.dictionary.take(pa.array(kept)), np.zeros((GRAMS + 1, size)),
                          np.zeros((len(kept) + 1, size)), np.zeros((size, size)), np.zeros(size))
    weights = [field.grams, field.words, field.switch, field.begin]
    squares = [np.full_like(w, 1e-6) for w in weights]
    ends = np.cumsum([len(words) for words in split])
    texts_of = [np.array([k for k, language in enumerate(languages) if language == name and split[k]], np.int64)
                for name in names]
    if size < 2 or not all(map(len, texts_of)):
        return field
    rng = np.random.default_rng(11)
    for _ in range(STEPS):
        pieces = BATCH_TEXTS * TEXT_WORDS // PIECE_WORDS
        tongue = rng.integers(0, size, pieces)
        text = np.array([texts_of[k][rng.integers(len(texts_of[k]))] for k in tongue])
        length = np.array([len(split[k]) for k in text])
        at = ends[text] - length + rng.integers(0, np.maximum(length - PIECE_WORDS, 0) + 1)
        rows = np.minimum(at[:, None] + np.arange(PIECE_WORDS), ends[text][:, None] - 1)
        used, word = np.unique(place[rows].ravel(), return_inverse=True)
        truth = np.eye(size)[np.repeat(tongue, PIECE_WORDS)]
        gram_rows, begin = vocabulary.rows(used)
        grams = vocabulary.grams[gram_rows]
        scores = np.add.reduceat(field.grams[grams].sum(1), begin, axis=0) + field.words[known[used]]
        starts = np.arange(0, len(word), TEXT_WORDS)
        upto, after = messages(scores[word], starts, field.switch, field.begin)
        chance = shares(upto * after)
        error = np.zeros((len(used), size))
        np.add.at(error, word, truth - chance)
        inner = np.setdiff1d(np.arange(1, len(word)), starts)
        found = [np.zeros_like(w) for w in weights]
        of_rows = np.repeat(error, np.diff(np.append(begin, len(gram_rows))), axis=0)
        for column in grams.T:
            for k in range(size):
                found[0][:, k] += np.bincount(column, of_rows[:, k], GRAMS + 1)
        np.add.at(found[1], known[used], error)
        local = np.exp(scores - scores.max(1, keepdims=True))[word[inner]] * after[inner]
        both = upto[inner - 1][:, :, None] * np.exp(field.switch) * local[:, None]
        both /= both.sum((1, 2), keepdims=True)
        found[2] += truth[inner - 1].T @ truth[inner] - both.sum(0)
        found[3] += (truth - chance)[starts].sum(0)
        found[0][-1] = found[1][-1] = 0
        for weight, gradient, square in zip(weights, found, squares, strict=True):
            square += gradient**2
            weight += RATE * gradient / np.sqrt(square)
    return field


def training_texts(docs: DataFrame) -> tuple[list[str], list[str]]:
    """Stretches of at most SAMPLE_ROWS documents with a language, evenly over the languages.

    Documents whose crc32(doc_id as text) mod 3 is 1 stay held out."""
    known = docs.where("text IS NOT NULL AND lang IS NOT NULL AND crc32(string(doc_id)) % 3 <> 1")
    sizes = known.groupBy("lang").agg(F.count("*").alias("total"))
    wanted = SAMPLE_ROWS / max(sizes.count(), 1)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 31)) / (1 << 31)
    chosen = (known.select("doc_id", "lang").join(sizes, "lang").where(draw < wanted / F.col("total"))
              .select("doc_id").distinct().orderBy(draw, "doc_id").limit(SAMPLE_ROWS))
    spare = F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1
    at = F.pmod(F.xxhash64(F.lit("stretch"), "doc_id"), spare).cast("int") + 1
    stretches = known.join(F.broadcast(chosen), "doc_id").select(
        "doc_id", F.substring("text", at, F.lit(SAMPLE_CHARS)).alias("text"), "lang")
    rows = stretches.orderBy("doc_id", "text", "lang").limit(SAMPLE_ROWS).toPandas()
    return rows["text"].tolist(), rows["lang"].tolist()


def identify_languages(docs: DataFrame, field: LanguageField, keep: list[str]) -> DataFrame:
    """Label every word of every whole text with its language.

    ``docs`` has text; ``keep`` names the columns to return.  Adds ``_lang``, the
    language with the largest expected share of the words, ``_score``, that share,
    and ``_parts``, the stretches of words in one language as (start, words, lang).
    Words without a letter go with their neighbours and have no say in the share.
    A text that is null or has no letter is undetermined, with score 0 and no parts."""
    part_type = pa.list_(pa.struct([("start", pa.int64()), ("words", pa.int64()), ("lang", pa.string())]))
    names = np.array([*field.languages, UNDETERMINED], object)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "_text", 1 << 20):
                split = [(text or "").lower().encode().split() for text in part.column("_text").to_pylist()]
                sizes = np.array([len(words) for words in split])
                flat = pa.array([word for words in split for word in words], pa.binary()).dictionary_encode()
                place = flat.indices.to_numpy()
                lettered = pc.match_substring_regex(flat.dictionary.cast(pa.string()), r"\p{L}").to_numpy(zero_copy_only=False)
                scores = field.word_scores(flat.dictionary) * lettered[:, None]
                ends = np.cumsum(sizes)
                starts = ends - sizes
                total = np.zeros((len(sizes), len(field.languages)))
                best = np.zeros(len(place), np.int64)
                if field.languages and len(place):
                    upto, after = messages(scores[place], starts[sizes > 0], field.switch, field.begin)
                    chance = shares(upto * after)
                    best = chance.argmax(1)
                    total[sizes > 0] = np.add.reduceat(chance * lettered[place][:, None], starts[sizes > 0], axis=0)
                votes = total.sum(1)
                top = np.where(votes > 0, total.argmax(1) if field.languages else 0, len(field.languages))
                score = np.where(votes > 0, total.max(1, initial=0) / np.maximum(votes, 1e-300), 0.0)
                text = np.repeat(np.arange(len(sizes)), sizes)
                new = np.ones(len(place), bool)
                new[1:] = (best[1:] != best[:-1]) | (text[1:] != text[:-1])
                begin = np.flatnonzero(new)
                length = np.diff(np.append(begin, len(place)))
                shown = votes[text[begin]] > 0
                begin, length = begin[shown], length[shown]
                parts = pa.StructArray.from_arrays(
                    [pa.array(begin - starts[text[begin]]), pa.array(length), pa.array(names[best[begin]], pa.string())],
                    fields=list(part_type.value_type))
                offsets = np.searchsorted(text[begin], np.arange(len(sizes) + 1)).astype(np.int32)
                yield pa.record_batch([part.column("_kept"), pa.array(names[top], pa.string()), pa.array(score),
                                       pa.ListArray.from_arrays(pa.array(offsets), parts, type=part_type)],
                                      names=["_kept", "_lang", "_score", "_parts"])

    rows = docs.select(F.struct(*keep).alias("_kept"), F.col("text").alias("_text"))
    found = StructType.fromDDL("_lang string, _score double, _parts array<struct<start:long,words:long,lang:string>>")
    return rows.mapInArrow(label, StructType([rows.schema["_kept"], *found])).select("_kept.*", "_lang", "_score", "_parts")


def document_languages(spark, sf_dir: str) -> DataFrame:
    """The language of every text in the ``documents`` table, learned from its ``lang`` column."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return identify_languages(docs, fit_field(*training_texts(docs)), ["doc_id"]).select(
        "doc_id", F.coalesce(F.expr("crc32(string(doc_id)) % 3 = 1"), F.lit(False)).alias("held_out"),
        F.col("_lang").alias("lang_pred"), F.col("_score").alias("score"))
