"""Language identification by known words, with a fallback to shorter and shorter character n-grams.

A word seen often enough in training scores its log frequency in each language. An unseen word
is scored by its longest known character n-grams: five characters first, then four, down to one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm import textarrays as ta
from retentio.llm.stored import stored

#: Labelled documents to learn from, per language; a seeded hash of the text picks them.
TRAINING_DOCUMENTS = 4000
#: Known words, and known n-grams of each length, that the model keeps: the most frequent ones.
VOCABULARY = 100_000
LONGEST_GRAM = 5
#: Words whose evidence the score reflects, so that it doesn't grow with a text's length.
SCORED_WORDS = 10.0
#: Texts whose language is predicted at once.
PREDICTED_ROWS = 500
UNKNOWN = "und"


def _grams(texts: ta.Texts, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and word number of every ``size``-character piece of the given words."""
    first_bytes = np.append(np.flatnonzero((texts.data & 0xC0) != 0x80), len(texts.data))
    a, b = np.searchsorted(first_bytes, starts), np.searchsorted(first_bytes, ends)
    counts = np.maximum(b - a - size + 1, 0)
    words = ta.segment_ids(counts)
    at = a[words] + np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    return texts.range_hashes(sums, first_bytes[at], first_bytes[at + size]), words


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of words (size 0) and n-grams per language, summed over a slice of texts."""
    for batch in batches:
        languages = batch.column("lang").dictionary_encode()
        names, codes = languages.dictionary.to_pylist(), languages.indices.to_numpy()
        for texts in ta.slices(pc.utf8_lower(batch.column("text"))):
            starts, ends, before = texts.words()
            sums = texts.prefix_hashes()
            of_word = codes[texts.row + ta.segment_ids(np.diff(before))]
            for size in range(LONGEST_GRAM + 1):
                if size:
                    hashes, words = _grams(texts, sums, starts, ends, size)
                    lang = of_word[words]
                else:
                    hashes, lang = texts.range_hashes(sums, starts, ends), of_word
                for code, name in enumerate(names):
                    values, counts = np.unique(hashes[lang == code], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(values), pa.string()), pa.array(np.full(len(values), size, np.int32)), pa.array(values.view(np.int64)), pa.array(counts)],
                        names=["lang", "size", "hash", "n"],
                    )


class LanguageModel:
    """Log frequencies of known words and n-grams in each language."""

    def __init__(self, counts: pa.Table):
        self.languages = sorted(pc.unique(counts["lang"]).to_pylist())
        codes = pc.index_in(counts["lang"], pa.array(self.languages, pa.string())).to_numpy()
        sizes, numbers = counts["size"].to_numpy(), counts["n"].to_numpy()
        hashes = counts["hash"].to_numpy().view(np.uint64)
        self.tables = {}
        for size in range(LONGEST_GRAM + 1):
            own = sizes == size
            keys, rows = np.unique(hashes[own], return_inverse=True)
            smooth = np.full((len(keys), len(self.languages)), 0.5)
            smooth[rows, codes[own]] += numbers[own]
            self.tables[size] = keys, np.log(smooth / smooth.sum(axis=0)).astype(np.float32) if len(keys) else smooth

    def _known(self, size: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, scores = self.tables[size]
        if not len(keys):
            return np.zeros(len(hashes), bool), scores
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        return keys[at] == hashes, scores[at]

    def score_words(self, texts: ta.Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Evidence of each word for each language; a word with nothing known counts for none."""
        sums = texts.prefix_hashes()
        hashes = texts.range_hashes(sums, starts, ends)
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        starts, ends = starts[first], ends[first]
        known, found = self._known(0, hashes[first])
        scores = np.where(known[:, None], found, 0.0)
        pending = np.flatnonzero(~known)
        for size in range(LONGEST_GRAM, 0, -1):
            if not len(pending):
                break
            grams, words = _grams(texts, sums, starts[pending], ends[pending], size)
            known, found = self._known(size, grams)
            hits = np.bincount(words[known], minlength=len(pending))
            for k in range(len(self.languages)):
                total = np.bincount(words[known], found[known, k], minlength=len(pending))
                scores[pending, k] = np.where(hits > 0, total / np.maximum(hits, 1), 0.0)
            pending = pending[hits == 0]
        return scores[which]

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        lettered = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        best, share = np.zeros(len(column), np.int64), np.zeros(len(column))
        if self.languages:
            for texts in ta.slices(pc.utf8_lower(column)):
                starts, ends, before = texts.words()
                sums = np.zeros((len(starts) + 1, len(self.languages)))
                np.cumsum(self.score_words(texts, starts, ends), axis=0, out=sums[1:])
                total = sums[before[1:]] - sums[before[:-1]]
                total *= SCORED_WORDS / np.maximum(np.diff(before), SCORED_WORDS)[:, None]
                odds = np.exp(total - total.max(axis=1, keepdims=True))
                rows = slice(texts.row, texts.row + len(texts))
                best[rows], share[rows] = odds.argmax(axis=1), odds.max(axis=1) / odds.sum(axis=1)
        named = lettered & bool(self.languages)
        return [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, named, strict=True)], np.where(named, share, 0.0)


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", most: int = TRAINING_DOCUMENTS, vocabulary: int = VOCABULARY) -> LanguageModel:
    """Learn from labelled texts; rows without a text or label are left out.

    About ``most`` documents of each language are read, chosen by a hash of their text. The most
    frequent words and n-grams of these are kept, so the model's size is bounded.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).where("text is not null and lang is not null")
    shares = rows.groupBy("lang").count().withColumn("share", F.lit(most) / F.col("count")).drop("count")
    draw = F.pmod(F.xxhash64("text", F.lit("language")), F.lit(1 << 30)) / (1 << 30)
    picked = rows.join(shares, "lang").where(draw < F.col("share")).select("lang", "text")
    counts = picked.mapInArrow(_count, "lang string, size int, hash long, n long").groupBy("size", "hash", "lang")
    counts = stored(counts.agg(F.sum("n").alias("n")))
    top = []
    for size in range(LONGEST_GRAM + 1):
        part = counts.where(F.col("size") == size)
        top.append(part.orderBy(F.desc("n"), "hash", "lang").limit(vocabulary))
    frame = top[0]
    for part in top[1:]:
        frame = frame.unionByName(part)
    return LanguageModel(frame.toArrow())


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to each row.

    Texts that are null or without a letter get ``und`` and 0. Ties go to the first language
    by name. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(values: pa.Array) -> pa.Array:
        # A few texts at a time, so that a batch of long ones isn't copied whole.
        found = [shared.value.predict(values.slice(first, PREDICTED_ROWS)) for first in range(0, len(values), PREDICTED_ROWS)]
        names, scores = [name for part, _ in found for name in part], np.concatenate([part for _, part in found] or [np.zeros(0)])
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    # Marked so that a filter on the result doesn't run the model a second time, beside the first.
    out = docs.withColumn("lang_pred", predict.asNondeterministic()(F.col(text)))
    return out.withColumns({"score": F.col("lang_pred.score"), "lang_pred": F.col("lang_pred.lang_pred")})


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, by a checksum of the id, that training never sees."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, predicted from its text by a model of the other three quarters."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = train(docs.where(~held_out()))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
