"""Toxicity of texts by compression distance.

Two zstandard dictionaries stand for the two kinds of text: one is trained on ordinary passages,
the other also holds the words that toxic texts use far more often than chance allows. A window
that the second dictionary makes shorter than the first speaks for toxicity. Each word is one
symbol of eight bytes, so that only whole words match. Windows overlap by half, so that each word
is weighed twice. The strongest place of a text decides, and a logistic curve fitted on other
texts turns it into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm import textarrays as ta
from retentio.llm.language import held_out
from retentio.llm.stored import stored

#: Labelled documents to learn from, of each kind; a seeded hash of the id picks them.
TRAINING_DOCUMENTS = 4000
#: Words of a window; the next one starts half a window later.
WINDOW = 32
#: Bytes of the ordinary dictionary, and passages that it is trained on.
DICTIONARY_BYTES, PASSAGES = 64 << 10, 30_000
#: How unlikely a telling word's share of toxic texts is by chance, as a negative natural logarithm.
LEAST_SURPRISE = 8.0
#: The most telling words that fit into the toxic dictionary's own part.
TOXIC_WORDS = 1000
#: Score from which a text counts as toxic.
THRESHOLD = 0.3

_NOT_WORD = r"[^0-9a-z\x{80}-\x{10FFFF}]+"


def _windows(texts: ta.Texts) -> tuple[bytes, np.ndarray, np.ndarray]:
    """All words as eight-byte symbols, first byte and length of every window in them, and its text."""
    starts, ends, before = texts.words()
    half, counts = WINDOW // 2, np.diff(before)
    # One window starts half a window before the text, so that its first words count twice too.
    windows = np.where(counts > 0, -(-counts // half) + 1, 0)
    owner = ta.segment_ids(windows)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows) - 1
    first = before[:-1][owner] + np.maximum(step * half, 0)
    last = np.minimum(before[:-1][owner] + step * half + WINDOW, before[1:][owner])
    return texts.word_hashes(starts, ends).tobytes(), np.stack([first, last - first], axis=1).astype(np.uint64) * np.uint64(8), owner


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of the texts, as symbols."""
    for batch in batches:
        for texts in ta.slices(pc.utf8_lower(batch.column("text"))):
            symbols, ranges, _ = _windows(texts)
            yield pa.RecordBatch.from_arrays([pa.array([symbols[a : a + n] for a, n in ranges.tolist()], pa.binary())], names=["passage"])


def _symbols(words: list[str]) -> bytes:
    """The given words as symbols, in order."""
    return b"".join(t.word_hashes(*t.words()[:2]).tobytes() for t in ta.slices(pa.array(words, pa.string())))


class ToxicityModel:
    """Both dictionaries, and the logistic curve from evidence to probability."""

    def __init__(self, ordinary: bytes, toxic: bytes, offset: float = 0.0, slope: float = 0.0):
        self.ordinary, self.toxic, self.offset, self.slope = ordinary, toxic, offset, slope

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_compressors"}

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for content in (self.ordinary, self.ordinary + self.toxic):
            # A full search: a match that is overlooked by chance would look like evidence.
            search = {"hash_log": 16, "chain_log": 16, "search_log": 6, "min_match": 6, "strategy": zstandard.STRATEGY_BTOPT}
            settings = zstandard.ZstdCompressionParameters(window_log=17, write_content_size=False, write_dict_id=False, **search)
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=settings)
            made.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings))
        return made

    def evidence(self, column: pa.Array) -> np.ndarray:
        """Bytes saved by the toxic dictionary at each text's strongest place; 0 for texts without words."""
        out = np.zeros(len(column))
        for texts in ta.slices(pc.utf8_lower(column)):
            symbols, ranges, owner = _windows(texts)
            if len(owner):
                windows = zstandard.BufferWithSegments(symbols, ranges.tobytes())
                plain, toxic = (np.fromiter(map(len, c.multi_compress_to_buffer(windows, threads=1)), np.int64, len(owner)) for c in self._compressors)
                saved = plain - toxic
                both = saved[1:] + saved[:-1]
                same = owner[1:] == owner[:-1]
                np.maximum.at(out, texts.row + owner[1:][same], both[same])
        return out

    def score(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.offset + self.slope * self.evidence(column))))


def _fit_curve(evidence: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> tuple[float, float]:
    """Logistic curve through counts of toxic and ordinary texts by evidence; it never falls."""
    total, x = toxic + ordinary, np.stack([np.ones(len(evidence)), evidence], axis=1)
    # Half a text of each kind beside the counts keeps the rate off 0 and 1.
    weights = np.array([math.log((toxic.sum() + 0.5) / (ordinary.sum() + 0.5)), 0.0])
    base = weights[0]
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (toxic - total * p) - 1e-3 * (weights - [base, 0])
        step = np.linalg.solve((x * (total * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope)
        weights = weights + step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-9:
            break
    return (float(weights[0]), float(weights[1])) if weights[1] > 0 else (base, 0.0)


def _telling_words(sample: DataFrame) -> list[str]:
    """Words typical of toxic texts, the most telling last.

    Near copies count as one text: they nearly always share their smallest hashed word triple.
    """
    words = F.filter(F.split(F.lower("text"), _NOT_WORD), lambda w: w != "")
    texts = sample.select("toxic", words.alias("words"))
    triples = F.arrays_zip("words", F.expr("slice(words, 2, size(words))").alias("second"), F.expr("slice(words, 3, size(words))").alias("third"))
    texts = texts.select("toxic", "words", F.array_min(F.transform(triples, lambda t: F.xxhash64(t))).alias("family"))
    sizes = dict(texts.groupBy("toxic").agg(F.count_distinct("family")).collect())
    once = texts.select("toxic", "family", F.explode("words").alias("word")).distinct()
    counts = once.groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count("*").alias("all"))
    expected = F.col("all") * (sizes.get(1, 0) / max(sum(sizes.values()), 1))
    surprise = F.col("toxic") * F.ln(F.col("toxic") / expected) - F.col("toxic") + expected
    telling = counts.where("toxic > 0").withColumn("surprise", surprise).where((F.col("toxic") > expected) & (F.col("surprise") >= LEAST_SURPRISE))
    return [r[0] for r in reversed(telling.orderBy(F.desc("surprise"), "word").limit(TOXIC_WORDS).collect())]


def _ordinary_dictionary(sample: DataFrame) -> bytes:
    passages = sample.where("toxic = 0").select("text").mapInArrow(_passages, "passage binary")
    chosen = [bytes(r[0]) for r in passages.orderBy(F.xxhash64("passage"), "passage").limit(PASSAGES).collect()]
    if sum(map(len, chosen)) <= DICTIONARY_BYTES * 10:
        return b"".join(chosen)[:DICTIONARY_BYTES]  # too little text to choose from
    return zstandard.train_dictionary(DICTIONARY_BYTES, chosen).as_bytes()


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic", most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn from the documents that ``labels`` marks with 1 (toxic) or 0.

    About ``most`` documents of each kind are read, so the model and its sample are bounded. A
    third of them only fits the curve. Rows without id, text or label are left out; a document
    with both labels counts as toxic; texts that occur several times count once.
    """
    marks = labels.select(F.col(doc_id).alias("id"), F.col(toxic).cast("int").alias("toxic")).where("id is not null and toxic in (0, 1)")
    marks = marks.groupBy("id").agg(F.max("toxic").alias("toxic"))
    found = dict(marks.groupBy("toxic").count().collect())
    draw = F.pmod(F.xxhash64("id", F.lit("toxicity")), F.lit(1 << 30)) / (1 << 30)
    share = F.when(F.col("toxic") == 1, most / max(found.get(1, 0), 1)).otherwise(most / max(found.get(0, 0), 1))
    picked = F.broadcast(marks.where(draw < share))
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where("text is not null").join(picked, "id")
    sample = stored(rows.groupBy("toxic", F.xxhash64("text").alias("id")).agg(F.first("text").alias("text")))
    fits_curve = F.pmod(F.shiftright("id", 20), F.lit(3)) == 0
    learnt = sample.where(~fits_curve)
    model = ToxicityModel(_ordinary_dictionary(learnt), _symbols(_telling_words(learnt)))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    evidence = F.pandas_udf(lambda values: pd.Series(shared.value.evidence(pa.array(values, pa.string(), from_pandas=True))), "double")
    counts = sample.where(fits_curve).select("toxic", evidence("text").alias("evidence")).groupBy("evidence").agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).collect()
    model.offset, model.slope = _fit_curve(*(np.array([float(r[i]) for r in counts]) for i in range(3)))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) to each row, from its whole text.

    Null, empty and wordless texts get the score of a text without any evidence. A column of this
    name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    score = F.pandas_udf(lambda values: pd.Series(shared.value.score(pa.array(values, pa.string(), from_pandas=True))), "double")
    return docs.withColumn("toxicity", score(F.col(text)))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, by a model of the labels of the other three quarters."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out()))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    score = F.col("toxicity")
    return scored.select("doc_id", held_out().alias("held_out"), score.alias("score"), (score >= THRESHOLD).cast("int").alias("predicted"))
