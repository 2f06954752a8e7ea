"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popflow.llm.text import text_blocks
from popflow.sources.tables import table_path

BUCKET_BITS = 15
GRAMS = (1, 2, 3)
TRAIN_DOCS = 4000  # about how many documents of each language the model learns from
UNKNOWN = "und"


def gram_buckets(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length: the bucket of every n-gram, and where each text's n-grams begin and end.

    Letters are folded to lower case where that is a fixed distance (ASCII and
    Latin-1); other characters count as they are.
    """
    chars = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "surrogatepass"), dtype=np.uint32).copy()
    leads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    bounds = leads[offsets]
    chars[((chars >= 65) & (chars <= 90)) | ((chars >= 0xC0) & (chars <= 0xDE) & (chars != 0xD7))] += 32
    for n in GRAMS:
        h = np.full(max(len(chars) - n + 1, 0), n, dtype=np.uint32)
        for k in range(n):
            h = (h ^ chars[k : k + len(h)]) * np.uint32(0x9E3779B1)
            h ^= h >> np.uint32(15)
        yield (h & np.uint32((1 << BUCKET_BITS) - 1)).astype(np.int64), np.stack([bounds[:-1], np.maximum(bounds[1:] - n + 1, bounds[:-1])])


def _count(languages: list[str]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), 1 << BUCKET_BITS), dtype=np.int64)
        for batch in batches:
            codes = pc.index_in(batch.column("lang"), pa.array(languages)).to_numpy(zero_copy_only=False)
            for begin, _, data, offsets in text_blocks(batch.column("text")):
                for buckets, spans in gram_buckets(data, offsets):
                    for i, (a, b) in enumerate(spans.T):
                        total[codes[begin + i]] += np.bincount(buckets[a:b], minlength=1 << BUCKET_BITS)
        lang, bucket = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(bucket), pa.array(total[lang, bucket])], ["code", "bucket", "n"])

    return count


def train(labelled: DataFrame, train_docs: int = TRAIN_DOCS) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probabilities by n-gram bucket, from ``doc_id, text, lang``.

    Of a language with more than ``train_docs`` documents about that many are
    used, chosen by a hash of the id.  Rows without text or language are left out.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return [], np.zeros((0, 1 << BUCKET_BITS), dtype=np.float32)
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, train_docs / sizes[lang]))])
    sample = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    counted = sample.select("text", "lang").mapInArrow(_count(languages), "code long, bucket long, n long")
    totals = counted.groupBy("code", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full((len(languages), 1 << BUCKET_BITS), 0.5)
    counts[totals["code"].to_numpy(), totals["bucket"].to_numpy()] += totals["n"].to_numpy()
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def _score(model):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights = model.value
        names = np.array([*languages, UNKNOWN], dtype=object)
        for batch in batches:
            column = batch.column("text")
            letters = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            best, likeliest = np.full(len(column), len(languages)), np.zeros(len(column))
            for begin, stop, data, offsets in text_blocks(column) if languages else ():
                sums, grams = np.zeros((len(languages), stop - begin)), np.zeros(stop - begin)
                for buckets, (a, b) in gram_buckets(data, offsets):
                    grams += b - a
                    for k, row in enumerate(weights):
                        running = np.concatenate([[0.0], np.cumsum(row[buckets], dtype=np.float64)])
                        sums[k] += running[np.minimum(b, len(buckets))] - running[np.minimum(a, len(buckets))]
                # N-grams overlap, so their evidence counts by the root of their number.
                sums /= np.sqrt(np.maximum(grams, 1))
                shares = np.exp(sums - sums.max(axis=0))
                best[begin:stop], likeliest[begin:stop] = sums.argmax(axis=0), 1 / shares.sum(axis=0)
            best[~letters], likeliest[~letters] = len(languages), 0.0
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(likeliest)], ["doc_id", "lang_pred", "score"])

    return score


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """``doc_id, lang_pred, score`` of every row, scored on its whole text.

    Null texts and texts without a letter are ``und`` with score 0, as is
    everything under a model that has learnt no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_score(shared), "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Language of every document, learnt from two thirds of the labelled ones."""
    docs = spark.read.parquet(table_path(location, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train(docs.where(~held_out))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
