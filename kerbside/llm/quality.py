"""Score document quality with a byte-level convolutional network over the full text."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm import byte_network
from kerbside.llm.buffers import flatten, slice_batches
from kerbside.llm.byte_network import ByteNetwork, Scorer
from kerbside.llm.corpus import select_texts, bounded_sample, sanitise_text

MIN_QUALITY_SCORE = 0.5

_EXCERPTS = 16


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the held-out test split, a deterministic third of the ids."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    sample_size: int = 4096,
    sample_text_bytes: int = 8192,
    steps: int = 400,
    seed: int = 0,
) -> ByteNetwork:
    """Train a classifier to predict ``labels.quality`` (0 or 1) from document text alone.

    Training uses at most ``sample_size`` documents, sampled by id hash. Documents longer than
    ``sample_text_bytes`` are reduced to evenly spaced excerpts, so the sample is capped at
    ``sample_size * sample_text_bytes`` bytes (32 MiB by default).

    Labels that are null, are not 0 or 1, or have no matching document are ignored. Rows are
    deduplicated by id, keeping the minimum label and the lexicographically greatest text.
    """
    doc_labels = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.min("quality").alias("quality"))
    sampled_labels = bounded_sample(
        doc_labels.join(documents.select("doc_id"), "doc_id", "semi"), sample_size
    )
    examples = (
        select_texts(documents)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(
            F.max(
                _sample_excerpts(F.col("text").cast("binary"), sample_text_bytes)
            ).alias("text")
        )
    )
    rows = sorted(examples.collect(), key=lambda row: row.doc_id)
    texts = [bytes(row.text) for row in rows]
    targets = [row.quality for row in rows]
    return byte_network.train(texts, targets, steps, seed)


def quality_score(model: ByteNetwork, text_col: str = "text") -> Column:
    """Return the probability that the text is high quality, scored without truncation.

    Rows are scored independently, so identical texts get the same score. Null and empty texts are
    scored as one chunk of padding. Only ``text_col`` is read, and empty input returns no rows.
    """

    @F.arrow_udf("double")
    def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(model)
        for batch in batches:
            parts = slice_batches([pa.record_batch({"text": batch})], "text")
            scores = [scorer.probabilities(*flatten(part["text"])) for part in parts]
            yield pa.chunked_array(scores, pa.float64()).combine_chunks()

    return score_udf(sanitise_text(text_col))


def filter_by_quality(documents: DataFrame, model: ByteNetwork) -> DataFrame:
    """Return the rows whose `quality_score` is at least `MIN_QUALITY_SCORE`, unchanged."""
    return documents.filter(quality_score(model) >= MIN_QUALITY_SCORE)


def _sample_excerpts(content: Column, max_bytes: int) -> Column:
    """Return ``content`` if it fits in ``max_bytes``, otherwise evenly spaced excerpts that do."""
    size = F.length(content)
    width = max_bytes // _EXCERPTS
    starts = [
        ((size - width) * (n / (_EXCERPTS - 1))).cast("int") for n in range(_EXCERPTS)
    ]
    excerpts = [F.substring(content, start + 1, width) for start in starts]
    return F.when(size <= max_bytes, content).otherwise(F.concat(*excerpts))
