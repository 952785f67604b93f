"""Language identification with a byte-level bidirectional gated recurrent network.

As in Kocmi and Bojar, "LanideNN" (2017), a text is split into consecutive windows, and the network
labels every position using its left and right context. A document's probabilities are averaged over
all of its bytes, without truncation.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtbook.llm.batches import (
    encode_utf8,
    enumerate_groups,
    counts_to_offsets,
    iter_batch_slices,
)
from courtbook.llm.optimiser import minimise
from courtbook.llm.recurrent import PADDING, ByteTagger
from courtbook.llm.rows import pack_columns, unpack_columns

UNDETERMINED = "und"
_LETTER = r"\p{L}"
_WINDOWS_PER_BATCH = 1024


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Sample size limits, network size and training hyperparameters.

    The sample takes one excerpt at a random offset from each selected document, with at most
    ``documents_per_language`` per language and ``max_documents`` in total. The defaults suit a
    handful of languages; increase ``hidden`` and ``steps`` for many or closely related languages.
    """

    documents_per_language: int = 1000
    max_documents: int = 50_000
    excerpt_characters: int = 1024
    window_bytes: int = 64
    hidden: int = 8
    steps: int = 200
    batch_windows: int = 64
    learning_rate: float = 0.04
    seed: int = 0


class LanguageModel(NamedTuple):
    languages: list[str]
    network: ByteTagger
    window_bytes: int

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's language probabilities, averaged over its bytes."""
        data, offsets = _concat_texts(texts)
        lengths = np.diff(offsets)
        text_idx, window_idx = enumerate_groups(-(-lengths // self.window_bytes))
        starts = offsets[text_idx] + window_idx * self.window_bytes
        ends = offsets[text_idx + 1]
        sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(text_idx), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            windows = _extract_windows(
                data, starts[batch], ends[batch], self.window_bytes
            )
            window_sums = self.network.probabilities(windows).sum(axis=0).T
            np.add.at(sums, text_idx[batch], window_sums.astype(np.float64))
        return np.minimum(sums / np.maximum(lengths, 1)[:, None], 1)


def fit_language_model(
    labelled_df: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, with a uniform prior over languages.

    Rows with a null language or no letters are skipped. If no rows remain, the model has no
    languages. The sample depends only on the rows and the seed, not on partitioning.
    """
    sample = _sample_excerpts(labelled_df, config).toArrow()
    languages, counts = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_counts=True
    )
    rng = np.random.default_rng(config.seed)
    network = ByteTagger.initial(config.hidden, len(languages), rng)
    data, offsets = _concat_texts(encode_utf8(sample["excerpt"]))
    language_offsets = offsets[counts_to_offsets(counts)]

    def compute_gradients() -> ByteTagger:
        labels = rng.integers(len(languages), size=config.batch_windows)
        starts = rng.integers(language_offsets[labels], language_offsets[labels + 1])
        ends = offsets[np.searchsorted(offsets, starts, side="right")]
        return network.gradients(
            _extract_windows(data, starts, ends, config.window_bytes), labels
        )

    if len(languages) > 1:
        minimise(network, compute_gradients, config.steps, config.learning_rate)
    return LanguageModel(languages.tolist(), network, config.window_bytes)


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of each full ``text`` as ``lang_pred``, with its ``score``.

    Predictions use only the text, and ties go to the first language in sort order. A text that is
    null or has no letters gets 'und' and a score of 0, as do all texts if the model has no
    languages. Each input row is returned once, and duplicate rows get the same prediction.
    Empty input yields empty output, and new columns overwrite input columns of the same name.
    """
    predictions_df = _with_prediction(docs_df, model)
    return unpack_columns(
        predictions_df, lang_pred=F.col("guess.language"), score=F.col("guess.score")
    )


def drop_unidentified(
    docs_df: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Drop rows with no identified language or a score below ``min_score``, adding no columns."""
    is_confident = (F.col("guess.language") != UNDETERMINED) & (
        F.col("guess.score") >= min_score
    )
    return unpack_columns(_with_prediction(docs_df, model).filter(is_confident))


def _sample_excerpts(
    labelled_df: DataFrame, config: LanguageTrainingConfig
) -> DataFrame:
    text_hash = F.xxhash64(F.lit(config.seed), "text")
    num_offsets = F.greatest(F.length("text") - config.excerpt_characters + 1, F.lit(1))
    start = (F.pmod(text_hash, num_offsets) + 1).cast("int")
    valid_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
    )
    hashed_df = valid_df.select("lang", text_hash.alias("draw"), "text")
    # Sample by keeping the minimum hash per language and bucket. This needs only a plain
    # aggregation, and any number of duplicates of a text occupy just one bucket.
    bucket = F.pmod("draw", F.lit(config.documents_per_language)).alias("place")
    min_hashes_df = hashed_df.groupBy("lang", bucket).agg(F.min("draw").alias("draw"))
    sample_keys_df = F.broadcast(
        min_hashes_df.orderBy("place", "lang").limit(config.max_documents)
    )
    excerpt = F.min(F.substring("text", start, config.excerpt_characters)).alias(
        "excerpt"
    )
    sampled_df = (
        hashed_df.join(sample_keys_df, ["lang", "draw"], "semi")
        .groupBy("lang", "draw")
        .agg(excerpt)
    )
    return sampled_df.orderBy("lang", "draw").limit(config.max_documents)


def _with_prediction(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    def predict(texts: pa.Array) -> pa.Array:
        # Column 0 represents UNDETERMINED, and is the argmax only when all other scores are zero.
        scores = np.zeros((len(texts), 1 + len(model.languages)))
        if model.languages:
            for batch in iter_batch_slices(texts):
                scores[batch, 1:] = model.probabilities(encode_utf8(texts[batch]))
        labels = pa.array([UNDETERMINED, *model.languages]).take(scores.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, scores.max(axis=1)], ["language", "score"]
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    predict_udf = F.arrow_udf(
        predict, "language string, score double"
    ).asNondeterministic()
    return pack_columns(
        docs_df, guess=predict_udf(F.when(F.col("text").rlike(_LETTER), F.col("text")))
    )


def _concat_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(text) for text in texts], np.int64)
    return np.frombuffer(b"".join(texts), np.uint8), counts_to_offsets(lengths)


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Extract ``width`` bytes from each start offset, padding past the end of the text."""
    positions = starts + np.arange(width)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.int16(PADDING)
    )
