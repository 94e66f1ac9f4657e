"""Language identification using averaged hashed subword embeddings and a linear softmax classifier."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    lit,
    shiftrightunsigned,
    size,
    xxhash64,
)

from cohortlens.functions.numbers import quantize
from cohortlens.llm.batches import (
    broadcast_with_code,
    decoded,
    make_sliced_udf,
    utf8_bytes,
)
from cohortlens.llm.expressions import pack_row, unpack_row
from cohortlens.llm.words import Alphabet, concat_ranges

UNDETERMINED = "und"
EXAMPLES_PER_LANGUAGE = 1_000
MAX_LANGUAGES = 256
MIN_CONFIDENCE = 0.6

_BLOCK = 1 << 16
_MAX_SUBWORD_LENGTH = 4
_BUCKET_BITS = 18
_EMBEDDING_DIM = 16
# Number of evenly spaced spans per training example, and number of subwords per span.
_STRETCHES, _STRETCH = 8, 128
_STEPS_PER_LANGUAGE = 250
_EXAMPLES_PER_STEP = 64
_SUBWORDS_PER_STEP = 24
_LEARNING_RATE = 0.5
_CALIBRATION_STRIDE = 5
# Sampling hashes are counted in log-scale bands, each with an upper bound at most 1/8 above the previous one.
_BAND_BITS = 4

_EXAMPLE_TYPE = pa.list_(pa.int32())
_PREDICTION_TYPE = pa.struct(
    [("lang_pred", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())]
)


def hash_subwords(text: str, alphabet: Alphabet) -> Iterator[np.ndarray]:
    """Yield, block by block, the hash buckets of each word's character 1- to 4-grams, including word boundary markers."""
    padded = f" {text} "
    for start in range(0, len(text) + 1, _BLOCK):
        codes = alphabet.codes(padded[start : start + _BLOCK + _MAX_SUBWORD_LENGTH - 1])
        is_letter = codes != 0
        ngrams = np.empty((len(codes), _MAX_SUBWORD_LENGTH), np.uint32)
        in_word = np.zeros(ngrams.shape, bool)
        in_word[:, 0], in_word[:-1, 1] = is_letter, is_letter[:-1] | is_letter[1:]
        in_word[:-2, 2], in_word[:-3, 3] = (
            is_letter[1:-1],
            is_letter[1:-2] & is_letter[2:-1],
        )
        hashes = np.ones(len(codes) + 1, np.uint32)
        for offset in range(_MAX_SUBWORD_LENGTH):
            hashes = (hashes[:-1] + codes[offset:]) * np.uint32(0x9E3779B1)
            ngrams[: len(hashes), offset] = hashes
        yield ngrams[:_BLOCK].compress(in_word[:_BLOCK].ravel()) >> (32 - _BUCKET_BITS)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier with a fixed size of about 17 MB.

    The logits of a text with ``n`` subwords are scaled by ``sharpness * n / (n + half_evidence)``, which lowers the
    confidence for short texts. A text is out of distribution if the fraction of its subwords ``seen`` in training
    is below ``min_familiarity``.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    seen: np.ndarray
    sharpness: float = 1.0
    half_evidence: float = 0.0
    min_familiarity: float = 0.0

    def predict(
        self, text: str, alphabet: Alphabet, min_confidence: float
    ) -> tuple[str, float, bool]:
        """Return the most likely language, its probability, and whether the prediction is rejected."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        logits, count, seen_ratio = self._evidence(hash_subwords(text, alphabet))
        probabilities = _softmax(
            logits * self.sharpness * count / (count + self.half_evidence)
        )
        score = float(probabilities.max())
        is_out_of_distribution = bool(seen_ratio < self.min_familiarity)
        return (
            self.languages[probabilities.argmax()],
            score,
            is_out_of_distribution or score < min_confidence,
        )

    def calibrated(
        self, examples: list[np.ndarray], labels: np.ndarray
    ) -> "LanguageModel":
        """Return a copy whose logit scaling minimizes log loss on full and truncated held-out examples."""
        lengths = (8, 16, 32, 64, _STRETCH, None)
        outputs = [
            self._evidence([example[:length]])
            for length in lengths
            for example in examples
        ]
        logits, counts, seen_ratios = map(np.array, zip(*outputs))
        # Label smoothing keeps the scale finite when every example is classified correctly.
        epsilon = 1 / (len(outputs) + 2)
        targets = np.eye(len(self.languages))[np.tile(labels, len(lengths))] * (
            1 - epsilon
        ) + epsilon / len(self.languages)

        def log_loss(params: tuple[float, float]) -> float:
            scale = params[0] * counts / (counts + params[1])
            return -np.sum(targets * np.log(_softmax(logits * scale[:, None]) + 1e-300))

        sharpness, half_evidence = min(
            product(np.geomspace(0.25, 16, 13), (0, 4, 8, 16, 32, 64)), key=log_loss
        )
        min_seen_ratio = np.quantile(seen_ratios[-len(examples) :], 0.01) / 2
        return replace(
            self,
            sharpness=sharpness,
            half_evidence=half_evidence,
            min_familiarity=min_seen_ratio,
        )

    def _evidence(
        self, blocks: Iterator[np.ndarray] | list[np.ndarray]
    ) -> tuple[np.ndarray, int, float]:
        embedding_sum = np.zeros(_EMBEDDING_DIM)
        count = 0
        n_seen = 0
        for buckets in blocks:
            buckets = buckets.astype(np.intp)
            embedding_sum += np.einsum("ij->j", self.embeddings.take(buckets, axis=0))
            count += len(buckets)
            n_seen += np.count_nonzero(self.seen.take(buckets))
        return embedding_sum / count @ self.weights, count, n_seen / count


def train_language_model(
    labelled_df: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
    seed: int = 0,
) -> LanguageModel:
    """Train a model with SGD on a bounded sample, holding out a fifth of the sample for calibration.

    The sample contains up to ``examples_per_language`` distinct texts for each of at most ``MAX_LANGUAGES``
    languages, and up to 4 KB of subwords per text. Sampling is based on text hashes, so it is independent of
    partitioning and duplicate rows. Rows with a null label or no letters are ignored; if no rows remain, the model
    has no languages.
    """
    languages, examples, labels = _sample_examples(
        labelled_df, text_col, lang_col, examples_per_language, seed
    )
    held_out = (
        _ranks_in_language(labels) % _CALIBRATION_STRIDE == _CALIBRATION_STRIDE - 1
    )

    def select_subset(mask: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        return [examples[index] for index in np.flatnonzero(mask)], labels[mask]

    model = _fit_sgd(languages, *select_subset(~held_out), np.random.default_rng(seed))
    return (
        model.calibrated(*select_subset(held_out if held_out.any() else ~held_out))
        if languages
        else model
    )


def identify_language(
    docs_df: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and a ``rejected`` flag to each document.

    A prediction is rejected if its score is below ``min_confidence`` or the text is out of distribution. Ties are
    broken alphabetically. Texts that are null or have no letters are labelled ``und`` with score 0 and rejected, as
    are all texts if the model has no languages.

    Each text is scored independently and in full, without a shuffle, so duplicate rows get identical results. Other
    columns pass through, but any named like an output column are overwritten. Empty input yields an empty result.
    """
    broadcast_model = broadcast_with_code(docs_df.sparkSession, model)
    alphabet = Alphabet("LM")
    predict_udf = make_sliced_udf(
        lambda texts: [
            broadcast_model.value.predict(text, alphabet, min_confidence)
            for text in decoded(texts)
        ],
        _PREDICTION_TYPE,
    )
    predictions_df = pack_row(docs_df, prediction=predict_udf(utf8_bytes(text_col)))
    return unpack_row(
        predictions_df,
        {name: col("prediction")[name] for name in _PREDICTION_TYPE.names},
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _sample_subword_spans(text: str, alphabet: Alphabet) -> np.ndarray:
    buckets = np.concatenate(list(hash_subwords(text, alphabet))).view(np.int32)
    if len(buckets) <= _STRETCHES * _STRETCH:
        return buckets
    starts = np.linspace(0, len(buckets) - _STRETCH, _STRETCHES).astype(np.int64)
    return buckets[concat_ranges(starts, np.full(_STRETCHES, _STRETCH))]


def _sample_examples(
    labelled_df: DataFrame,
    text_col: str,
    lang_col: str,
    examples_per_language: int,
    seed: int,
) -> tuple[tuple[str, ...], list[np.ndarray], np.ndarray]:
    """Return the languages, the sampled examples sorted by language, and each example's language index."""
    df = labelled_df.select(
        col(lang_col).cast("string").alias("lang"),
        col(text_col).cast("string").alias("text"),
    )
    df = df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    df = df.withColumn("draw", shiftrightunsigned(xxhash64("text", lit(seed)), 1))
    df = df.withColumn("band", quantize(col("draw").cast("double"), _BAND_BITS))
    alphabet = Alphabet("LM")
    spans_udf = make_sliced_udf(
        lambda texts: [
            _sample_subword_spans(text, alphabet) for text in decoded(texts)
        ],
        _EXAMPLE_TYPE,
    )
    sample = (
        df.join(broadcast(_find_cutoff_bands(df, examples_per_language)), "lang")
        .filter(col("band") <= col("last_band"))
        .dropDuplicates(["lang", "draw"])
        .select("lang", "draw", spans_udf(utf8_bytes("text")).alias("buckets"))
        .filter(size("buckets") > 0)
    )
    sample = sample.toArrow().sort_by([("lang", "ascending"), ("draw", "ascending")])
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    in_quota = _ranks_in_language(labels) < examples_per_language
    return (
        tuple(languages),
        [buckets.values.to_numpy() for buckets in sample["buckets"].filter(in_quota)],
        labels[in_quota],
    )


def _ranks_in_language(labels: np.ndarray) -> np.ndarray:
    return np.arange(len(labels)) - np.searchsorted(labels, labels)


def _find_cutoff_bands(df: DataFrame, examples_per_language: int) -> DataFrame:
    """Return the hash band in which each language reaches its sample quota.

    Ranking the hashes directly would shuffle all of a language's rows into a single task.
    """
    counts_df = df.groupBy("lang", "band").agg(count_distinct("draw").alias("count"))
    preceding_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy("band")
    ) - col("count")
    bands_df = counts_df.withColumn("before", preceding_count).filter(
        col("before") < examples_per_language
    )
    cutoffs = (
        bands_df.groupBy("lang")
        .agg(F.max("band").alias("last_band"))
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if cutoffs.num_rows > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} different labels.")
    return df.sparkSession.createDataFrame(cutoffs)


def _fit_sgd(
    languages: tuple[str, ...],
    examples: list[np.ndarray],
    labels: np.ndarray,
    rng: np.random.Generator,
) -> LanguageModel:
    """Fit with mini-batch SGD, sampling only a few subwords per example so the model also handles short texts."""
    embeddings = np.zeros((1 << _BUCKET_BITS, _EMBEDDING_DIM), np.float32)
    weights = rng.standard_normal((_EMBEDDING_DIM, len(languages)), np.float32)
    buckets = np.concatenate([np.zeros(0, np.int64), *examples])
    offsets = np.cumsum([0, *map(len, examples)])
    for learning_rate in np.linspace(
        _LEARNING_RATE, 0, _STEPS_PER_LANGUAGE * len(languages), dtype=np.float32
    ):
        batch = rng.integers(len(examples), size=(_EXAMPLES_PER_STEP, 1))
        inputs = buckets[
            rng.integers(
                offsets[batch], offsets[batch + 1], (len(batch), _SUBWORDS_PER_STEP)
            )
        ]
        hidden = embeddings[inputs].mean(axis=1)
        errors = _softmax(hidden @ weights) - (
            labels[batch] == np.arange(len(languages))
        )
        updates = np.repeat(
            errors @ weights.T * (learning_rate / _SUBWORDS_PER_STEP),
            _SUBWORDS_PER_STEP,
            axis=0,
        )
        flat_indices = inputs.reshape(-1, 1) * _EMBEDDING_DIM + np.arange(
            _EMBEDDING_DIM
        )
        np.subtract.at(embeddings.reshape(-1), flat_indices.ravel(), updates.ravel())
        weights -= hidden.T @ errors * (learning_rate / len(batch))
    return LanguageModel(
        languages,
        embeddings,
        weights,
        np.bincount(buckets, minlength=len(embeddings)) > 0,
    )
