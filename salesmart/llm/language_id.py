"""Language identification with one Kneser-Ney character model per language.

Each text is assigned the language with the lowest cross-entropy per character. It is rejected if that value is far
above what is typical for the language, as with noise, unknown languages and mixed-language text. Each distinct labelled
text is used once, for either training or calibration. Counts are pre-aggregated in each task and prediction is
map-only, so only texts that may be duplicates are shuffled.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    lit,
    log2,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from salesmart.llm.arrays import iter_slices, struct_array
from salesmart.llm.frames import (
    nest_rows,
    split_by_bloom_filter,
    stored,
    text_bytes,
    unnest_rows,
    limit_arrow_batch_size,
)
from salesmart.llm.kneser_ney import (
    NGRAM_ORDER,
    SYMBOL_BITS,
    CharacterModel,
    NgramExtractor,
    context_mask,
    estimate_discount,
)
from salesmart.llm.text import decoded
from salesmart.scratch import temporary_scratch_dir

UNDETERMINED = "und"

# The calibration holdout is selected by text hash, so duplicates never leak across the split.
_HOLDOUT_MODULUS = 8
# The text length at which sampling noise affects cross-entropy as much as style and topic do.
_SHORT_TEXT_LENGTH = 100
# In bits per character. A text this close to the median cross-entropy is never rejected, however uniform the corpus.
_MIN_TOLERANCE = 0.3
_INVERSE_TEMPERATURE_GRID = 2.0 ** np.arange(-5, 2.5, 0.5)


@dataclass(frozen=True)
class Calibration:
    """Per-language median cross-entropy, rejection tolerance and inverse temperature, fitted on held-out texts."""

    usual_entropy: Mapping[str, float]
    tolerance: float = _MIN_TOLERANCE
    sharpness: float = 1.0


@dataclass(frozen=True)
class LanguageIdentifier:
    models: Mapping[str, CharacterModel]
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        false_rejection_rate: float = 0.02,
        max_grams: int = 1_000_000,
    ) -> "LanguageIdentifier":
        """Train on distinct ``text`` and ``lang`` pairs, ignoring rows with no label or no letters.

        ``false_rejection_rate`` caps the fraction of distinct unseen texts that is rejected. The models are estimated
        from all n-grams. Because they are sent to every task, they are pruned to at most ``max_grams`` 4-grams, with an
        equal budget for each language's most frequent. The pruned probability mass goes to the lower-order n-grams,
        which are all stored.
        """
        limit_arrow_batch_size(labelled.sparkSession)
        texts = labelled.where("lang IS NOT NULL").select(
            col("lang").cast("string"), text_bytes().alias("text")
        )
        with temporary_scratch_dir(labelled.sparkSession, "grams") as scratch_dir:
            texts = _deduplicate_texts(texts.toDF("lang", "text"), scratch_dir)
            texts = texts.withColumn("aside", xxhash64("text") % _HOLDOUT_MODULUS == 0)
            counts = texts.mapInArrow(
                _count_ngrams, "lang string, aside boolean, gram long, count long"
            )
            counts = stored(
                counts.groupBy("lang", "aside", "gram").agg(
                    F.sum("count").alias("count")
                ),
                scratch_dir,
            )
            # A language with only held-out texts is trained on those, leaving none for its calibration.
            train_keys = broadcast(
                stored(
                    counts.groupBy("lang").agg(F.min("aside").alias("aside")),
                    scratch_dir,
                )
            )
            models = _build_models(
                counts.join(train_keys, ["lang", "aside"], "left_semi").drop("aside"),
                max_grams,
            )
            holdout = texts.where("aside").join(
                train_keys, ["lang", "aside"], "left_anti"
            )
            # A calibration is only valid for the exact models it was fitted on.
            return cls(models, _calibrate(models, holdout, false_rejection_rate))

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its probability ``score``, ``cross_entropy`` (bits per character) and ``rejected``.

        Only ``text`` is read, without truncation. Ties are broken by language name. A text that is null or has no
        letters is rejected as ``und`` with score 0. If there are no models, other texts are ``und`` but not rejected.
        """
        limit_arrow_batch_size(documents.sparkSession)
        models = self.models
        calibration = self.calibration

        @arrow_udf(
            "lang_pred string, score double, cross_entropy double, rejected boolean"
        )
        def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            extractor = NgramExtractor()
            for texts in batches:
                for part in iter_slices(texts):
                    yield _predict_languages(
                        models, calibration, *extractor(decoded(texts[part]))
                    )

        # Mark the UDF nondeterministic so that filtering on the prediction does not make Spark score every text twice.
        predictions = nest_rows(
            documents, verdict=identify.asNondeterministic()(text_bytes())
        )
        return unnest_rows(
            predictions,
            **{name: col("verdict")[name] for name in identify.returnType.names},
        )


def _predict_languages(
    models: Mapping[str, CharacterModel],
    calibration: Calibration,
    ngrams: np.ndarray,
    offsets: np.ndarray,
) -> pa.Array:
    lengths = np.diff(offsets)
    language = np.full(len(lengths), UNDETERMINED, object)
    score = np.zeros(len(lengths))
    entropy = np.full(len(lengths), np.nan)
    rejected = lengths == 0
    if models:
        nonempty = lengths > 0
        entropies = _cross_entropies(models, ngrams, offsets)
        best = entropies.argmin(axis=0)
        min_entropy = entropies.min(axis=0)
        medians = np.array(
            [calibration.usual_entropy.get(lang, np.inf) for lang in models]
        )
        odds = np.exp2(
            -calibration.sharpness
            * np.sqrt(lengths[nonempty])
            * (entropies - min_entropy)
        )
        language[nonempty], entropy[nonempty] = (
            np.array(list(models), object)[best],
            min_entropy,
        )
        score[nonempty] = 1 / odds.sum(axis=0)
        rejected[nonempty] = (
            _normalized_excess_entropy(min_entropy, medians[best], lengths[nonempty])
            > calibration.tolerance
        )
    return struct_array(
        lang_pred=pa.array(language, pa.string()),
        score=score,
        cross_entropy=pa.array(entropy, from_pandas=True),
        rejected=rejected,
    )


def _deduplicate_texts(texts: DataFrame, scratch_dir: str) -> DataFrame:
    """Deduplicate on ``lang`` and ``text``, without shuffling texts whose hash shows they are unique."""
    hashed = texts.withColumn("digest", xxhash64("lang", "text"))
    duplicate_digests = stored(
        hashed.groupBy("digest").count().where("count > 1").select("digest"),
        scratch_dir,
    )
    possible_duplicates, unique_texts = split_by_bloom_filter(
        hashed, duplicate_digests, ["digest"]
    )
    return unique_texts.unionByName(possible_duplicates.distinct()).drop("digest")


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    extractor = NgramExtractor()
    for rows in (
        batch[part] for batch in batches for part in iter_slices(batch["text"])
    ):
        labels = rows.select(["lang", "aside"]).to_pandas()
        for (lang, is_holdout), row_indices in labels.groupby(
            ["lang", "aside"]
        ).indices.items():
            ngrams, _ = extractor(decoded(rows["text"].take(row_indices)))
            ngrams, counts = pc.value_counts(ngrams.view(np.int64)).flatten()
            key_columns = {
                "lang": pa.repeat(lang, len(ngrams)),
                "aside": pa.repeat(bool(is_holdout), len(ngrams)),
            }
            yield pa.record_batch({**key_columns, "gram": ngrams, "count": counts})


def _select_top_ngrams(counts: DataFrame, max_grams: int) -> DataFrame:
    """Select up to ``max_grams`` frequent n-grams. Per-language cutoffs come from a histogram to avoid ranking."""
    num_languages = counts.select("lang").distinct().count()
    # Break ties by hash, so that a cutoff can fall within a large group of equal counts.
    bucketed = counts.withColumn("tier", pmod(xxhash64("gram"), lit(256)))
    bucketed = bucketed.withColumn("level", floor(log2("count") * 4))
    running_total = F.sum("grams").over(
        Window.partitionBy("lang").orderBy(desc("level"), "tier")
    )
    histogram = (
        bucketed.groupBy("lang", "level", "tier")
        .agg(count("*").alias("grams"))
        .withColumn("so_far", running_total)
    )
    top_buckets = histogram.where(col("so_far") * num_languages <= max_grams)
    return bucketed.join(top_buckets, ["lang", "level", "tier"], "left_semi").select(
        *counts.columns
    )


def _build_models(counts: DataFrame, max_grams: int) -> dict[str, CharacterModel]:
    """Build one model per language. Context totals, continuation counts and discounts are computed before pruning."""
    with_context = counts.withColumn(
        "context", col("gram").bitwiseAND(context_mask(NGRAM_ORDER))
    )
    context_totals = with_context.groupBy("lang", "context").agg(
        F.sum("count").alias("total")
    )
    top_ngrams = (
        _select_top_ngrams(with_context, max_grams)
        .join(context_totals, ["lang", "context"])
        .drop("context")
    )
    continuations = counts.groupBy(
        "lang", shiftrightunsigned("gram", SYMBOL_BITS).alias("gram")
    ).agg(
        count("*").alias("count"),
        count_if(col("count") == 1).alias("once"),
        count_if(col("count") == 2).alias("twice"),
    )
    top_pdf, continuations_pdf = (
        df.toArrow().to_pandas(strings_to_categorical=True)
        for df in (top_ngrams, continuations)
    )

    models = {}
    indices_by_lang = top_pdf.groupby("lang", observed=True).indices
    for lang, rows in continuations_pdf.groupby("lang", observed=True):
        backoff_model = CharacterModel.estimate(
            rows["gram"].to_numpy().view(np.uint64),
            rows["count"].to_numpy(),
            NGRAM_ORDER - 1,
        )
        ngrams, ngram_counts, totals = (
            top_pdf.take(indices_by_lang.get(lang, []))[["gram", "count", "total"]]
            .to_numpy()
            .T
        )
        discount = estimate_discount(rows["once"].sum(), rows["twice"].sum())
        models[lang] = backoff_model.extended(
            ngrams.view(np.uint64), ngram_counts, totals, discount
        )
    return dict(sorted(models.items()))


def _cross_entropies(
    models: Mapping[str, CharacterModel], ngrams: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return cross-entropies in bits per symbol, with one row per model and one column per text that has n-grams."""
    inverse, unique_ngrams = pd.factorize(ngrams, size_hint=1 << 16)
    offsets = np.unique(offsets)
    total_bits = [
        np.add.reduceat(model.bits(unique_ngrams).take(inverse), offsets[:-1])
        for model in models.values()
    ]
    return np.array(total_bits) / np.diff(offsets)


def _normalized_excess_entropy(
    entropy: np.ndarray, median_entropy: np.ndarray, length: np.ndarray
) -> np.ndarray:
    return (entropy - median_entropy) / np.sqrt(1 + _SHORT_TEXT_LENGTH / length)


def _calibrate(
    models: Mapping[str, CharacterModel], texts: DataFrame, false_rejection_rate: float
) -> Calibration:
    """Fit the rejection tolerance (by quantile) and the inverse temperature (by log loss) on held-out texts."""
    if not models:
        return Calibration({})
    histogram = _calibration_histogram(models, texts.where(col("lang").isin(*models)))
    entropy_bins = histogram[histogram["kind"] == "fit"]
    margin_bins = histogram[histogram["kind"] == "contest"]
    if entropy_bins.empty:
        return Calibration({})

    medians = {
        lang: _weighted_quantile(rows["entropy"], rows["count"], 0.5)
        for lang, rows in entropy_bins.groupby("lang")
    }
    excess = _normalized_excess_entropy(
        entropy_bins["entropy"],
        entropy_bins["lang"].map(medians),
        entropy_bins["length"],
    )
    tolerance = max(
        _MIN_TOLERANCE,
        _weighted_quantile(excess, entropy_bins["count"], 1 - false_rejection_rate),
    )
    losses = (
        np.logaddexp2(0, -np.outer(_INVERSE_TEMPERATURE_GRID, margin_bins["lead"]))
        @ margin_bins["count"].to_numpy()
    )
    return Calibration(
        medians, tolerance, float(_INVERSE_TEMPERATURE_GRID[losses.argmin()])
    )


def _calibration_histogram(
    models: Mapping[str, CharacterModel], texts: DataFrame
) -> pd.DataFrame:
    """Aggregate the texts into two histograms whose size does not grow with the corpus.

    ``fit`` bins count correctly classified texts by language, length and cross-entropy. ``contest`` bins count all
    texts by ``lead``, the margin of the true language over the best alternative.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extractor = NgramExtractor()
        for rows in (
            batch[part] for batch in batches for part in iter_slices(batch["text"])
        ):
            ngrams, offsets = extractor(decoded(rows["text"]))
            lengths = np.diff(offsets)
            lang = rows["lang"].filter(lengths > 0)
            lengths = lengths[lengths > 0]
            entropies = _cross_entropies(models, ngrams, offsets)
            label_mask = (
                np.arange(len(models))[:, None]
                == pc.index_in(lang, pa.array(list(models))).to_numpy()
            )
            label_entropy = entropies.sum(axis=0, where=label_mask)
            margin = (
                entropies.min(axis=0, where=~label_mask, initial=np.inf) - label_entropy
            ) * np.sqrt(lengths)
            yield pa.record_batch(
                {
                    "lang": lang,
                    "length": np.exp2(np.round(np.log2(lengths))),
                    "entropy": np.round(label_entropy * 16) / 16,
                    "lead": np.round(np.clip(margin, -64, 64) * 4) / 4,
                }
            )

    scored = texts.mapInArrow(
        score_batches, "lang string, length double, entropy double, lead double"
    )
    entropy_keys = ["lang", "length", "entropy"]
    bins = scored.groupingSets([entropy_keys, ["lead"]], *entropy_keys, "lead").agg(
        expr("IF(lead IS NULL, 'fit', 'contest')").alias("kind"),
        count("*").alias("texts"),
        count_if(col("lead") >= 0).alias("right"),
    )
    bins = bins.withColumn("count", expr("IF(kind = 'fit', right, texts)")).where(
        "count > 0"
    )
    return bins.toArrow().to_pandas().sort_values([*entropy_keys, "lead"])


def _weighted_quantile(values: pd.Series, weights: pd.Series, quantile: float) -> float:
    return float(
        np.quantile(
            values.to_numpy(),
            quantile,
            weights=weights.to_numpy(),
            method="inverted_cdf",
        )
    )
