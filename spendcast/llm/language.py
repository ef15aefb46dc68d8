"""Hierarchical language identification with one-vs-one linear SVMs: predict the family, then the language."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendcast.errors import CheckFailedError
from spendcast.functions.draws import SEED, uniform
from spendcast.llm.batches import flatten_bytes, with_text_columns
from spendcast.sources.tables import create_small_df

UNDETERMINED = "und"
SAMPLES_PER_CLASS = 1000
# A near-tie at either stage still scores about 0.5, as is typical of mixed-language text.
MIN_SCORE = 0.65
MAX_LANGUAGES = 256
MAX_CLASSIFIERS = 4096

# ISO 639-1 codes grouped by language family. Any other label is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayo-polynesian": ("id", "jv", "ms", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}

_LETTER_PATTERN = r"\p{L}"
_FEATURE_BITS = 13
# Feature vectors are dense, so texts are featurized in small chunks to limit memory use.
_TEXTS_PER_CHUNK = 64
_NGRAM_SIZES = (2, 3, 4)
_SVM_COST = 10.0
_MAX_EPOCHS = 50
_GRADIENT_TOLERANCE = 0.05
_SCORE_SLOPE = 4.0

LanguageGroup = tuple[str, ...]


@dataclass(frozen=True)
class LanguageModel:
    """The trained languages grouped by family, with one row of weights per classifier in `one_vs_one_pairs`."""

    families: tuple[LanguageGroup, ...]
    weights: np.ndarray


def one_vs_one_pairs(
    families: Sequence[LanguageGroup],
) -> list[tuple[LanguageGroup, LanguageGroup]]:
    """Return the class pair for each classifier: all pairs of families, then all language pairs within each family."""
    language_pairs = [
        ((lang_a,), (lang_b,))
        for family in families
        for lang_a, lang_b in combinations(family, 2)
    ]
    return [*combinations(families, 2), *language_pairs]


def fit_language_model(
    labelled_df: DataFrame,
    sample_per_side: int = SAMPLES_PER_CLASS,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    seed: int = SEED,
) -> LanguageModel:
    """Train on rows with a non-null `lang` and at least one letter in `text`. Other rows and columns are ignored.

    Each classifier is fitted in its own task, on at most `sample_per_side` full texts per class. Sampling uses a hash
    of `doc_id`, so duplicate rows are sampled together. If there are no valid rows, the model has no languages. Raises
    `CheckFailedError` for more than `MAX_LANGUAGES` labels or `MAX_CLASSIFIERS` classifiers, which caps the model size
    at 128 MB.
    """
    valid_df = labelled_df.select("doc_id", "text", "lang").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    lang_counts = dict(
        valid_df.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    observed_families = [
        tuple(sorted(set(codes) & set(lang_counts))) for codes in families.values()
    ]
    model_families = tuple(
        sorted(
            [
                *filter(None, observed_families),
                *((lang,) for lang in set(lang_counts).difference(*observed_families)),
            ]
        )
    )
    class_pairs = one_vs_one_pairs(model_families)
    if len(lang_counts) > MAX_LANGUAGES or len(class_pairs) > MAX_CLASSIFIERS:
        raise CheckFailedError(
            f"too many labels in lang: at most {MAX_LANGUAGES}, which need at most {MAX_CLASSIFIERS} SVMs"
        )
    weights = np.zeros((len(class_pairs), 2**_FEATURE_BITS), np.float32)
    if class_pairs:
        examples_df = _sample_training_examples(
            valid_df, lang_counts, class_pairs, sample_per_side, seed
        )
        for row in (
            examples_df.groupBy("machine")
            .applyInArrow(_fit_svm, "machine int, weights binary")
            .collect()
        ):
            weights[row.machine] = np.frombuffer(row.weights, np.float32)
    return LanguageModel(model_families, weights)


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and a confidence `score` from 0 to 1, computed only from the full `text`.

    Each stage selects the class with the highest minimum pairwise margin, breaking ties alphabetically. The score is
    the product of the sigmoids of those two margins. Text that is null or has no letters is `UNDETERMINED` with score
    0, as is all text if the model has no languages. Rows are scored independently, including duplicates, and all other
    columns are preserved. Empty input produces empty output.
    """
    weights = docs_df.sparkSession.sparkContext.broadcast(model.weights)
    predict = partial(_predict, model.families, weights)
    return with_text_columns(
        docs_df, predict, "lang_pred string, score double", _TEXTS_PER_CHUNK
    )


def filter_identified_documents(
    docs_df: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows that `identify_languages` labels with a score of at least `min_score`, and set `lang` to that label."""
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return (
        identify_languages(docs_df, model)
        .filter(is_confident)
        .withColumn("lang", F.col("lang_pred"))
    )


def _sample_training_examples(
    valid_df: DataFrame,
    lang_counts: Mapping[str, int],
    class_pairs: Sequence[tuple[LanguageGroup, LanguageGroup]],
    samples_per_class: int,
    seed: int,
) -> DataFrame:
    """Sample and featurize texts for each classifier. A hash-based prefilter prevents skew from common languages."""
    spark = valid_df.sparkSession
    fractions = [
        {"lang": lang, "share": (1.2 * samples_per_class + 30) / count}
        for lang, count in lang_counts.items()
    ]
    hashed_df = valid_df.withColumn(
        "draw", uniform("language sample", seed, "coalesce(doc_id, xxhash64(text))")
    )
    with_fraction_df = hashed_df.join(
        F.broadcast(create_small_df(spark, fractions, "lang string, share double")),
        "lang",
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    sample_df = (
        with_fraction_df.filter(F.col("draw") < F.col("share"))
        .withColumn("place", rank)
        .filter(F.col("place") <= samples_per_class)
    )

    assignments = [
        {
            "machine": classifier_id,
            "lang": lang,
            "sign": sign,
            "quota": max(1, samples_per_class // len(class_langs)),
        }
        for classifier_id, class_pair in enumerate(class_pairs)
        for sign, class_langs in zip((1, -1), class_pair, strict=True)
        for lang in class_langs
    ]
    assignments_df = F.broadcast(
        create_small_df(
            spark, assignments, "machine int, lang string, sign int, quota int"
        )
    )
    examples_df = with_text_columns(
        sample_df, _serialize_features, "features binary", _TEXTS_PER_CHUNK
    ).join(assignments_df, "lang")
    return examples_df.filter(F.col("place") <= F.col("quota")).select(
        "machine", "place", "lang", "sign", "features"
    )


def _features(texts: pa.Array) -> np.ndarray:
    """Return square roots of hashed byte n-gram frequencies, giving unit-length rows. Column 0 is the bias term."""
    padding = [pa.scalar(pad, texts.type) for pad in ("   ", " ", "")]
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(padding[0], pc.utf8_lower(texts), *padding[1:])
    )
    letters = np.zeros(len(data) + 3, np.uint8)
    np.multiply(
        data,
        (data >= 128) | ((data >= ord("a")) & (data <= ord("z"))),
        out=letters[:-3],
    )
    windows = np.ndarray(len(data), "<u4", letters, strides=1).copy()

    row_offsets = np.repeat(np.arange(len(texts)) << _FEATURE_BITS, np.diff(offsets))
    counts = np.zeros(len(texts) << _FEATURE_BITS)
    for size in _NGRAM_SIZES:
        # Multiplicative hashing with a prime near 2**32 / golden ratio. N-grams without letters hash to column 0.
        buckets = (windows & (256**size - 1)) * np.uint32(
            pow(2654435761, size, 2**32)
        ) >> (32 - _FEATURE_BITS)
        counts += np.bincount(row_offsets + buckets, minlength=len(counts))
    counts = counts.reshape(len(texts), -1)
    counts[:, 0] = 0
    counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
    counts[:, 0] = 0.01
    return np.sqrt(counts, out=counts)


def _serialize_features(texts: pa.Array) -> dict:
    return {"features": [row.tobytes() for row in _features(texts).astype(np.float16)]}


def _fit_svm(examples: pa.Table) -> pa.Table:
    """Fit a soft-margin SVM with balanced class weights using dual coordinate descent (Hsieh et al., 2008)."""
    order = pc.sort_indices(
        examples, [("place", "ascending"), ("lang", "ascending")]
    ).to_pylist()
    vectors = [
        np.frombuffer(examples["features"][row].as_buffer(), np.float16)
        for row in order
    ]
    labels = examples["sign"].take(order).to_pylist()
    class_costs = {
        label: _SVM_COST * len(labels) / (2 * labels.count(label))
        for label in set(labels)
    }
    squared_norms = [
        float(np.square(vector, dtype=np.float32).sum()) for vector in vectors
    ]

    weights = np.zeros(len(vectors[0]), np.float32)
    dual_coefs = [0.0] * len(vectors)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for row in rng.permutation(len(vectors)).tolist():
            vector = vectors[row].astype(np.float32)
            gradient = labels[row] * float(weights @ vector) - 1
            step = (
                min(
                    max(dual_coefs[row] - gradient / squared_norms[row], 0),
                    class_costs[labels[row]],
                )
                - dual_coefs[row]
            )
            if step:
                dual_coefs[row] += step
                weights += step * labels[row] * vector
                max_step = max(max_step, abs(step))
        if max_step < _GRADIENT_TOLERANCE:
            break
    return pa.table(
        {"machine": examples["machine"][:1], "weights": [weights.tobytes()]}
    )


def _predict(
    families: Sequence[LanguageGroup], weights: Broadcast, texts: pa.Array
) -> dict:
    languages = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    valid_rows = pc.indices_nonzero(
        pc.match_substring_regex(texts, _LETTER_PATTERN)
    ).to_numpy()
    if families and len(valid_rows):
        features = _features(texts.take(valid_rows))
        classifiers = dict(zip(one_vs_one_pairs(families), weights.value, strict=True))
        family_preds, family_scores = _winners(features, families, classifiers)
        for family_idx in np.unique(family_preds):
            in_family, family = family_preds == family_idx, families[family_idx]
            language_preds, language_scores = _winners(
                features[in_family], [(lang,) for lang in family], classifiers
            )
            languages[valid_rows[in_family]] = np.array(family, object)[language_preds]
            scores[valid_rows[in_family]] = family_scores[in_family] * language_scores
    return {"lang_pred": languages, "score": scores.round(6)}


def _winners(
    features: np.ndarray, classes: Sequence[LanguageGroup], classifiers: Mapping
) -> tuple[np.ndarray, np.ndarray]:
    min_margins = np.full((len(classes), len(features)), np.inf)
    for i, j in combinations(range(len(classes)), 2):
        margin = features @ classifiers[classes[i], classes[j]].astype(np.float64)
        min_margins[i], min_margins[j] = np.minimum(min_margins[i], margin), np.minimum(
            min_margins[j], -margin
        )
    return min_margins.argmax(axis=0), 1 / (
        1 + np.exp(-_SCORE_SLOPE * min_margins.max(axis=0))
    )
