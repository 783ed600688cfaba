"""Two-stage language identification: predict the language family, then the language within it.

Each stage uses one-vs-one linear support vector machines (SVMs) on hashed byte n-grams. The SVMs within a family
are trained only on its languages, so their weights focus on the features that distinguish closely related languages.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    explode,
    lit,
    pmod,
    regexp_extract_all,
    row_number,
    xxhash64,
)

from barmill.llm.batches import flatten_bytes, split_batches_by_size
from barmill.operators.lookups import broadcast_if_small
from barmill.session import pickle_module_by_value
from barmill.sources.scratch import Workspace

pickle_module_by_value(__name__)

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Unlisted codes are grouped into one additional family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayo-polynesian": ("id", "jv", "ms", "su", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "uralic": ("et", "fi", "hu"),
}

_LETTER = r"\p{L}"
_HASH_BITS = 17
_MAX_NGRAM_LENGTH = 4
_STEP_BYTES = 1 << 17
_MARGIN_TOLERANCE = 0.1
# Lowercases ASCII letters, maps other ASCII bytes to 0 (a separator), and leaves non-ASCII bytes unchanged.
_CASE_FOLD_TABLE = np.array(
    [byte if byte > 127 else (byte | 32) * chr(byte).isalpha() for byte in range(256)],
    np.uint32,
)

Example = tuple[np.ndarray, np.ndarray]
"""A sparse feature vector as ``(indices, values)``."""


def _concat_with_padding(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts with enough padding that no n-gram spans two of them."""
    return flatten_bytes(
        pc.binary_join_element_wise(
            " " * _MAX_NGRAM_LENGTH, texts.cast(pa.string()), ""
        )
    )


def _hash_ngrams(data: np.ndarray, start: int, end: int) -> np.ndarray:
    """Hash the n-grams starting in ``[start, end)``, one row per n-gram length. N-grams with no letters hash to 0."""
    case_folded = _CASE_FOLD_TABLE[data[start : end + _MAX_NGRAM_LENGTH]]
    case_folded = np.concatenate([case_folded, np.zeros(_MAX_NGRAM_LENGTH, np.uint32)])
    feature_indices = np.empty((_MAX_NGRAM_LENGTH, end - start), np.intp)
    hashes = np.uint32(0)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes + case_folded[offset : offset + end - start]) * np.uint32(
            0x9E3779B1
        )
        feature_indices[offset] = hashes >> np.uint32(32 - _HASH_BITS)
    return feature_indices


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One linear SVM per pair of ``classes``, each a row of ``weights``. Positive margins favour the first class."""

    classes: tuple[str, ...]
    weights: np.ndarray

    def decide(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most pairwise votes for each text, and a confidence based on its minimum margin."""
        margins = np.full((len(texts), len(self.classes), len(self.classes)), np.inf)
        first, second = np.triu_indices(len(self.classes), 1)
        margins[:, first, second] = self._margins(texts)
        margins[:, second, first] = -margins[:, first, second]
        confidences = np.tanh(2 * margins.min(axis=2))
        class_indices = ((margins > 0).sum(axis=2) + confidences / 3).argmax(axis=1)
        return np.array(self.classes, object)[class_indices], confidences[
            np.arange(len(texts)), class_indices
        ].clip(0, 1)

    def _margins(self, texts: pa.Array) -> np.ndarray:
        """Sum each text's n-gram weights and normalize by letter count. Texts are processed in fixed-size chunks."""
        data, offsets = _concat_with_padding(texts)
        weight_sums = np.zeros((len(texts), len(self.weights)))
        letter_counts = np.zeros(len(texts))
        for start in range(0, len(data) if len(self.weights) else 0, _STEP_BYTES):
            end = min(start + _STEP_BYTES, len(data))
            feature_indices = _hash_ngrams(data, start, end)
            rows = slice(
                np.searchsorted(offsets, start, "right") - 1,
                np.searchsorted(offsets, end),
            )
            chunk_offsets = np.maximum(offsets[rows] - start, 0)
            letter_counts[rows] += np.add.reduceat(
                feature_indices[0] > 0, chunk_offsets
            )
            for svm_index, weights in enumerate(self.weights):
                weight_sums[rows, svm_index] += np.add.reduceat(
                    weights.take(feature_indices).sum(axis=0),
                    chunk_offsets,
                    dtype=np.float64,
                )
        return weight_sums / np.maximum(letter_counts, 1)[:, None]


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier, a language classifier for each family, and the non-ASCII letters seen in training."""

    families: OneVsOneClassifier
    within: Mapping[str, OneVsOneClassifier]
    alphabet: str

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for each text."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_rows = np.flatnonzero(
            pc.match_substring_regex(texts, _LETTER).fill_null(False)
        )
        if self.within and len(valid_rows):
            families, scores[valid_rows] = self.families.decide(texts.take(valid_rows))
            for family in set(families):
                family_rows = valid_rows[families == family]
                languages[family_rows], confidence = self.within[family].decide(
                    texts.take(family_rows)
                )
                scores[family_rows] = np.minimum(scores[family_rows], confidence)
            # The SVMs cannot classify unseen scripts, so the score drops to 0 when half the text is unseen letters.
            unseen_counts = (
                pc.count_substring_regex(texts, rf"[^\P{{L}}A-Za-z{self.alphabet}]")
                .take(valid_rows)
                .to_numpy()
            )
            scores[valid_rows] *= np.maximum(
                1
                - 2 * unseen_counts / pc.utf8_length(texts).take(valid_rows).to_numpy(),
                0,
            )
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), scores], ["lang_pred", "score"]
        )


def train_language_model(
    labelled_docs: DataFrame,
    sample_size: int = 12_000,
    snippet_chars: int = 160,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Fit a model on a bounded sample of the rows with a non-null ``lang`` and a ``text`` containing letters.

    Sampling is based on the text hash, so it is independent of row order and partitioning, and duplicates count
    once. If no rows qualify, the model has no languages and predicts every text as undetermined.

    Args:
        labelled_docs: DataFrame with ``text`` and ``lang`` columns.
        sample_size: Maximum number of training snippets, split evenly across languages.
        snippet_chars: Snippet length in characters. Snippets are drawn from all parts of the sampled texts.
        families: Mapping from family name to language codes.
    """
    sample = _sample_snippets(labelled_docs, sample_size, snippet_chars)
    examples, scale = _build_examples(sample["snippet"].combine_chunks())
    family_by_language = {
        language: family for family, members in families.items() for language in members
    }
    languages = sample["lang"].to_pylist()
    family_labels = [
        family_by_language.get(language, "other") for language in languages
    ]

    def fit_classifier(labels: Mapping[int, str]) -> OneVsOneClassifier:
        classes = tuple(sorted(set(labels.values())))
        svm_weights = []
        for first, second in combinations(classes, 2):
            rows = [row for row, label in labels.items() if label in (first, second)]
            targets = [1 if labels[row] == first else -1 for row in rows]
            svm_weights.append(
                _fit_linear_svm([examples[row] for row in rows], targets) * scale
            )
        return OneVsOneClassifier(classes, np.array(svm_weights, np.float32))

    language_classifiers = {
        family: fit_classifier(
            {
                row: language
                for row, language in enumerate(languages)
                if family_labels[row] == family
            }
        )
        for family in sorted(set(family_labels))
    }
    seen_chars = "".join(set().union(*sample["snippet"].to_pylist()))
    alphabet = sorted(
        char
        for char in {*seen_chars.lower(), *seen_chars.upper(), *seen_chars}
        if not char.isascii()
    )
    return LanguageModel(
        fit_classifier(dict(enumerate(family_labels))),
        language_classifiers,
        "".join(filter(str.isalpha, alphabet)),
    )


def _sample_snippets(
    labelled_docs: DataFrame, sample_size: int, snippet_chars: int
) -> pa.Table:
    docs = labelled_docs.select(col("lang").cast("string"), "text")
    docs = docs.filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    with Workspace() as workspace:
        counts = docs.groupBy("lang").agg(approx_count_distinct("text").alias("texts"))
        counts = workspace.table(counts, "languages")
        num_languages = counts.count()
        samples_per_language = max(1, sample_size // max(1, num_languages))
        sampled_docs = docs.join(
            broadcast_if_small(counts, num_languages), "lang"
        ).filter(pmod(xxhash64("text"), "texts") < samples_per_language)
        snippet = explode(
            regexp_extract_all("text", lit(f"(?s).{{1,{snippet_chars}}}"), 0)
        ).alias("snippet")
        snippets = (
            sampled_docs.select("lang", snippet)
            .filter(col("snippet").rlike(_LETTER))
            .distinct()
        )
        rank = row_number().over(
            Window.partitionBy("lang").orderBy(xxhash64("snippet"), "snippet")
        )
        ranked = snippets.withColumn("rank", rank).filter(
            col("rank") <= samples_per_language
        )
        return ranked.orderBy("rank", "lang").limit(sample_size).toArrow()


def _build_examples(snippets: pa.Array) -> tuple[list[Example], np.ndarray]:
    """Return a sparse feature vector for each snippet, along with the per-feature scale factors.

    Values are n-gram counts normalized by letter count, then scaled so that frequent n-grams do not dominate.
    """
    data, offsets = _concat_with_padding(snippets)
    examples = []
    total_counts = np.zeros(1 << _HASH_BITS)
    for start, end in zip(offsets, offsets[1:]):
        ngram_hashes = _hash_ngrams(data, start, end)
        feature_indices, counts = np.unique(
            ngram_hashes[ngram_hashes > 0], return_counts=True
        )
        examples.append(
            (
                feature_indices.astype(np.int32),
                counts.astype(np.float32)
                / np.float32(np.count_nonzero(ngram_hashes[0])),
            )
        )
        total_counts[feature_indices] += counts
    scale = (total_counts + 1 + len(examples) / 100) ** -0.5
    scale /= np.median(
        [
            np.linalg.norm(values * scale[feature_indices])
            for feature_indices, values in examples
        ]
        or [1]
    )
    for feature_indices, values in examples:
        values *= scale[feature_indices]
    return examples, scale


def _fit_linear_svm(
    examples: Sequence[Example], targets: Sequence[int], cost: float = 1.0
) -> np.ndarray:
    """Fit a hinge-loss linear SVM by dual coordinate descent (Hsieh et al., 2008) and return its weights.

    Between full passes, only the active set (examples whose dual variables still change) is updated, until it converges.
    """
    weights = np.zeros(1 << _HASH_BITS)
    duals = [0.0] * len(examples)
    squared_norms = [float(values @ values) for _, values in examples]
    rng = np.random.default_rng(0)

    def run_descent_pass(rows: Sequence[int]) -> list[int]:
        """Run one pass over ``rows`` and return those updated, or an empty list if all updates were within tolerance."""
        updated_rows, max_margin_change = [], 0.0
        for row in rng.permutation(rows).tolist():
            feature_indices, values = examples[row]
            current_weights = weights.take(feature_indices)
            margin_error = 1 - targets[row] * float(current_weights @ values)
            if step := min(
                max(margin_error / squared_norms[row], -duals[row]), cost - duals[row]
            ):
                duals[row] += step
                weights.put(
                    feature_indices, current_weights + step * targets[row] * values
                )
                updated_rows.append(row)
                max_margin_change = max(
                    max_margin_change, abs(step) * squared_norms[row]
                )
        return updated_rows if max_margin_change > _MARGIN_TOLERANCE else []

    while active_rows := run_descent_pass(range(len(examples))):
        while active_rows:
            active_rows = run_descent_pass(active_rows)
    return weights


def _prediction_column(model: LanguageModel) -> Column:
    @arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_size(
            [pa.record_batch({"text": texts})], "text", 4 << 20
        )
        return pa.concat_arrays([model.predict(batch["text"]) for batch in batches])

    return predict_language("text")


def detect_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` (0 to 1) columns. Both depend only on the row's full ``text``.

    A text that is null or has no letters gets ``und`` with a score of 0. Ties are broken alphabetically by code.
    All rows, including duplicates, and all other columns are preserved.
    """
    prediction = _prediction_column(model)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Sequence[str] | None = None,
    min_score: float = 0.1,
) -> DataFrame:
    """Return, unchanged, the rows in one of the ``wanted`` languages (default: any) that score at least ``min_score``.

    A model with no languages cannot classify texts, so it drops only those that are null or have no letters.
    """
    if not model.within:
        return docs.filter(col("text").rlike(_LETTER))
    prediction = _prediction_column(model)
    language = prediction["lang_pred"]
    is_allowed = language != UNDETERMINED if wanted is None else language.isin(*wanted)
    return docs.filter(is_allowed & (prediction["score"] >= min_score))
