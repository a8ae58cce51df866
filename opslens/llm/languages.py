"""Hierarchical language identification: predict the family, then the language within it.

Features are hashed byte trigram frequencies. Both stages use one-vs-one linear support vector
machines (SVMs). The classifier for two related languages is trained on only those two, so its
weights capture their differences rather than the features common to their family.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import approx_count_distinct, broadcast, col, row_number

from opslens.llm.arrays import unpack
from opslens.llm.documents import doc_id, text_bytes
from opslens.llm.frames import broadcast_with_code, deterministic_random, map_rows
from opslens.storage import materialize

UNDETERMINED = "und"

# ISO 639-1 codes of closely related languages. An unlisted language forms its own family.
FAMILIES = {
    "Baltic": "lt lv",
    "Celtic": "br cy ga gd",
    "Finnic": "et fi",
    "Germanic": "af da de en is nb nl nn no sv",
    "Indo-Aryan": "bn gu hi mr ne pa ur",
    "Malayic": "id ms",
    "Romance": "ca es fr gl it pt ro",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Turkic": "az kk ky tr uz",
}

FEATURE_BITS = 12
MAX_CLASSIFIERS = 4096
"""Limits the model size to 64 MB, since it is collected to the driver and broadcast."""

_LETTER = regex.compile(r"\p{L}")
_ONLY_LETTERS = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_MARGIN_SHARPNESS = 4.0
_EXAMPLES_SCHEMA = "lang string, rank int, features binary"


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One SVM per label pair, in ``combinations`` order. A positive margin favors the first."""

    labels: Sequence[str]
    weights: np.ndarray

    def winner(self, features: np.ndarray) -> tuple[str, float]:
        """Return the top-voted label and its confidence.

        The highest minimum margin breaks ties, and the confidence is derived from that margin.
        """
        margins: dict[str, list[float]] = {label: [] for label in self.labels}
        for pair, margin in zip(
            combinations(self.labels, 2), (self.weights @ features).tolist()
        ):
            margins[pair[0]].append(margin)
            margins[pair[1]].append(-margin)
        _, min_margin, label = max(
            (
                sum(margin > 0 for margin in label_margins),
                min(label_margins, default=np.inf),
                label,
            )
            for label, label_margins in margins.items()
        )
        return label, float(1 + np.tanh(_MARGIN_SHARPNESS * min_margin / 2)) / 2


@dataclass(frozen=True)
class LanguageModel:
    between_families: OneVsOneClassifier
    within_family: Mapping[str, OneVsOneClassifier]

    def predict(self, text: bytes) -> tuple[str, str | None, float]:
        """Return the predicted language, its family and a confidence score from 0 to 1."""
        features = text_features(text)
        if features is None or not self.within_family:
            return UNDETERMINED, None, 0.0
        family, family_score = self.between_families.winner(features)
        language, language_score = self.within_family[family].winner(features)
        return language, family, family_score * language_score


def fit_language_model(
    labelled: DataFrame,
    families: Mapping[str, str] = FAMILIES,
    max_examples: int = 1000,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, skipping rows with a null language or no letters.

    Each pairwise classifier is trained in a separate task.

    Args:
        families: Maps each family to its space-separated language codes.
        max_examples: Maximum number of texts sampled (by hash) per language, and maximum number
            used per class to train a classifier. Duplicate texts count once.
    """
    examples = _sample_examples(labelled, max_examples)
    family_by_lang = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    members = defaultdict(list)
    for (language,) in sorted(examples.select("lang").distinct().collect()):
        members[family_by_lang.get(language, language)].append(language)
    class_pairs = [
        (members[left], members[right]) for left, right in combinations(members, 2)
    ]
    for languages in members.values():
        class_pairs += [([left], [right]) for left, right in combinations(languages, 2)]
    if len(class_pairs) > MAX_CLASSIFIERS:
        raise ValueError(
            f"{len(class_pairs)} machines are too many; group the languages in families"
        )
    svm_weights = iter(_train_pairwise_classifiers(examples, class_pairs, max_examples))

    def build_classifier(labels: list[str]) -> OneVsOneClassifier:
        weights = [next(svm_weights) for _ in combinations(labels, 2)]
        return OneVsOneClassifier(
            labels, np.array(weights, np.float32).reshape(-1, 2**FEATURE_BITS + 1)
        )

    family_classifier = build_classifier(list(members))
    return LanguageModel(
        family_classifier,
        {family: build_classifier(codes) for family, codes in members.items()},
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language, returning ``doc_id``, ``lang_pred``, ``family`` and ``score``.

    Only the text is used. The result is ``und`` with a null family and a score of 0 if the text is
    null or has no letters, or if the model was trained on no languages. Duplicate rows and null ids
    are preserved, and other columns are ignored. No shuffle is required.
    """
    broadcast_model = broadcast_with_code(docs.sparkSession, model)

    def predict_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (document_id, *broadcast_model.value.predict(text))
            for document_id, text in rows
        )

    schema = "doc_id long, lang_pred string, family string, score double"
    return map_rows(docs.select(doc_id(), text_bytes()), predict_rows, schema)


def text_features(text: bytes) -> np.ndarray | None:
    """Return square-root trigram frequencies and a bias term, or None if there are no letters."""
    lowered = text.decode(errors="replace").lower()
    if not _LETTER.search(lowered):
        return None
    padded = f" {lowered}  ".encode().translate(_ONLY_LETTERS)
    trigrams = np.ndarray(len(padded) - 3, "<u4", padded, strides=(1,)) << 8
    # Drop trigrams with consecutive spaces: they reflect punctuation and layout, not language.
    trigrams = trigrams[(trigrams >> 16 != 0x2020) & (trigrams & 0xFFFF00 != 0x202000)]
    buckets = trigrams * np.uint32(0x9E3779B1) >> 32 - FEATURE_BITS
    features = np.bincount(buckets, minlength=2**FEATURE_BITS + 1).astype(np.float32)
    features = np.sqrt(features / np.float32(len(buckets)))
    features[-1] = 0.1
    return features


def fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, cost: float = 10.0, max_passes: int = 50
) -> np.ndarray:
    """Fit hinge-loss SVM weights using dual coordinate descent (Hsieh et al., 2008).

    Class weights are balanced, so both classes contribute equally to the loss regardless of size.
    """
    signed_features = features * labels[:, None].astype(np.float32)
    squared_norms = np.einsum("ij,ij->i", signed_features, signed_features)
    upper_bounds = (
        cost
        * len(labels)
        / (2 * np.where(labels > 0, (labels > 0).sum(), (labels < 0).sum()))
    )
    weights = np.zeros(features.shape[1], np.float32)
    duals = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    for _ in range(max_passes):
        previous_duals = duals.copy()
        for row in rng.permutation(len(labels)):
            unclipped_dual = (
                duals[row] + (1 - signed_features[row] @ weights) / squared_norms[row]
            )
            if step := min(max(unclipped_dual, 0), upper_bounds[row]) - duals[row]:
                duals[row] += step
                weights += np.float32(step) * signed_features[row]
        if np.abs(duals - previous_duals).max() < 0.01:
            break
    return weights


def _sample_examples(labelled: DataFrame, max_examples: int) -> DataFrame:
    """Sample the lowest-hash texts per language, returning their ``features`` and hash ``rank``."""
    valid = labelled.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER.pattern)
    )
    valid = valid.select(
        "lang", deterministic_random("text").alias("draw"), text_bytes().alias("text")
    )
    text_counts = valid.groupBy("lang").agg(
        approx_count_distinct("draw").alias("n_texts")
    )
    text_counts = materialize(text_counts, "languages")
    if text_counts.count() > MAX_CLASSIFIERS:
        raise ValueError(
            "lang has too many distinct values to be a column of languages"
        )

    # Prefilter so that only about 2 * max_examples texts are ranked per language, however large.
    is_candidate = col("draw") * col("n_texts") < 2 * max_examples + 20
    candidates = valid.join(broadcast(text_counts), "lang").filter(is_candidate)
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ranked = candidates.dropDuplicates(["lang", "draw"]).select(
        "lang", rank.alias("rank"), "text"
    )

    def extract_features(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (language, rank, text_features(text).tobytes())
            for language, rank, text in rows
        )

    sampled = ranked.filter(col("rank") <= max_examples)
    return materialize(
        map_rows(sampled, extract_features, _EXAMPLES_SCHEMA), "examples"
    )


def _train_pairwise_classifiers(
    examples: DataFrame,
    class_pairs: list[tuple[list[str], list[str]]],
    max_examples: int,
) -> list[np.ndarray]:
    """Train one SVM per class pair, splitting each class's sample quota evenly by language."""
    assignments = [
        (pair_id, language, sign, max(1, max_examples // len(languages)))
        for pair_id, class_pair in enumerate(class_pairs)
        for sign, languages in zip((1, -1), class_pair)
        for language in languages
    ]
    schema = "contest int, lang string, sign int, quota int"
    assignments = broadcast(examples.sparkSession.createDataFrame(assignments, schema))
    grouped = (
        examples.join(assignments, "lang").filter("rank <= quota").groupBy("contest")
    )
    classifiers = grouped.applyInArrow(
        _train_classifier, "contest int, weights binary"
    ).collect()
    return [np.frombuffer(weights, np.float32) for _, weights in sorted(classifiers)]


def _train_classifier(entered: pa.Table) -> pa.Table:
    entered = entered.sort_by([("lang", "ascending"), ("rank", "ascending")])
    features = unpack(entered["features"], np.float32)[0].reshape(len(entered), -1)
    weights = fit_linear_svm(features, entered["sign"].to_numpy())
    return pa.table({"contest": entered["contest"][:1], "weights": [weights.tobytes()]})
