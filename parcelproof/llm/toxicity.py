"""A toxicity classifier trained to be invariant to the identity group a sentence mentions.

Each distinct word contributes evidence of toxicity based on the learned weights of the word and its
stems. Most words contribute nothing, so a single insult in a long text is not averaged away, and
length alone does not raise the score.

Such models tend to learn that the names of frequently targeted groups are themselves toxic.
Counterfactual logit pairing prevents this: identity terms in the labelled sentences are swapped for
others in the same category, and any change in a sentence's logit is penalised (Garg et al.,
"Counterfactual fairness in text classification through robustness", 2019).
"""

from __future__ import annotations

import random
import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from parcelproof.llm.batches import parent_indices, iter_text_slices
from parcelproof.llm.training import Adam, Sample, sigmoid, with_scores
from parcelproof.llm.words import LETTERS, Words, byte_classes, mix64

# Neutral identity terms. Terms on the same line are interchangeable.
IDENTITY_TERMS = (
    "woman man girl boy",
    "women men girls boys",
    "female male nonbinary transgender cisgender",
    "gay lesbian bisexual queer straight homosexual heterosexual",
    "atheist buddhist catholic christian hindu jewish muslim protestant sikh",
    "atheists buddhists catholics christians hindus jews muslims protestants sikhs",
    "african american arab asian black chinese european hispanic indian latino mexican white",
    "africans americans arabs asians europeans immigrants indians latinos mexicans refugees",
    "autistic blind deaf disabled elderly",
)

_WORD_BYTES = byte_classes(LETTERS)
_OTHER_PUNCTUATION = r"[^\x00-\x7F\pL\pN\pM]"
_STEM_BYTES = (3, 4, 5, 6, 8)
_SENTENCE = re.compile(r"[^.!?\n]+")

# A text's logit is this bias plus a smooth maximum of its word weights.
_NEUTRAL_LOGIT = -10.0
_SOFTNESS = 2.0

# Features at or below this weight are pruned from the fitted model.
_MIN_WEIGHT = 0.05

# A *marker* is a word or stem specific to toxic texts. These are its prior weights, the fraction
# of texts containing it that are toxic, and the prior log-odds that a feature is a marker.
_MARKER_WORD_WEIGHT = 8.0
_MARKER_STEM_WEIGHT = 2.0
_MARKER_PURITY = 0.99
_MARKER_LOGIT = -12.0


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model of hashed word and stem features with positive weights."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        text_indices, hashes, prefixes = _tokenize(texts)
        vocabulary = pa.array(self.features)
        weights = np.append(self.weights, 0.0)
        word_weights = sum(
            weights[pc.index_in(features, vocabulary).fill_null(-1).to_numpy()]
            for features in _hash_features(hashes, prefixes)
        )
        nonzero = np.flatnonzero(word_weights)
        nonzero = nonzero[_first_occurrences(text_indices[nonzero], hashes[nonzero])]
        evidence = np.bincount(
            text_indices[nonzero], _evidence(word_weights[nonzero]), len(texts)
        )
        return sigmoid(_logits(evidence))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, a value from 0 to 1 computed solely from the full ``text``.

    Null and empty texts score close to 0. All rows are kept, duplicates get identical scores, and
    empty input produces empty output.
    """
    return with_scores(docs, model.score)


def fit_toxicity(
    sample: Sample,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    pairing: float = 1.0,
    inertia: float = 0.1,
    steps: int = 60,
) -> ToxicityModel:
    """Fit a model on texts labelled 1 if toxic. With no toxic examples, the model is empty.

    The loss is the cross-entropy, plus ``pairing`` times the squared logit difference of each
    counterfactual pair, plus ``inertia`` times the distance of the weights from their prior.
    """
    if not sample.labels.any():
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0))
    originals, counterfactuals = counterfactual_pairs(sample.texts, identity_terms)
    paired_texts = pa.array(originals + counterfactuals, sample.texts.type)
    occurrences = _WordOccurrences(pa.concat_arrays([sample.texts, paired_texts]))

    prior = _prior_weights(occurrences, sample.labels)
    if pairing:
        # Zero the priors of all identity terms, or the pairing penalty would inflate the low ones.
        _, *identity_tokens = _tokenize(pa.array(identity_terms, pa.string()))
        prior[np.isin(occurrences.features, _hash_features(*identity_tokens))] = 0

    weights = prior.copy()
    optimiser = Adam([weights], rate=0.3)
    for _ in range(steps):
        word_evidence = _evidence(weights[occurrences.feature_numbers].sum(axis=0))
        evidence = occurrences.sum_by_text(word_evidence)
        sample_logits, pair_logits = np.split(_logits(evidence), [len(sample.labels)])
        pair_grad = 2 * pairing * np.subtract(*np.split(pair_logits, 2))
        logit_grad = np.concatenate(
            [sigmoid(sample_logits) - sample.labels, pair_grad, -pair_grad]
        )
        word_grad = occurrences.sum_by_word(logit_grad / (1 + evidence)) * (
            1 + word_evidence
        )
        optimiser.step(
            occurrences.sum_by_feature(word_grad)
            + inertia * np.tanh(3 * (weights - prior))
        )
        np.maximum(weights, 0, out=weights)
    above_threshold = weights > _MIN_WEIGHT
    return ToxicityModel(
        occurrences.features[above_threshold], weights[above_threshold]
    )


def counterfactual_pairs(
    texts: pa.Array, identity_terms: Sequence[str] = IDENTITY_TERMS
) -> tuple[list[str], list[str]]:
    """Return lowercased sentences containing identity terms, and copies with those terms swapped.

    The standalone terms are appended and paired the same way. Next to a strong insult, a term's
    weight barely affects the logit, so it would otherwise be penalised only in neutral sentences.
    """
    groups = [line.lower().split() for line in identity_terms]
    swaps = {
        term: [t for t in group if t != term]
        for group in groups
        for term in group
        if group[1:]
    }
    if not swaps:
        return [], []
    term_pattern = "|".join(map(re.escape, swaps))
    rng = random.Random(0)
    term_re = re.compile(rf"\b(?:{term_pattern})\b")

    lowercased = pc.utf8_lower(texts)
    candidates = lowercased.filter(
        pc.match_substring_regex(lowercased, term_pattern)
    ).to_pylist()
    sentences = [
        s for text in candidates for s in _SENTENCE.findall(text) if term_re.search(s)
    ]
    originals = sentences + [
        term for sentence in sentences for term in term_re.findall(sentence)
    ]
    return originals, [
        term_re.sub(lambda m: rng.choice(swaps[m[0]]), s) for s in originals
    ]


def _evidence(word_weights: np.ndarray) -> np.ndarray:
    """Convert each word's total weight into its contribution to a text's evidence."""
    return np.expm1(word_weights / _SOFTNESS)


def _logits(evidence: np.ndarray) -> np.ndarray:
    return _NEUTRAL_LOGIT + _SOFTNESS * np.log1p(evidence)


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and byte prefix of each lowercased word."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _OTHER_PUNCTUATION, " "
    )
    words = Words.of(normalized, _WORD_BYTES)
    return parent_indices(words.bounds), words.hashes(), words.heads()


def _hash_features(hashes: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
    """Return feature hashes, with one row for full words and one row per stem length."""
    stems = (
        mix64(prefixes & np.uint64(256**size - 1)) + np.uint64(size)
        for size in _STEM_BYTES
    )
    return np.stack([hashes, *stems])


def _first_occurrences(text_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return np.sort(
        np.unique(hashes + text_indices.view(np.uint64), return_index=True)[1]
    )


class _WordOccurrences:
    """A sparse binary document-term matrix, with a mapping from each word to its ``features``."""

    def __init__(self, texts: pa.Array):
        batches, self.text_count = [], 0
        for text_slice in iter_text_slices(texts):
            text_indices, hashes, prefixes = _tokenize(text_slice)
            first = _first_occurrences(text_indices, hashes)
            batches.append(
                (text_indices[first] + self.text_count, hashes[first], prefixes[first])
            )
            self.text_count += len(text_slice)
        self._text_of, hashes, prefixes = map(np.concatenate, zip(*batches))
        batches.clear()

        words = pa.array(hashes).dictionary_encode()
        self._word_of = words.indices.to_numpy().astype(np.intp)
        word_prefixes = np.empty(len(words.dictionary), np.uint64)
        word_prefixes[self._word_of] = prefixes
        word_features = _hash_features(words.dictionary.to_numpy(), word_prefixes)
        self.features, feature_indices = np.unique(word_features, return_inverse=True)
        self.feature_numbers = feature_indices.reshape(word_features.shape)

    def sum_by_text(self, word_values: np.ndarray) -> np.ndarray:
        return np.bincount(self._text_of, word_values[self._word_of], self.text_count)

    def sum_by_word(self, text_values: np.ndarray) -> np.ndarray:
        """Sum per-text values for each word, zero-padding ``text_values`` to cover all texts."""
        padded = np.pad(text_values, (0, self.text_count - len(text_values)))
        return np.bincount(self._word_of, padded[self._text_of])

    def sum_by_feature(self, word_values: np.ndarray) -> np.ndarray:
        tiled = np.tile(word_values, len(self.feature_numbers))
        return np.bincount(self.feature_numbers.ravel(), tiled)


def _prior_weights(occurrences: _WordOccurrences, labels: np.ndarray) -> np.ndarray:
    """Return the marker weight times each feature's marker probability, given only its own counts.

    Insults tend to co-occur, so the loss alone would drop the redundant ones. Texts are weighted by
    the rarity of their words, so a few near duplicates cannot turn all their words into markers.
    """
    doc_freqs = np.maximum(occurrences.sum_by_word(np.ones(len(labels))), 1)
    word_counts = np.maximum(occurrences.sum_by_text(np.ones_like(doc_freqs)), 1)
    mean_idf = (occurrences.sum_by_text(1 / doc_freqs) / word_counts)[
        : len(labels)
    ] + 1e-9
    text_weights = np.minimum(mean_idf / np.median(mean_idf), 1)

    toxic_counts, clean_counts = (
        occurrences.sum_by_feature(occurrences.sum_by_word(text_weights * y))
        for y in (labels, 1 - labels)
    )
    base_rate = min(labels.mean(), 0.5)
    toxic_log_ratio = toxic_counts * np.log(_MARKER_PURITY / base_rate)
    clean_log_ratio = clean_counts * np.log((1 - base_rate) / (1 - _MARKER_PURITY))
    marker_weights = np.full(len(toxic_counts), _MARKER_STEM_WEIGHT)
    marker_weights[occurrences.feature_numbers[0]] = _MARKER_WORD_WEIGHT
    return marker_weights * sigmoid(_MARKER_LOGIT + toxic_log_ratio - clean_log_ratio)
