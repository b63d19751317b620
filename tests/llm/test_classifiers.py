"""Test the toxicity and quality classifiers on held-out data. All texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from parcelproof.llm.quality import fit_quality, fit_temperature, score_quality
from parcelproof.llm.toxicity import counterfactual_pairs, fit_toxicity, score_toxicity
from parcelproof.llm.training import Sample, fit_on_sample, sigmoid
from parcelproof.llm.word_vectors import DIMENSIONS, build_word_vectors
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    with_conflicting_columns,
    words,
)

LABELS_SCHEMA = "doc_id bigint, label int"
INSULTS = [f"grox{suffix}" for suffix in ("ling", "head", "face", "wit")] + [
    "fulch",
    "zizzard",
]


def make_sample(examples) -> Sample:
    texts = pa.array([text for text, _ in examples], pa.string())
    return Sample(texts, np.array([label for _, label in examples], float))


def collect_labelled_sample(docs, labels, **limits) -> Sample:
    return fit_on_sample(lambda sample: sample, docs, labels, **limits)


def score_texts(model, *texts) -> np.ndarray:
    return model.score(pa.array(texts, pa.string()))


def generate_toxicity_examples(rng, count):
    insults = (rng.choice(INSULTS) if n % 5 == 0 else "" for n in range(count))
    return [
        (f"{generate_text(rng, 4)} {word} {generate_text(rng, 4)}", bool(word))
        for word in insults
    ]


def generate_quality_examples(rng, count):
    corruptions = [
        lambda tokens: " | ".join(tokens),
        lambda tokens: "!! ".join(tokens).upper(),
        lambda tokens: " ".join(word for word in tokens[:5] for _ in range(15)),
    ]
    return [
        (
            (generate_text(rng, 10), 1)
            if n % 5
            else (rng.choice(corruptions)(words(rng, 70)), 0)
        )
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def toxicity():
    return fit_toxicity(make_sample(generate_toxicity_examples(random.Random(1), 400)))


@pytest.fixture(scope="module")
def quality(spark):
    examples = generate_quality_examples(random.Random(2), 500)
    vectors = build_word_vectors(make_df(spark, "text string", examples))
    return fit_quality(make_sample(examples), vectors)


def test_sampling_applies_row_and_byte_limits_without_truncating_texts(spark):
    docs = make_df(spark, DOCS_SCHEMA, [(n, f"{n:010}") for n in range(100)])
    labels = make_df(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(100)])
    row_limited = collect_labelled_sample(docs, labels, max_rows=30)
    assert [
        int(text) % 2 for text in row_limited.texts.to_pylist()
    ] == row_limited.labels.tolist()
    assert len(row_limited.texts) == 30
    assert (
        collect_labelled_sample(docs.repartition(3), labels, max_bytes=95).texts
        == row_limited.texts[:10]
    )


def test_sampling_handles_nulls_and_duplicates(spark):
    docs = make_df(
        spark,
        DOCS_SCHEMA,
        [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")],
    )
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(1, 1), (1, 0), (2, 1), (3, None), (4, 7), (None, 1), (5, 1)],
    )
    sample = collect_labelled_sample(
        with_conflicting_columns(docs, "label draw"),
        with_conflicting_columns(labels, "text"),
    )
    assert sorted(zip(sample.texts.to_pylist(), sample.labels)) == [("", 1), ("a", 0.5)]


def test_toxicity_on_held_out_texts(toxicity):
    held_out = make_sample(generate_toxicity_examples(random.Random(3), 300))
    assert ((toxicity.score(held_out.texts) >= 0.5) == held_out.labels).all()


def test_toxicity_is_robust_to_case_punctuation_and_text_length(toxicity):
    long_text = generate_text(random.Random(4), 30_000)
    assert (
        score_texts(toxicity, f"{long_text} fulch", "“FULCH”—ba", "ba,Zizzard!") > 0.5
    ).all()
    assert score_texts(toxicity, long_text)[0] < 0.01


def test_counterfactuals_only_swap_identity_terms_within_a_category():
    texts = pa.array(
        ["Elves sing. The shelves stay!\nA tall dwarf", None, "Nobody here."]
    )
    originals, swapped = counterfactual_pairs(
        texts, ["elves trolls", "dwarf gnome", "alone"]
    )
    assert list(zip(originals, swapped)) == [
        ("elves sing", "trolls sing"),
        ("a tall dwarf", "a tall gnome"),
        ("elves", "trolls"),
        ("dwarf", "gnome"),
    ]
    assert counterfactual_pairs(texts, []) == ([], [])


def test_counterfactual_pairing_removes_false_positives_on_neutral_identity_mentions():
    rng = random.Random(5)
    groups = ["elves trolls gnomes pixies"]
    positives = [
        (f"Elves are {rng.choice(INSULTS)}. {generate_text(rng, 3)}", 1)
        for _ in range(90)
    ]
    negatives = [
        (f"Trolls and gnomes are here. {generate_text(rng, 3)}", 0) for _ in range(200)
    ]
    sample = make_sample(positives + negatives)
    neutral = [f"Elves are here. {generate_text(rng, 3)}" for _ in range(20)]
    toxic = [
        f"{group} are {insult}." for group in groups[0].split() for insult in INSULTS
    ]

    baseline, debiased = (
        fit_toxicity(sample, groups, pairing=weight) for weight in (0, 1)
    )
    assert (score_texts(baseline, *neutral) >= 0.5).all()
    assert (score_texts(debiased, *neutral) < 0.1).all() and (
        score_texts(debiased, *toxic) >= 0.5
    ).all()


def test_words_in_the_same_contexts_get_the_same_vector(spark):
    texts = ["the cat sleeps", "the dog sleeps", "buy | now", None, "", "alone"]
    vectors = build_word_vectors(make_df(spark, "text string", zip(texts)))
    cat, dog, bar, alone = vectors.pool(pa.array(["cat", "dog", "|", "alone"]))[
        :, :DIMENSIONS
    ]
    assert (
        cat @ dog == pytest.approx(1, abs=1e-6) and cat @ bar < 0.5 and not alone.any()
    )
    single_partition_vectors = build_word_vectors(
        make_df(spark, "text string", zip(texts)).coalesce(1)
    )
    assert (single_partition_vectors.table == vectors.table).all()


def test_pooling_covers_entire_long_text(quality):
    a, b = quality.vectors.pool(pa.array(["ba", "ke"]))[:, :DIMENSIONS]
    (pooled,) = quality.vectors.pool(pa.array(["ba " * 6000 + "ba ba ke ke " * 1500]))
    assert pooled == pytest.approx(
        [*(0.75 * a + 0.25 * b), *(0.5 * abs(a - b))], abs=1e-3
    )


def test_quality_on_held_out_texts(quality):
    held_out = make_sample(generate_quality_examples(random.Random(6), 300))
    scores = quality.score(held_out.texts)
    assert np.mean((scores >= 0.7) == held_out.labels) > 0.98
    assert scores.mean() == pytest.approx(held_out.labels.mean(), abs=0.02)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < sigmoid(logits)).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)


def test_scores_all_edge_case_and_duplicate_rows(spark, toxicity, quality):
    docs = make_df(
        spark, DOCS_SCHEMA, [*enumerate(EDGE_CASE_TEXTS)] * 2 + [(None, "ba")]
    )
    docs = with_conflicting_columns(docs, "score row")
    for score, model, max_blank_score in (
        (score_toxicity, toxicity, 1e-4),
        (score_quality, quality, 0),
    ):
        rows = score(docs, model).collect()
        assert (
            len(rows) == 2 * len(EDGE_CASE_TEXTS) + 1
            and len(set(rows)) == len(EDGE_CASE_TEXTS) + 1
        )
        assert all(
            0 <= row.score <= (1 if (row.text or "").strip() else max_blank_score)
            for row in rows
        )
        assert score(make_df(spark, DOCS_SCHEMA, []), model).collect() == []


@pytest.mark.parametrize("count", [0, 1, 9])
def test_rejects_nothing_without_toxic_or_low_quality_training_examples(quality, count):
    assert (
        score_texts(fit_toxicity(make_sample([("ba ke", 0)] * count)), "fulch")[0]
        < 0.01
    )
    assert (
        score_texts(
            fit_quality(make_sample([("ba ke", 1)] * count), quality.vectors), "ba"
        )[0]
        == 1
    )


@pytest.mark.parametrize("text", ["", "ba ke"])
def test_fits_on_single_toxic_or_low_quality_example(quality, text):
    assert 0 <= score_texts(fit_toxicity(make_sample([(text, 1)])), "ba")[0] <= 1
    assert (
        score_texts(fit_quality(make_sample([(text, 0)]), quality.vectors), text)[0]
        < 0.5
    )
