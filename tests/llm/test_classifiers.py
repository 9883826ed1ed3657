import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from holdfast.llm.boosting import fit_calibrated_trees, fit_isotonic
from holdfast.llm.examples import sample_labelled_texts
from holdfast.llm.network import fit_network, fit_temperature, sigmoid
from holdfast.llm.quality import (
    WORD_SHAPE_ROWS,
    RandomIndex,
    train_word_vectors,
    train_quality_classifier,
)
from holdfast.llm.toxicity import (
    LEXICON_THRESHOLDS,
    N_FEATURES,
    PREFIX_WIDTHS,
    ToxicityFeaturizer,
    normalize_words,
    train_toxicity_classifier,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    to_sorted_tuples,
)

TRAINERS = [train_quality_classifier, train_toxicity_classifier]
EMPTY_TERMS_TABLE = pa.schema(
    {"width": pa.int32(), "term": pa.string(), "toxic": pa.int64(), "clean": pa.int64()}
).empty_table()


def make_labels_df(spark, rows):
    return spark.createDataFrame(
        [(doc_id, label, label) for doc_id, label in rows],
        "doc_id long, quality int, toxic int",
    )


def collect_scores(classifier, docs):
    return to_sorted_tuples(docs.select("doc_id", "text", classifier.score(docs)))


@pytest.mark.parametrize("train", TRAINERS)
def test_edge_case_rows_get_valid_probabilities(spark, train):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    labels = make_labels_df(
        spark,
        [
            (1, 1),
            (1, 1),
            (2, 0),
            (3, 0),
            (4, 1),
            (6, None),
            (7, 1),
            (8, 0),
            (None, 1),
            (2**40, 0),
            (55, 1),
        ],
    )
    scores = collect_scores(train(docs, labels), docs)
    assert to_sorted_tuples(row[:2] for row in scores) == to_sorted_tuples(
        EDGE_CASE_ROWS
    )
    assert all(0 <= row[2] <= 1 for row in scores)
    assert (
        len({round(score, 9) for _, text, score in scores if not (text or "").strip()})
        == 1
    )


@pytest.mark.parametrize("train", TRAINERS)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, train):
    docs = make_documents_df(spark, EDGE_CASE_ROWS[:4])
    empty_docs = make_documents_df(spark, [])
    untrained = train(empty_docs, make_labels_df(spark, []))
    assert collect_scores(untrained, empty_docs) == []
    assert {row[2] for row in collect_scores(untrained, docs)} == {0.5}
    assert [
        row[2]
        for row in collect_scores(
            train(docs, make_labels_df(spark, [(1, 0), (2, 0)])), docs
        )
    ] == pytest.approx([0.25] * 4)


def test_sampling_limits_size_deduplicates_and_resolves_label_conflicts(spark):
    docs = make_documents_df(
        spark, [(1, "a"), (2, "a"), (3, "b"), (4, None), (5, "c"), (6, "d")]
    )
    labels = make_labels_df(
        spark, [(1, 0), (2, 1), (3, 0), (3, 1), (4, 0), (5, 7), (6, None)]
    )
    assert to_sorted_tuples(
        sample_labelled_texts(docs, labels, "toxic", 10, "doc_id", "text").drop("key")
    ) == [("", 0), ("a", 1), ("b", 1)]
    assert (
        sample_labelled_texts(docs, labels, "toxic", 1, "doc_id", "text").count() == 1
    )


def test_context_vectors_sum_neighbouring_index_vectors():
    index = RandomIndex(word_rows=64, dimensions=8)
    texts = ["a b c", "", "b A!"]
    expected = np.zeros((64 + WORD_SHAPE_ROWS, 8))
    vectors = index.vectors()
    for text in filter(None, texts):
        for row_indices in index.rows(pa.array(text.split())):
            for left, right in zip(row_indices, row_indices[1:]):
                expected[left] += vectors[right]
                expected[right] += np.roll(vectors[left], 1)
    assert (
        index.accumulate(iter([pa.record_batch({"text": texts})])) == expected
    ).all()


def test_word_vectors_are_partition_invariant_and_pooled_without_truncation(spark):
    single_partition, multi_partition = (
        train_word_vectors(make_documents_df(spark, EDGE_CASE_ROWS, n_partitions))
        for n_partitions in (1, 5)
    )
    assert (single_partition.table == multi_partition.table).all()
    long_text = "same " * 40_000 + "other " * 40_000
    assert single_partition.pooled(pa.array([long_text]))[0, :48] == pytest.approx(
        single_partition.pooled(pa.array(["same other"]))[0, :48], abs=1e-3
    )


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (points.prod(axis=1) > 0).astype(float)
    assert (
        np.mean(
            (
                fit_network(points[:2000], labels[:2000]).probabilities(points[2000:])
                > 0.5
            )
            == labels[2000:]
        )
        > 0.95
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    assert fit_temperature(
        3 * logits, (rng.random(20_000) < sigmoid(logits)).astype(float)
    ) == pytest.approx(3, rel=0.1)


def test_trees_are_calibrated_on_feature_interaction():
    rng = np.random.default_rng(0)
    points = rng.random((8000, 3))
    true_probs = np.where((points[:, 0] > 0.5) & (points[:, 1] > 0.5), 0.8, 0.1)
    trees = fit_calibrated_trees(
        points[:6000], (rng.random(8000) < true_probs).astype(float)[:6000]
    )
    assert np.abs(trees.probabilities(points[6000:]) - true_probs[6000:]).mean() < 0.05


def test_isotonic_fit_pools_ties_and_adjacent_violators():
    knots, fitted_values = fit_isotonic(
        np.array([1.0, 2, 2, 3, 4, 5]), np.array([0.0, 1, 1, 0, 0, 1])
    )
    assert np.interp([0, 1, 2, 3, 4, 5, 9], knots, fitted_values).tolist() == [
        0,
        0,
        0.5,
        0.5,
        0.5,
        1,
        1,
    ]


def test_normalizes_obfuscated_words():
    normalized, is_obfuscated = normalize_words(
        pa.array(["Id10t!", "$tupid", "m.o.r.o.n", "(Fine),", "2024", "it's", "..."])
    )
    assert normalized.to_pylist() == [
        "idiot",
        "stupid",
        "moron",
        "fine",
        "2024",
        "it's",
        "",
    ]
    assert is_obfuscated.tolist() == [True, True, True, False, False, False, False]


def test_targeted_insult_requires_nearby_second_person_pronoun_in_same_text():
    # Synthetic toxic text. The fourth of the last twelve features is the density of targeted insults.
    features = ToxicityFeaturizer(EMPTY_TERMS_TABLE)(
        pa.array(["you are an idiot", "you a b c d e f idiot", "thank you", "idiot"])
    )
    assert features.shape == (4, N_FEATURES) and features[:, -9].tolist() == [
        0.25,
        0,
        0,
        0,
    ]


def test_leave_one_out_lexicon_features_and_tree_scores_match_reference(spark):
    rng = random.Random(0)
    # Synthetic toxic terms, including one that is 100 characters long.
    toxic_terms = ["zorg" + suffix for suffix in ("", "a", "ab", "abc", "x" * 96)]
    labels = [int(i % 3 == 0) for i in range(90)]
    texts = [
        " ".join(
            [
                generate_text(rng, 12),
                *rng.choices(toxic_terms, k=3 * labels[i] + (i < 3)),
            ]
        )
        for i in range(90)
    ]
    classifier = train_toxicity_classifier(
        make_documents_df(spark, enumerate(texts)),
        make_labels_df(spark, enumerate(labels)),
    )
    assert toxic_terms[-1] in classifier.features.terms["term"].to_pylist()

    def reference_lexicon_features(held_out_index: int):
        for width in PREFIX_WIDTHS:
            clean_counts, toxic_counts = counts_by_label = Counter(), Counter()
            for i in set(range(len(texts))) - {held_out_index}:
                counts_by_label[labels[i]].update(
                    word[: width or None] for word in set(texts[i].split())
                )
            counts = [
                (
                    toxic_counts[word[: width or None]],
                    clean_counts[word[: width or None]],
                )
                for word in texts[held_out_index].split()
            ]
            yield from (
                np.mean(
                    [t >= min_toxic and c <= max_clean_ratio * t for t, c in counts]
                )
                for min_toxic, max_clean_ratio in LEXICON_THRESHOLDS
            )
            yield max(
                (t / (c + 1) for t, c in counts if t >= 2 and c <= t / 4), default=0
            )

    expected = np.array(
        [list(reference_lexicon_features(i)) for i in range(len(texts))]
    )
    assert classifier.features(pa.array(texts), np.array(labels))[
        :, : expected.shape[1]
    ] == pytest.approx(expected)

    calibrated = classifier.trees
    trees = classifier.trees.trees
    for row, score in zip(
        classifier.features(pa.array(texts)), classifier.probabilities(pa.array(texts))
    ):
        margin = trees.prior
        for features, thresholds, leaves in zip(
            trees.features, trees.thresholds, trees.leaves
        ):
            node = 1
            while node < len(leaves):
                node = 2 * node + (row[features[node]] > thresholds[node])
            margin += leaves[node - len(leaves)]
        assert score == pytest.approx(
            np.interp(margin, calibrated.margins, calibrated.levels)
        )
