"""Tests for quality, toxicity and language classifiers: held-out accuracy and model properties."""

import shutil
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gaugehouse.llm import queries
from gaugehouse.llm.language import fit_language_model, identify_languages
from gaugehouse.llm.quality_classifier import (
    FEATURES,
    apply_discriminant,
    fit_discriminant,
    score_quality,
)
from gaugehouse.llm.toxicity import TrainingConfig, fit_toxicity_model, score_toxicity
from tests.llm.support import (
    collect_column,
    documents,
    make_labels_df,
    random_text,
    read_sample_column,
)
from tests.support import create_df

# Syllables of three synthetic languages.
LANGUAGE_SYLLABLES = {
    "aa": "ka lo mi ren tu sha".split(),
    "bb": "sch ung ei ber keit zu".split(),
    "cc": "да но ве сти ра ку".split(),
}
CLASSIFIER_QUERIES = {
    "quality": (queries.quality_scores, "labels", "predicted", (2, 4)),
    "toxic": (queries.toxicity_scores, "labels", "predicted", (0, 5)),
    "lang": (queries.document_languages, "documents", "lang_pred", (2, 4)),
}


def is_held_out(doc_id, fold, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds == fold


@pytest.mark.parametrize(
    "name, least_recall", [("quality", 0.95), ("toxic", 0.9), ("lang", 0.98)]
)
def test_held_out_recall_meets_threshold_for_every_class(
    spark, large_data_dir, name, least_recall
):
    query, table, prediction_column, fold = CLASSIFIER_QUERIES[name]
    true_labels = read_sample_column(large_data_dir, table, name)
    rows = query(spark, large_data_dir).collect()
    assert all(row.held_out == is_held_out(row.doc_id, *fold) for row in rows)
    assert all(0 <= row.score <= 1 for row in rows)
    for label in set(true_labels.values()):
        held_out_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert (
            np.mean([row[prediction_column] == label for row in held_out_rows])
            >= least_recall
        )


@pytest.mark.parametrize("name", CLASSIFIER_QUERIES)
def test_held_out_labels_do_not_leak_into_scores(spark, tiny_data_dir, tmp_path, name):
    query, table, _, fold = CLASSIFIER_QUERIES[name]
    original_table = pq.read_table(f"{tiny_data_dir}/{table}.parquet")
    label_override = {name: "xx" if name == "lang" else 1}
    corrupted_rows = [
        row | label_override if is_held_out(row["doc_id"], *fold) else row
        for row in original_table.to_pylist()
    ]
    shutil.copyfile(
        f"{tiny_data_dir}/documents.parquet", tmp_path / "documents.parquet"
    )
    pq.write_table(
        pa.Table.from_pylist(corrupted_rows, original_table.schema),
        tmp_path / f"{table}.parquet",
    )
    scores = [
        collect_column(query(spark, input_dir), "score")
        for input_dir in (tiny_data_dir, str(tmp_path))
    ]
    assert scores[0] == pytest.approx(scores[1])


def test_discriminant_matches_qda_formula_and_separates_classes_by_variance(spark):
    labels = np.arange(600) % 2
    noise = np.random.default_rng(1).normal(size=(600, len(FEATURES)))
    features = (noise * np.where(labels, 1, 3)[:, None]).astype(np.float32)
    features_df = create_df(
        spark, enumerate(features.tolist()), "doc_id long, features array<float>"
    )
    model = fit_discriminant(
        features_df, make_labels_df(spark, labels), pooling=0, shrinkage=0
    )
    scores = np.array(collect_column(apply_discriminant(features_df, model), "score"))

    def gaussian_density(samples):
        covariance = np.cov(samples.T, bias=True)
        centered = features - samples.mean(axis=0)
        squared_distances = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(covariance), centered
        )
        return np.exp(-squared_distances / 2) / np.sqrt(np.linalg.det(covariance))

    negative_density, positive_density = (
        gaussian_density(features[labels == label]) for label in (0, 1)
    )
    assert scores == pytest.approx(
        positive_density / (negative_density + positive_density), abs=1e-5
    )
    assert np.mean((scores > 0.5) == labels) > 0.97


def test_single_class_labels_produce_constant_scores(spark):
    docs = documents(spark, [random_text(1), random_text(2), None, "$$$"])
    labels = make_labels_df(spark, [1, 1, None])
    assert collect_column(score_quality(docs, labels), "score") == pytest.approx(
        [0.75] * 4
    )
    toxicity_scores = collect_column(
        score_toxicity(docs, fit_toxicity_model(docs, labels)), "score"
    )
    assert toxicity_scores == pytest.approx([0.6] * 4)


def test_factorization_machine_learns_interactions_that_linear_model_cannot(spark):
    # Fictional insults and groups: each insult is toxic only when paired with its target group.
    cases = list(product(["grubbish", "snarvel", ""], ["elves", "gnomes", ""])) * 40
    labels = [
        int(case in (("grubbish", "elves"), ("snarvel", "gnomes"))) for case in cases
    ]
    texts = [
        f"{insult} {random_text(n, 10)} {group}"
        for n, (insult, group) in enumerate(cases)
    ]
    texts[-9] = f"grubbish {random_text(0, 30_000)} elves"
    docs = documents(spark, texts)
    train_labels = make_labels_df(spark, labels[:270])

    def count_held_out_errors(rank):
        model = fit_toxicity_model(docs, train_labels, TrainingConfig(rank=rank))
        scores = collect_column(score_toxicity(docs, model), "score")
        return sum(
            (score >= 0.5) != label for score, label in zip(scores[270:], labels[270:])
        )

    assert count_held_out_errors(rank=8) == 0 and count_held_out_errors(rank=0) >= 10


def test_identifies_languages_and_proportions_in_multilingual_text(spark):
    langs = [lang for lang in LANGUAGE_SYLLABLES for _ in range(10)]
    train_texts = [
        random_text(seed, 200, LANGUAGE_SYLLABLES[lang])
        for seed, lang in enumerate(langs)
    ]
    model = fit_language_model(
        documents(spark, [*train_texts, "123", "xyz"], langs=[*langs, "dd", None])
    )

    def make_text(lang, num_chars):
        return random_text(99, num_chars, LANGUAGE_SYLLABLES[lang])[:num_chars] + " "

    texts = [
        make_text("bb", 20),
        make_text("aa", 3000) + make_text("cc", 8),
        make_text("aa", 900) + make_text("bb", 2100),
        make_text("cc", 1500) + make_text("aa", 900) + make_text("bb", 600),
        "12 + 34 !",
        None,
    ]
    predictions = sorted(identify_languages(documents(spark, texts), model).collect())
    assert model.languages == list(LANGUAGE_SYLLABLES)
    assert [row.lang_pred for row in predictions] == [
        "bb",
        "aa",
        "bb",
        "cc",
        "und",
        "und",
    ]
    expected_mixtures = [
        {"bb": 1},
        {"aa": 1},
        {"bb": 0.7, "aa": 0.3},
        {"cc": 0.5, "aa": 0.3, "bb": 0.2},
    ]
    for row, expected in zip(predictions, [*expected_mixtures, {}, {}]):
        assert dict(row.mixture) == pytest.approx(expected, abs=0.03)
        assert row.score == max(dict(row.mixture).values(), default=0)


def test_distinguishes_ideographic_scripts_with_unseen_trigrams(spark):
    # Two synthetic languages with disjoint sets of 500 ideographs.
    scripts = {"x": range(0x4E00, 0x4E00 + 500), "y": range(0x6000, 0x6000 + 500)}

    def make_texts(seed, count):
        return [
            random_text(seed, count, list(map(chr, code_points)))
            for code_points in scripts.values()
        ]

    model = fit_language_model(
        documents(spark, make_texts(1, 600), langs=list(scripts))
    )
    held_out_texts = [text for seed in range(2, 12) for text in make_texts(seed, 2)]
    assert (
        collect_column(
            identify_languages(documents(spark, held_out_texts), model), "lang_pred"
        )
        == [*"xy"] * 10
    )


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(
            documents(spark, ["a"] * 3, langs=["x", "y", "z"]), max_languages=2
        )
