"""Tests for domain mixing: posteriors, fitted sampling rates and the resulting copy counts."""

import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from lagline.arrow import create_local_dataframe
from lagline.llm import mixing
from lagline.llm.mixing import (
    apply_mix,
    domain_posteriors,
    fit_domain_model,
    fit_sampling_rates,
    mix_domains,
)
from tests.llm.corpus import collect_by_id, with_conflicting_columns, generate_words
from tests.support import get_physical_plan, collect_rows

SYLLABLES = {"big": "ka lo mi", "mid": "tre pru sno", "small": "ß ö üz"}
SCHEMA = "doc_id long, text string, topic string"


@pytest.fixture(scope="module")
def documents(spark):
    rng, rows = random.Random(11), []
    for doc_id in range(900):
        topic = "small" if doc_id % 9 == 0 else "mid" if doc_id % 9 < 3 else "big"
        text = " ".join(
            generate_words(
                rng, 20_000 if doc_id == 4 else rng.randint(20, 200), SYLLABLES[topic]
            )
        )
        rows.append(
            {"doc_id": doc_id, "text": text, "topic": topic if doc_id % 2 else None}
        )
    rows += [
        {"doc_id": -1, "text": None, "topic": "big"},
        {"doc_id": -2, "text": " \n", "topic": "wordless"},
    ]
    rows += [
        {"doc_id": -3, "text": "kalo trepru"},
        {"doc_id": -4, "text": "unheard"},
        {"text": "ka"},
        rows[0],
    ]
    return with_conflicting_columns(create_local_dataframe(spark, rows, SCHEMA))


@pytest.fixture(scope="module")
def model(documents):
    return fit_domain_model(documents, "topic")


def expected_token_totals(rows) -> np.ndarray:
    return sum(
        row["rate"] * row["n_tokens"] * np.array(row["posteriors"]) for row in rows
    )


def test_expected_totals_match_targets_and_copy_counts_match_rates(documents, model):
    mix_df = mix_domains(
        documents, model, {"big": 2, "mid": 1, "small": 1}, budget=80_000
    )
    actual = collect_by_id(mix_df)
    assert model.domains == ["big", "mid", "small"] and len(actual) == 904
    assert expected_token_totals(actual.values()) == pytest.approx(
        [40_000, 20_000, 20_000], rel=1e-3
    )
    assert all(
        actual[i]["domain"]
        == ("small" if i % 9 == 0 else "mid" if i % 9 < 3 else "big")
        for i in range(900)
    )
    assert min(actual[-3]["posteriors"][:2]) > 0.05
    assert actual[-4]["posteriors"] == pytest.approx(np.exp(model.log_priors))
    assert actual[-1]["copies"] == actual[-2]["copies"] == 0
    assert all(abs(row["copies"] - row["rate"]) < 1 for row in actual.values())
    assert sum(row["copies"] - row["rate"] for row in actual.values()) == pytest.approx(
        0, abs=50
    )
    resampled_df = apply_mix(documents, mix_df)
    assert resampled_df.columns == documents.columns
    assert Counter(row["doc_id"] for row in collect_rows(resampled_df)) == +Counter(
        {i: row["copies"] for i, row in actual.items()}
    )


def test_trusted_labels_separate_domains_with_identical_text(spark):
    sources = ["hot"] * 60 + ["rare"] * 20 + [None, "new"]
    rows = [
        {"doc_id": i, "text": "all the same words", "topic": source}
        for i, source in enumerate(sources)
    ]
    same_text_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, SCHEMA)
    ).selectExpr("*", "'theirs' AS recorded")
    labelled_df = same_text_df.where("topic != 'new'")
    blended = collect_by_id(
        domain_posteriors(
            same_text_df, fit_domain_model(labelled_df, "topic", trust=0.5)
        )
    )
    text_posteriors = np.array(blended[80]["posteriors"])
    assert blended[81]["posteriors"] == pytest.approx(
        text_posteriors
    ) and text_posteriors.sum() == pytest.approx(1)
    assert blended[60]["posteriors"] == pytest.approx((text_posteriors + [0, 1]) / 2)
    actual = collect_by_id(
        mix_domains(labelled_df, fit_domain_model(labelled_df, "topic", trust=1))
    )
    assert [actual[i]["rate"] for i in range(80)] == pytest.approx(
        [2 / 3] * 60 + [2] * 20
    )
    with pytest.raises(ValueError, match="Trust"):
        fit_domain_model(labelled_df, "topic", trust=2)


def test_solver_matches_projected_gradient_descent_with_active_bounds(spark):
    rng = np.random.default_rng(12)
    tokens = rng.integers(1, 100, 50)
    posteriors = rng.dirichlet([0.6, 0.6, 0.6], 50)
    rows = [
        {"doc_id": i, "n_tokens": int(tokens[i]), "posteriors": posteriors[i].tolist()}
        for i in range(50)
    ]
    df = create_local_dataframe(
        spark, rows, "doc_id long, n_tokens long, posteriors array<double>"
    )
    fitted = fit_sampling_rates(df, [0.75, 0.2, 0.05], max_rate=2.5)
    targets = tokens.sum() * np.array([0.75, 0.2, 0.05])
    actual_rates = np.array(
        [row["rate"] for _, row in sorted(collect_by_id(fitted.rows).items())]
    )
    expected_rates = np.ones(50)
    for _ in range(5000):
        residuals = ((expected_rates * tokens) @ posteriors - targets) / (
            tokens @ posteriors
        )
        expected_rates = np.clip(expected_rates - posteriors @ residuals, 0, 2.5)
    assert (
        expected_rates.min() == actual_rates.min() == 0
        and expected_rates.max() == actual_rates.max() == 2.5
    )
    assert fitted.targets == pytest.approx(targets) and fitted.totals == pytest.approx(
        (actual_rates * tokens) @ posteriors
    )
    assert fitted.totals == pytest.approx(
        (expected_rates * tokens) @ posteriors, abs=1e-3 * tokens.sum()
    )
    with pytest.raises(ArithmeticError, match="After 2 steps"):
        fit_sampling_rates(df, [0.75, 0.2, 0.05], max_steps=2)


def test_upsamples_rare_domain_from_1_to_25_percent(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_COPIES_PER_LOT", 8)
    rng = random.Random(13)
    syllables = SYLLABLES | {"tiny": "xy qw"}
    topics = ["big"] * 200 + ["mid"] * 120 + ["small"] * 76 + ["tiny"] * 4
    rows = [
        dict(
            doc_id=i,
            text=" ".join(generate_words(rng, 60, syllables[topic])),
            lang=topic,
        )
        for i, topic in enumerate(topics)
    ]
    corpus_df = create_local_dataframe(
        spark, rows, "doc_id long, text string, lang string"
    )
    actual = collect_rows(mix_domains(corpus_df, fit_domain_model(corpus_df, "lang")))
    assert expected_token_totals(actual) == pytest.approx([6000] * 4, rel=1e-3)
    assert all(
        row["expected_tokens"] == pytest.approx(row["target_tokens"], rel=1e-3)
        for row in actual
    )
    resampled_rows = collect_rows(
        corpus_pipeline.balance_languages(spark, corpus_df, "unused")
    )
    assert Counter(row["doc_id"] for row in resampled_rows) == +Counter(
        {row["doc_id"]: row["copies"] for row in actual}
    )
    assert 96 <= sum(row["lang"] == "tiny" for row in resampled_rows) <= 104


def test_posteriors_match_naive_bayes_and_ties_break_by_name(spark):
    texts = {
        1: ("b", "x x y"),
        2: ("a", "z z y"),
        3: (None, " x\nz  y\n\ny"),
        5: (None, None),
    }
    texts[4] = None, "x\tx\vx\fz\r\nnew"
    rows = [
        {"doc_id": doc_id, "topic": topic, "text": text}
        for doc_id, (topic, text) in texts.items()
    ]
    df = create_local_dataframe(spark, rows, SCHEMA)
    actual = collect_by_id(mix_domains(df, fit_domain_model(df, "topic")))
    for doc_id, (_, text) in texts.items():
        words = (text or "").split()
        likelihoods = [
            np.prod([training_text.count(word) + 0.5 for word in words])
            for training_text in ("z z y", "x x y")
        ]
        odds = np.power(likelihoods, 1 / np.sqrt(max(len(words), 1)))
        assert actual[doc_id]["posteriors"] == pytest.approx(odds / odds.sum())
    assert actual[5]["domain"] == "a"


def test_posteriors_plan_has_no_python_udfs(documents, model):
    assert not any(
        keyword in get_physical_plan(domain_posteriors(documents, model))
        for keyword in ("Python", "Arrow", "Pandas")
    )


@pytest.mark.parametrize(
    "rows, rates",
    [([], {}), ([{"doc_id": 1, "text": "a b"}, {"doc_id": 2}], {1: 1, 2: 0})],
)
def test_skips_reweighting_without_domains(spark, rows, rates):
    df = create_local_dataframe(spark, rows, SCHEMA)
    assert {
        i: row["rate"]
        for i, row in collect_by_id(
            mix_domains(df, fit_domain_model(df, "topic"))
        ).items()
    } == rates


@pytest.mark.parametrize("targets", [{"other": 1}, {"big": -1, "mid": 2}, {"big": 0}])
def test_rejects_invalid_targets(documents, model, targets):
    with pytest.raises(ValueError):
        mix_domains(documents, model, targets)
