"""Compare language identification with a reference that uses exact n-gram sets. All languages and texts are synthetic."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex
from pyspark.sql.functions import col, lit

from lagline.arrow import create_local_dataframe
from lagline.llm import language_id
from lagline.llm.language_id import (
    LanguageFilters,
    fit_language_filters,
    identify_languages,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    assign_random_ids,
    create_dirty_documents_df,
    with_conflicting_columns,
    generate_words,
)
from tests.support import collect_rows

SYLLABLES = {
    "ka": "ka lo mi nu pe ra si to vu ze an el",
    "ko": "ko lä mi nü pe ro sch to vu ze ung el",
    "cy": "ка ло ми ну пе ра си то",
    "ha": "語 文 字 書 言 葉 𠀋",
    "de": "कि को मु ने रा सी",
}


def generate_sentence(rng: random.Random, language: str, word_count: int) -> str:
    return (
        " ".join(generate_words(rng, word_count, SYLLABLES[language])).capitalize()
        + "."
    )


def create_labelled_df(spark, examples):
    return create_local_dataframe(
        spark,
        [{"lang": lang, "text": text} for lang, text in examples],
        "lang string, text string",
    )


def grams(text: str | None) -> list[str]:
    padded = [
        f" {word} " for word in regex.findall(r"[\p{L}\p{M}]+", (text or "").lower())
    ]
    ngrams = [
        word[i : i + order]
        for word in padded
        for order in (1, 2, 3, 4)
        for i in range(len(word) - order + 1)
    ]
    return [gram for gram in ngrams if gram != " "]


def expected_language_predictions(
    examples, texts, min_share: float
) -> dict[int, tuple]:
    counts = defaultdict(Counter)
    for language, text in examples:
        counts[language].update(grams(text))
    frequencies = {
        lang: Counter(
            {gram: n / lang_counts.total() for gram, n in lang_counts.items()}
        )
        for lang, lang_counts in counts.items()
    }
    profiles = {
        lang: {
            gram
            for gram in freqs
            if freqs[gram]
            >= max(min_share, *(0.25 * other[gram] for other in frequencies.values()))
        }
        for lang, freqs in frequencies.items()
    }
    doc_counts = Counter(language for language, _ in examples)
    predictions = {}
    for doc_id, ngrams in zip(texts, map(grams, texts.values())):
        scores = {
            lang: sum(gram in profile for gram in ngrams) / max(len(ngrams), 1)
            for lang, profile in profiles.items()
        }
        best, second, *_ = sorted(
            scores, key=lambda lang: (-scores[lang], -doc_counts[lang], lang)
        )
        predictions[doc_id] = (
            best if ngrams else "und",
            scores[best],
            scores[best] - scores[second],
        )
    return predictions


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(0)
    return [
        (lang, generate_sentence(rng, lang, 40))
        for lang in [*SYLLABLES, "ko"]
        for _ in range(12)
    ]


@pytest.fixture(scope="module")
def filters(spark, examples):
    return fit_language_filters(
        create_labelled_df(spark, examples), min_share=3e-4, probes=3
    )


@pytest.mark.parametrize("window_bytes", [3, 2**16])
def test_predictions_match_reference_for_any_window_size(
    spark, examples, filters, window_bytes
):
    rng = random.Random(1)
    mixed_texts = [
        f"{generate_sentence(rng, primary, 3)}—{generate_sentence(rng, secondary, 1)}"
        for primary in SYLLABLES
        for secondary in SYLLABLES
    ]
    texts = assign_random_ids([*EDGE_CASE_TEXTS, "12 + 3 🙂", "λόγος", *mixed_texts])
    expected = expected_language_predictions(examples, texts, 3e-4)
    actual = collect_by_id(
        identify_languages(create_documents_df(spark, texts), filters, window_bytes)
    )
    for doc_id, (language, score, margin) in expected.items():
        assert [actual[doc_id]["score"], actual[doc_id]["margin"]] == pytest.approx(
            [score, margin], abs=1e-6
        )
        assert actual[doc_id]["lang_pred"] == language or (score and not margin)


def test_filters_are_independent_of_partitioning_and_merge_batch_size(
    spark, examples, filters, monkeypatch
):
    monkeypatch.setattr(language_id, "_COUNTS_PER_MERGE", 200)
    invalid_examples = [
        (None, "unlabelled words"),
        ("digits", "123"),
        ("nothing", None),
    ]
    training_df = with_conflicting_columns(
        create_labelled_df(spark, examples + invalid_examples).repartition(5)
    )
    refitted = fit_language_filters(training_df, min_share=3e-4, probes=3)
    assert refitted.languages == filters.languages == ["ko", "cy", "de", "ha", "ka"]
    assert np.array_equal(refitted.slices, filters.slices)


def test_scores_correct_for_false_positives_in_saturated_filter(spark):
    rng = random.Random(2)
    alphabet = " ".join(map(chr, range(0x4E00, 0x4E20)))
    large_vocab_examples = [("rich", " ".join(generate_words(rng, 3000, alphabet)))]
    saturated_filters = fit_language_filters(
        create_labelled_df(
            spark, [*large_vocab_examples, ("ka", generate_sentence(rng, "ka", 400))]
        ),
        slots=2**13,
        probes=1,
    )
    rates = dict(
        zip(saturated_filters.languages, saturated_filters.false_positive_rates())
    )
    assert rates["rich"] > 0.5 > 0.15 > rates["ka"]
    unknown_text = " ".join(
        generate_words(rng, 1500, " ".join(map(chr, range(0xAC00, 0xB400))))
    )
    text = f"{generate_sentence(rng, 'ka', 300)} {unknown_text}"
    known_fraction = 1 - len(grams(unknown_text)) / len(grams(text))
    assert known_fraction + (1 - known_fraction) * rates["ka"] < rates["rich"]
    (row,) = collect_rows(
        identify_languages(create_documents_df(spark, {1: text}), saturated_filters)
    )
    assert (row["lang_pred"], row["score"]) == (
        "ka",
        pytest.approx(known_fraction, abs=0.05),
    )


def test_many_languages_with_shared_boilerplate_and_label_noise(spark):
    rng = random.Random(3)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    languages = {f"l{i:02}": " ".join(rng.sample(syllables, 10)) for i in range(20)}
    footer = " ".join(generate_words(rng, 8, languages["l00"]))
    training = [
        (
            rng.choice(list(languages)) if i == 0 else lang,
            " ".join([*generate_words(rng, 80, lang_syllables), footer]),
        )
        for lang, lang_syllables in languages.items()
        for i in range(15)
    ]
    expected = dict(enumerate(list(languages) * 5))
    holdout_df = create_documents_df(
        spark,
        {
            doc_id: " ".join(generate_words(rng, 10, languages[lang]))
            for doc_id, lang in expected.items()
        },
    )
    actual = collect_by_id(
        identify_languages(
            holdout_df, fit_language_filters(create_labelled_df(spark, training))
        )
    )
    assert {doc_id: row["lang_pred"] for doc_id, row in actual.items()} == expected


def test_long_text_is_scored_in_full(spark, filters):
    rng = random.Random(4)
    text = (
        generate_sentence(rng, "ka", 1000) * 200
        + generate_sentence(rng, "cy", 1000) * 500
    )
    (row,) = collect_rows(
        identify_languages(create_documents_df(spark, {1: text}), filters).drop("text")
    )
    assert row["lang_pred"] == "cy" and 0.6 < row["score"] < 5 / 7 + 0.01


def test_breaks_ties_by_language_frequency_then_name(spark):
    tied_examples = [
        ("b", "word"),
        ("c", "word"),
        ("c", "word"),
        ("d", "word"),
        ("d", "word"),
    ]
    actual = collect_by_id(
        identify_languages(
            create_documents_df(spark, {1: "word", 2: "λ"}),
            fit_language_filters(create_labelled_df(spark, tied_examples)),
        )
    )
    assert [tuple(row.values())[1:] for row in actual.values()] == [
        ("c", 1, 0),
        ("c", 0, 0),
    ]


def test_handles_dirty_rows_and_empty_tables(spark, filters):
    dirty_df = create_dirty_documents_df(
        spark, assign_random_ids([*EDGE_CASE_TEXTS, "́"])
    )
    actual = collect_rows(identify_languages(dirty_df, filters))
    assert len(actual) == dirty_df.count() and all(
        row["count"] == "theirs" for row in actual
    )
    assert all(
        (row["lang_pred"] != "und") == any(map(str.isalpha, row["text"] or ""))
        for row in actual
    )
    assert identify_languages(dirty_df.limit(0), filters).collect() == []
    untrained_result_df = identify_languages(
        dirty_df, fit_language_filters(create_labelled_df(spark, []))
    )
    assert set(
        untrained_result_df.select("lang_pred", "score", "margin").collect()
    ) == {("und", 0, 0)}


def test_rejects_filters_too_large_to_broadcast(spark):
    training_df = spark.range(9).select(
        col("id").alias("lang"), lit("word").alias("text")
    )
    with pytest.raises(ValueError, match="more than 8 values"):
        fit_language_filters(training_df, slots=language_id.MAX_FILTER_BYTES)


def test_streaming_with_saved_filters_matches_batch(spark, filters, tmp_path):
    rng = random.Random(5)
    batch_df = create_documents_df(
        spark,
        assign_random_ids(
            [
                *EDGE_CASE_TEXTS,
                *(generate_sentence(rng, lang, 20) for lang in SYLLABLES),
            ]
        ),
    )
    batch_df.write.parquet(f"{tmp_path}/inbox")
    filters.save(spark, f"{tmp_path}/filters")
    stream_df = spark.readStream.schema(batch_df.schema).parquet(f"{tmp_path}/inbox")
    predictions_df = identify_languages(
        stream_df, LanguageFilters.load(spark, f"{tmp_path}/filters")
    )
    writer = predictions_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", f"{tmp_path}/progress"
    )
    writer.start(f"{tmp_path}/judged").awaitTermination()
    assert collect_by_id(spark.read.parquet(f"{tmp_path}/judged")) == collect_by_id(
        identify_languages(batch_df, filters)
    )


def test_saves_and_loads_empty_filters(spark, tmp_path):
    fit_language_filters(create_labelled_df(spark, []), orders=[2], slots=128).save(
        spark, str(tmp_path)
    )
    languages, slices, orders, _ = LanguageFilters.load(spark, str(tmp_path))
    assert (languages, slices.shape, orders) == ([], (0, 128), (2,))
