"""Compare fill-in-the-middle with a string-slicing reference implementation. All test texts are synthetic."""

import hashlib
import random
import re

import pytest

from lagline.arrow import create_local_dataframe
from lagline.llm.infilling import Sentinels, fill_in_middle, restore_order
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    assign_random_ids,
    create_dirty_documents_df,
)
from tests.support import get_physical_plan, collect_rows

OUTPUT_COLUMNS = ["n", "form", "prefix_chars", "middle_chars", "output", "restored"]


def expected_infill(
    doc_id,
    text,
    percent=90,
    spm_percent=20,
    seed=1,
    sentinels=Sentinels(),
    whole_lines=False,
) -> dict:
    text, digest = text or "", hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    first_draw, second_draw, sample_draw, form_draw = (
        int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)
    )
    if (
        doc_id is None
        or not text
        or any(sentinel in text for sentinel in sentinels)
        or sample_draw % 100 >= percent
    ):
        return dict(zip(OUTPUT_COLUMNS, [len(text), "plain", None, None, text, text]))
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if whole_lines else text
    start, end = sorted(
        len("".join(units[: draw % (len(units) + 1)]))
        for draw in (first_draw, second_draw)
    )
    prefix, middle, suffix = map(
        "".join, zip(sentinels, [text[:start], text[start:end], text[end:]])
    )
    form, output = (
        ("spm", suffix + prefix + middle)
        if form_draw % 100 < spm_percent
        else ("psm", prefix + suffix + middle)
    )
    return dict(
        zip(OUTPUT_COLUMNS, [len(text), form, start, end - start, output, text])
    )


def generate_edge_case_texts() -> dict[int, str | None]:
    """Generate short texts of one- to four-byte characters and partial sentinels to cover empty and edge-case segments."""
    rng = random.Random(0)
    fragments = ["a", "é", "語", "🙂", "<", ">", "P", "<S", "M>", "\x00", "é"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 9))) for _ in range(400)
    ]
    return assign_random_ids(
        [*EDGE_CASE_TEXTS, "<P>", "has <S> inside", "ends in <M>", *random_texts]
    )


@pytest.mark.parametrize("window_bytes", [1, 7, 2**17])
def test_output_matches_reference_and_round_trips_for_any_window_size(
    spark, window_bytes
):
    texts = generate_edge_case_texts()
    infilled_df = fill_in_middle(
        create_documents_df(spark, texts), window_bytes=window_bytes
    ).drop("text")
    actual = collect_by_id(restore_order(infilled_df, window_bytes=window_bytes))
    assert actual == {
        doc_id: expected_infill(doc_id, text) for doc_id, text in texts.items()
    }
    assert {row["form"] for row in actual.values()} == {"plain", "psm", "spm"}
    assert any(
        row["prefix_chars"] == row["middle_chars"] == 0 for row in actual.values()
    )


def test_custom_rates_seed_and_sentinels(spark):
    texts = generate_edge_case_texts()
    sentinels = Sentinels("<|fim_prefix|>", "«gap»", "<S>")
    options = {"percent": 50, "spm_percent": 50, "seed": 7, "sentinels": sentinels}
    actual = collect_by_id(
        restore_order(
            fill_in_middle(create_documents_df(spark, texts), **options).drop("text"),
            sentinels,
        )
    )
    assert actual == {
        doc_id: expected_infill(doc_id, text, **options)
        for doc_id, text in texts.items()
    }


def test_splits_on_line_boundaries(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a", "語🙂", "\n", "\r\n", "\r"], k=rng.randint(1, 9)))
        for _ in range(300)
    ]
    dirty_df = create_dirty_documents_df(
        spark, assign_random_ids([*EDGE_CASE_TEXTS, *random_texts, "línea\n" * 200_000])
    )
    for row in collect_rows(restore_order(fill_in_middle(dirty_df, whole_lines=True))):
        assert {name: row[name] for name in OUTPUT_COLUMNS} == expected_infill(
            row["doc_id"], row["text"], whole_lines=True
        )


def test_numbered_copies_are_split_independently(spark):
    text = "the same words again " * 20
    copies_df = create_documents_df(spark, {7: text}).selectExpr(
        "*", "explode(array(0, 1, 2, NULL)) AS copy"
    )
    actual = collect_rows(
        restore_order(fill_in_middle(copies_df, percent=100, ids=["doc_id", "copy"]))
    )
    expected = [
        expected_infill(key, text, percent=100) for key in ("7:0", "7:1", "7:2", None)
    ]
    assert [{name: row[name] for name in OUTPUT_COLUMNS} for row in actual] == expected
    assert len({row["output"] for row in actual}) == 4


@pytest.mark.parametrize(
    "marks",
    [("<P>", "<P>", "<S>"), ("##", "<M>", "<S>"), ("ab", "bc", "de"), ("", "a", "b")],
)
def test_rejects_ambiguous_sentinels(spark, marks):
    with pytest.raises(ValueError, match="overlap"):
        fill_in_middle(create_documents_df(spark, {}), sentinels=Sentinels(*marks))


def test_long_text_is_split_on_code_point_boundaries(spark):
    texts = {1: "short", 2: "wörd 語🙂 " * 1_000_000, 3: "after"}
    actual = collect_by_id(
        restore_order(
            fill_in_middle(create_documents_df(spark, texts).coalesce(1), percent=100)
        ).drop("text")
    )
    assert actual == {
        doc_id: expected_infill(doc_id, text, percent=100)
        for doc_id, text in texts.items()
    }


def test_preserves_dirty_rows_and_extra_columns(spark):
    dirty_df = create_dirty_documents_df(spark, assign_random_ids(EDGE_CASE_TEXTS))
    result_df = restore_order(fill_in_middle(dirty_df))
    actual = collect_rows(result_df)
    assert len(actual) == dirty_df.count() and "Exchange" not in get_physical_plan(
        result_df
    )
    for row in actual:
        assert {name: row[name] for name in OUTPUT_COLUMNS} == expected_infill(
            row["doc_id"], row["text"]
        )
        assert row["start"] == "theirs"
    assert restore_order(fill_in_middle(dirty_df.limit(0))).collect() == []


def test_malformed_outputs_restore_to_null(spark):
    cases = [
        ("<P>a<S>c<M>b", "psm", "abc"),
        ("<P>a<S>c<M>b", "spm", None),
        ("<S>c<P>a<M>b", "spm", "abc"),
        ("<P>a<S>c<M>b", "plain", "<P>a<S>c<M>b"),
        ("x<P>a<S>c<M>b", "psm", None),
        ("<P>a<S>cut short", "psm", None),
        ("<P><S><M>", "psm", ""),
        (None, "plain", None),
        ("text", None, None),
        ("text", "unknown", None),
    ]
    rows = [{"output": output, "form": form} for output, form, _ in cases]
    result_df = restore_order(
        create_local_dataframe(spark, rows, "output string, form string").coalesce(1)
    )
    assert list(map(tuple, result_df.collect())) == cases
