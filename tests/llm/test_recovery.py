"""Verify that jobs return the same rows when shuffle output is lost during execution."""

import pytest

import corpus_pipeline
from lagline.llm import jobs
from tests.machine_loss import collect_with_shuffle_loss
from tests.support import assert_rows_equal, collect_rows

# The pipeline entry covers the five operators that it chains.
JOBS = [
    corpus_pipeline.run,
    jobs.stored_tokens,
    jobs.near_duplicate_embeddings,
    jobs.repeated_paragraphs,
    jobs.personal_data,
    jobs.repeated_strings,
    jobs.document_languages,
    jobs.filter_interactions,
]


@pytest.mark.parametrize("job", JOBS)
def test_results_are_unchanged_after_shuffle_loss(spark, learning_tables, job):
    assert_rows_equal(
        collect_with_shuffle_loss(spark, lambda: job(spark, learning_tables)),
        collect_rows(job(spark, learning_tables)),
    )
