"""Run a corpus job from the command line: ``python -m lagline.llm <job> <data folder> <output folder>``."""

import argparse

from lagline.cli import add_settings_argument
from lagline.llm import jobs
from lagline.session import create_session
from lagline.workspace import JobOutput, scratch_scope

JOBS = {
    job.__name__: job
    for job in (
        jobs.document_languages,
        jobs.quality_scores,
        jobs.filter_interactions,
        jobs.exact_duplicates,
        jobs.near_duplicate_documents,
        jobs.near_duplicate_embeddings,
        jobs.repeated_paragraphs,
        jobs.repeated_strings,
        jobs.personal_data,
        jobs.domain_mix,
        jobs.infilling_round_trip,
        jobs.token_round_trip,
        jobs.stored_tokens,
    )
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lagline.llm")
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "input", help="the folder that holds documents.parquet and the other tables"
    )
    parser.add_argument("output", help="where to deliver the table result")
    add_settings_argument(parser)
    args = parser.parse_args(argv)
    spark, job = create_session(), JOBS[args.job]
    settings = dict(args.set) | (
        {"output_dir": args.output} if job is jobs.stored_tokens else {}
    )
    with scratch_scope(spark):
        JobOutput(spark, args.output, args.job).save(
            "result", job(spark, args.input, **settings)
        ).show(10)


if __name__ == "__main__":
    main()
