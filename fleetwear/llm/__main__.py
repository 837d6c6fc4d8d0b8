"""The command line for text corpora: list the jobs or run one."""

import argparse
from collections.abc import Sequence

from fleetwear.cli import add_job_commands, run_command
from fleetwear.llm import jobs

_JOBS = (
    jobs.quality_verdicts,
    jobs.personal_data_spans,
    jobs.simhash_duplicates,
    jobs.embedding_duplicates,
    jobs.deduplicated_lines,
    jobs.source_mix,
    jobs.language_model_scores,
    jobs.archived_pages,
    jobs.toxicity_scores,
    jobs.packed_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command. Exits with an error if the job fails."""
    parser = argparse.ArgumentParser(prog="fleetwear.llm", description=__doc__)
    add_job_commands(
        parser.add_subparsers(required=True).add_parser,
        {job.__name__: job for job in _JOBS},
    )
    run_command(parser.parse_args(argv))


if __name__ == "__main__":
    main()
