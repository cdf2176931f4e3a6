"""Prepare text for language-model training: run one job over a folder of Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from playmart.cli import add_delivery_options, deliver, new_parser, open_session
from playmart.llm import jobs

JOBS = (
    jobs.page_languages,
    jobs.toxicity_scores,
    jobs.document_code_lengths,
    jobs.exact_duplicate_groups,
    jobs.near_duplicate_groups,
    jobs.deduplicate_passages,
    jobs.benchmark_overlap,
    jobs.pseudonymize_documents,
    jobs.conversation_segments,
    jobs.pack_documents,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = new_parser("python -m playmart.llm", __doc__)
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        options = commands.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%"), description=job.__doc__
        )
        options.set_defaults(job=job)
        options.add_argument("data", help="a folder of Parquet tables")
        add_delivery_options(options)
    args = parser.parse_args(argv)
    deliver(args.job(open_session(args), args.data), args)
