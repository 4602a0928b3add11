"""Command-line interface for the corpus queries: ``python -m shoptrail.llm QUERY DATA_DIR OUTPUT``."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from shoptrail.llm import queries
from shoptrail.session import get_session
from shoptrail.sinks.tables import write_and_reload
from shoptrail.storage import temporary_steps

QUERIES = (
    queries.page_texts,
    queries.url_verdicts,
    queries.document_languages,
    queries.quality_verdicts,
    queries.simhash_duplicates,
    queries.embedding_groups,
    queries.source_mix,
    queries.chat_perspectives,
    queries.sentence_tokens,
    queries.bpe_round_trip,
)


@temporary_steps()
def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and write its result."""
    parser = ArgumentParser(
        prog="python -m shoptrail.llm",
        description="Spark jobs that prepare training data.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=inspect.getdoc(query).splitlines()[0]
        )
        subparser.add_argument("data_dir", help="the folder of Parquet tables")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    write_and_reload(
        args.query(get_session(f"shoptrail {args.query.__name__}"), args.data_dir),
        args.output,
    )


if __name__ == "__main__":
    main()
