"""`python -m eventweir.llm QUERY DATA`: run one of the training-data queries."""

import sys

from eventweir.cli import build_jobs_parser, main
from eventweir.llm import queries

COMMANDS = (
    queries.document_languages,
    queries.document_token_counts,
    queries.pseudonymised_documents,
    queries.document_likelihoods,
    queries.document_round_trips,
    queries.page_articles,
    queries.embedding_duplicates,
    queries.document_duplicates,
    queries.document_mix,
    queries.embedding_neighbours,
)

if __name__ == "__main__":
    sys.exit(
        main(
            parser=build_jobs_parser(
                "eventweir.llm", "Prepare training data.", COMMANDS
            )
        )
    )
