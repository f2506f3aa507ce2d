"""``python -m scanmill.llm QUERY CORPUS_DIR OUTPUT_DIR``: run one of ``queries`` and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from scanmill.llm import queries
from scanmill.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = dict(
        inspect.getmembers(queries, lambda member: inspect.getmodule(member) is queries)
    )
    parser = argparse.ArgumentParser(
        "scanmill.llm", description="Prepare text for training language models."
    )
    parser.add_argument("--master", help="Spark master URL, if not set by spark-submit")
    parser.add_argument("query", choices=sorted(queries_by_name))
    parser.add_argument("corpus_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args(argv)
    queries_by_name[args.query](
        build_session(args.master), args.corpus_dir
    ).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
