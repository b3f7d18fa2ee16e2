"""Run one corpus query against a data directory."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from perkmill.catalog import discover_queries
from perkmill.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI with ``argv``, which defaults to the process arguments."""
    queries = discover_queries(["llm"])
    parser = ArgumentParser(prog="perkmill.llm", description=__doc__)
    parser.add_argument("name", choices=queries)
    parser.add_argument(
        "--data", required=True, help="folder of tables named <table>.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(f"perkmill {args.name}")
    queries[args.name](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
