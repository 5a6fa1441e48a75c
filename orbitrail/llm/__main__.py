"""Run a corpus query: ``python -m orbitrail.llm NAME --corpus FOLDER --output FOLDER``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from orbitrail.llm.queries import QUERIES
from orbitrail.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the named query and write its result as Parquet, creating a SparkSession if none is provided."""
    parser = argparse.ArgumentParser(
        prog="python -m orbitrail.llm", description="Prepare training data on Spark."
    )
    parser.add_argument("name", choices=list(QUERIES))
    parser.add_argument(
        "--corpus",
        required=True,
        help="a folder that holds each table as <name>.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the result, as Parquet"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("orbitrail").setLevel(logging.INFO)
    QUERIES[args.name](
        spark or build_session(f"orbitrail-{args.name}"), args.corpus
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
