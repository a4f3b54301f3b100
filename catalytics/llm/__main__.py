"""Run a corpus query on the Parquet tables in a data directory and write its full result."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from catalytics.llm.queries import QUERIES, shuffled_shards
from catalytics.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    descriptions = (
        f"{name}\n    {query.__doc__.splitlines()[0]}"
        for name, query in QUERIES.items()
    )
    parser = argparse.ArgumentParser(
        prog="python -m catalytics.llm",
        description=__doc__,
        epilog="\n".join(descriptions),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of those below"
    )
    parser.add_argument("data_dir")
    parser.add_argument(
        "output", help="a new folder for the Parquet result, or for the shards"
    )
    args = parser.parse_args(argv)
    query = QUERIES[args.name]
    spark = spark or build_session()
    if query is shuffled_shards:
        query(spark, args.data_dir, args.output)
    else:
        query(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
