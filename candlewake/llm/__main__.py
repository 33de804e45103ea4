"""Run one corpus query on a folder of tables, and write its result as Parquet."""

import argparse

from candlewake.llm.queries import QUERIES
from candlewake.session import build_session


def main() -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(prog="candlewake.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("--data", required=True, help="folder of the tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args()
    queries_by_name[args.query](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
