"""Run one corpus query on a folder of tables: ``python -m coppice.llm <query> <data> <output>``."""

import argparse

from coppice.llm import queries
from coppice.session import start_session
from coppice.sources.tables import write_table

if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        prog="python -m coppice.llm", description=queries.__doc__
    )
    parser.add_argument("query", choices=queries.__all__)
    parser.add_argument(
        "data", help="folder of the input tables, each named <table>.parquet"
    )
    parser.add_argument(
        "output", help="folder in which to store the result under the query's name"
    )
    args = parser.parse_args()
    result = getattr(queries, args.query)(
        start_session(f"coppice {args.query}"), args.data
    )
    write_table(result, args.output, args.query).show(truncate=60)
