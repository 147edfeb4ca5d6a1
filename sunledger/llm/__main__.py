"""Run a corpus report: `python -m sunledger.llm <report> --data <folder> [--out <folder>]`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from sunledger.llm import queries
from sunledger.session import build_session

# Any function defined in `queries` with the signature `(spark, folder)` is registered as a report.
REPORTS = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
    and list(inspect.signature(function).parameters) == ["spark", "folder"]
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the report named in `argv` and show its first rows, or write the full result to a new Parquet folder."""
    epilog = "\n".join(
        f"{name:28} {report.__doc__.splitlines()[0]}"
        for name, report in REPORTS.items()
    )
    parser = argparse.ArgumentParser(
        "sunledger.llm", epilog=epilog, formatter_class=argparse.RawTextHelpFormatter
    )
    parser.add_argument(
        "report", choices=REPORTS, metavar="report", help="one of those below"
    )
    parser.add_argument("--data", required=True, help="folder of input tables")
    parser.add_argument("--out", help="folder for the output")
    args = parser.parse_args(argv)
    result_df = REPORTS[args.report](spark or build_session(), args.data)
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
