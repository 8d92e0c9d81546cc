"""Command-line entry point: `python -m newsloom.llm REPORT --tables DIR --output DIR`."""

import argparse
import inspect
from collections.abc import Sequence

from newsloom.llm import queries
from newsloom.session import build_session

REPORTS = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "newsloom.llm", description="Write a report as Parquet."
    )
    parser.add_argument("report", choices=REPORTS)
    parser.add_argument("--tables", required=True, help="folder of the input tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session()
    report = REPORTS[args.report]
    if report is queries.pseudonymized_texts and not spark.conf.get(
        queries.SECRET_SETTING, None
    ):
        parser.error(
            f"set {queries.SECRET_SETTING}; anyone can undo the trial secret's pseudonyms"
        )
    report(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
