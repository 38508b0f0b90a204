"""Command-line interface: `python -m holdfast NAME --input FOLDER --output FOLDER [options]`."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from holdfast.catalog import Query, all_commands
from holdfast.errors import ValidationError
from holdfast.session import build_session
from holdfast.sources.tables import Outputs

_COMMON_PARAMS = ("spark", "data_dir", "output_dir")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a query and publish its output to the `result` table. Return 1 if data validation fails."""
    options = vars(_build_parser().parse_args(argv))
    query = options.pop("query")
    data_dir = options.pop("input")
    output_dir = options.pop("output")
    if "output_dir" in inspect.signature(query).parameters:
        options["output_dir"] = output_dir
    spark = build_session()
    try:
        result = Outputs(spark, output_dir).publish(
            "result", query(spark, data_dir, **options)
        )
    except ValidationError as error:
        print(f"{query.__name__} failed: {error}", file=sys.stderr)
        return 1
    print(f"{query.__name__} wrote {result.count()} rows to {output_dir}/result")
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Run a query or job on recovery metadata."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, query in sorted(all_commands().items()):
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--input", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="the folder for the tables that are written"
        )
        _add_options(subparser, query)
    return parser


def _add_options(parser: argparse.ArgumentParser, query: Query) -> None:
    """Add an option for each query-specific parameter, inferring its type from the default value."""
    for name, parameter in inspect.signature(query).parameters.items():
        if name in _COMMON_PARAMS:
            continue
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        if isinstance(default, bool):
            parser.add_argument(flag, action="store_true")
        elif isinstance(default, tuple):
            parser.add_argument(
                flag, nargs="*", default=default, help=f"default: {' '.join(default)}"
            )
        else:
            parser.add_argument(
                flag, type=type(default), default=default, help=f"default: {default}"
            )
