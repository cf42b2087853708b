"""The command line: load a warehouse, keep it current from streams, import an export, or run a single job."""

import argparse
import logging
import pkgutil
from collections.abc import Sequence
from pathlib import Path

from campaignmart.catalog import all_jobs
from campaignmart.hooks import Hooks
from campaignmart.operators.exports import FULL, INCREMENTAL
from campaignmart.plans.imports import import_lines
from campaignmart.plans.loads import run_load
from campaignmart.plans.run import PipelineRun
from campaignmart.session import build_session
from campaignmart.sources.exports import EXPORT_SPECS, to_files_and_lines
from campaignmart.sources.raw import RawTables
from campaignmart.sources.warehouse import TableSchemas, Warehouse
from campaignmart.streaming.service import start_streams


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    if options.verbose:
        logging.getLogger("campaignmart").setLevel(logging.INFO)
    return options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="campaignmart", description=__doc__)
    parser.add_argument(
        "-v",
        "--verbose",
        action="store_true",
        help="also show what goes into the run log",
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    load_parser = add_command("load", _load)
    load_parser.add_argument("raw", help="folder of the raw tables")
    load_parser.add_argument(
        "warehouse", help="folder of the loaded, published and control tables"
    )
    load_parser.add_argument(
        "--mode", choices=[FULL, INCREMENTAL], help="by default, chosen per client"
    )
    load_parser.add_argument(
        "--client", action="append", help="load only this client; may be repeated"
    )
    load_parser.add_argument(
        "--hooks",
        type=pkgutil.resolve_name,
        metavar="MODULE:NAME",
        help="a Hooks object",
    )
    load_parser.add_argument(
        "--declarations",
        type=Path,
        metavar="FILE",
        help="further columns to store, as JSON",
    )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument(
        "raw", help="folder of the raw tables, into which files arrive"
    )
    stream_parser.add_argument("warehouse")
    stream_parser.add_argument(
        "--interval",
        help="such as '5 minutes'; by default the jobs stop when they have caught up",
    )
    stream_parser.add_argument(
        "--max-files", type=int, help="the most files to take in one batch"
    )

    import_parser = add_command("import", _import_export)
    import_parser.add_argument("table", choices=list(EXPORT_SPECS))
    import_parser.add_argument("client")
    import_parser.add_argument("export", help="the client's file or folder")
    import_parser.add_argument("raw", help="folder of the raw tables")
    import_parser.add_argument(
        "warehouse", help="where lines with unreadable cells are kept"
    )
    import_parser.add_argument(
        "--first-line",
        type=int,
        required=True,
        help="a number above all lines and keys in use",
    )
    import_parser.add_argument(
        "--format", default="csv", choices=["csv", "parquet", "json", "orc"]
    )
    import_parser.add_argument(
        "--rename",
        nargs=2,
        action="append",
        default=[],
        metavar=("OLD", "NEW"),
        help="database names",
    )

    job_parser = add_command("job", _run_job)
    job_parser.add_argument("name", choices=list(all_jobs()), metavar="name")
    job_parser.add_argument("raw", help="folder of the raw tables")
    job_parser.add_argument(
        "--output",
        help="a new folder for the result, as Parquet; by default the first rows are shown",
    )

    add_command("jobs", _list_jobs)
    return parser


def _load(options: argparse.Namespace) -> int:
    """Load, check and publish the reporting tables. The status is 1 if any client was not published."""
    spark = build_session()
    schemas = options.declarations and TableSchemas.from_json(
        options.declarations.read_text(encoding="utf-8")
    )
    warehouse = Warehouse(spark, options.warehouse, schemas)
    run = PipelineRun(
        RawTables(spark, options.raw), warehouse, hooks=options.hooks or Hooks()
    )
    report = run_load(run.only(options.client) if options.client else run, options.mode)
    for client in report.published:
        print(f"{client}: published")
    for client in report.blocked:
        print(f"{client}: loaded, but blocked by its checks")
    for reason, clients in report.failed.items():
        for client in clients:
            print(f"{client}: failed: {reason}")
    return int(bool(report.blocked or report.failed))


def _stream(options: argparse.Namespace) -> int:
    """Keep gifts, donor totals, weekly returns and intake counts current as files arrive."""
    spark = build_session()
    raw = RawTables(spark, options.raw)
    warehouse = Warehouse(spark, options.warehouse)
    queries = start_streams(raw, warehouse, options.interval, options.max_files)
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
    return 0


def _import_export(options: argparse.Namespace) -> int:
    """Append a client's export, whatever its headers, to a raw table. Importing it again adds nothing."""
    spark = build_session()
    spec = EXPORT_SPECS[options.table]
    reader = spark.read.format(options.format)
    if options.format == "csv":
        reader = reader.options(header=True, multiLine=True, escape='"')
    export_df = reader.load(options.export)
    files_df, lines_df = to_files_and_lines(
        export_df, spec, options.client, options.first_line, dict(options.rename)
    )
    run = PipelineRun(
        RawTables(spark, options.raw), Warehouse(spark, options.warehouse)
    ).only([options.client])
    import_lines(run, spec, files_df, lines_df)
    for row in run.own(run.warehouse.unreadable_cells.read()).toLocalIterator():
        print(
            f"{row.table_name}.{row.column_name}: {row.cells} unreadable cells so far"
        )
    return 0


def _run_job(options: argparse.Namespace) -> int:
    """Run one job on the raw tables."""
    result_df = all_jobs()[options.name](build_session(), options.raw)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)
    return 0


def _list_jobs(options: argparse.Namespace) -> int:
    """List the jobs and what each is for."""
    for name, job in all_jobs().items():
        print(f"{name:27} {job.__doc__.splitlines()[0]}")
    return 0
