"""Audit parcel freight bills against warehouse scans and carrier contracts.

The exit status is 0 on success, 1 on an error, 2 on invalid usage, and 3 if a job finished but a
check failed or a record was rejected.
"""

from __future__ import annotations

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from parcelproof.audit.relations import LAYERS, Audit
from parcelproof.operators.skew import estimate_size_bytes
from parcelproof.plans import amendments, build, export, incremental, loading, views
from parcelproof.plans.results import Results
from parcelproof.quality.catalog import SUITES
from parcelproof.quality.report import QualityReport
from parcelproof.queries import QUERIES
from parcelproof.session import get_session, configure_shuffle_partitions
from parcelproof.settings import Settings
from parcelproof.sources import files
from parcelproof.sources.database import Database
from parcelproof.sources.folders import Folder
from parcelproof.sources.inputs import Inputs
from parcelproof.sources.schemas import RAW_TABLES
from parcelproof.streaming import intake, matching, monitors
from parcelproof.streaming.feeds import Feeds

OK, ERROR, DATA_PROBLEMS = 0, 1, 3

_STREAMS = ("invoice-lines", "pricing", "duplicates", "weekly-spend", "pairs", "audit")

_OPTIONS = {
    "--input": {"required": True, "help": "folder of the input tables"},
    "--output": {"required": True, "help": "folder of the stored results"},
    "--landing": {
        "required": True,
        "help": "folder with a subfolder of files per raw table",
    },
    "--files": {"required": True, "help": "folder of the six contract CSV files"},
    "--delivery": {
        "required": True,
        "help": "folder of <raw table>.parquet with the new rows",
    },
    "--rates": {"required": True, "help": "CSV file of the amended rate card rows"},
    "--set": {
        "action": "append",
        "metavar": "SETTING=VALUE",
        "help": "override a setting",
    },
    "--name": {
        "action": "append",
        "metavar": "TABLE=NAME",
        "help": "a table's own name there",
    },
    "--suite": {
        "action": "append",
        "choices": list(SUITES),
        "help": "by default all of them",
    },
    "--register": {
        "metavar": "SCHEMA",
        "help": "catalog schema to show the results in",
    },
    "--keep-relations": {
        "action": "store_true",
        "help": "also store the nine derived relations",
    },
    "--resume": {
        "action": "store_true",
        "help": "keep the audit that a stopped run finished",
    },
    "--store-failures": {
        "action": "store_true",
        "help": "also store the offending records",
    },
    "--to": {
        "help": "new folder to write the rows to; without it, the first are printed"
    },
    "--format": {"default": "parquet", "choices": ["parquet", "orc", "csv", "json"]},
    "--interval": {
        "help": "keep running and look for files this often, e.g. '5 minutes'"
    },
    "query": {
        "choices": list(QUERIES),
        "metavar": "QUERY",
        "help": "see the command 'list'",
    },
    "statement": {"help": "a Spark SQL query"},
    "table": {"help": "a stored table, such as shipment_audit"},
    "job": {"choices": _STREAMS},
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28} {query.__doc__.splitlines()[0]}")
        return OK
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        args.settings = Settings.from_overrides(
            _parse_assignments(getattr(args, "set", None))
        )
        return args.run(get_session(args.master), args)
    except AnalysisException as error:
        print(f"error: {error.getMessage()}", file=sys.stderr)
    except (ValueError, OSError) as error:
        print(f"error: {error}", file=sys.stderr)
    return ERROR


def _build(spark: SparkSession, args: Namespace) -> int:
    """Run the full audit and write the results, quarantined scans and data quality report."""
    audit = _audit(spark, args)
    results = Results(spark, args.output)
    report = build.build(audit, results)
    if args.keep_relations and not results.keeps_relations():
        results.store_relations(audit)
    if args.store_failures:
        report.store_offending_records(f"{results.location}/failures")
    if args.register:
        results.register(args.register)
    _show(build.build_summary(report).orderBy("layer", "relation"))
    return _get_exit_code(report)


def _rebuild(spark: SparkSession, args: Namespace) -> int:
    """Rebuild only the shipment audit and dispute findings tables."""
    results = Results(spark, args.output)
    report = build.rebuild(_audit(spark, args), results, args.resume)
    if args.register:
        results.register(args.register)
    _show(build.result_totals(results).orderBy("result_table", "group_value"))
    return _get_exit_code(report)


def _check(spark: SparkSession, args: Namespace) -> int:
    """Run data quality checks on the inputs and the results of a previous build."""
    audit = _audit(spark, args)
    results = Results(spark, args.output)
    checks = [
        check
        for suite in dict.fromkeys(args.suite or SUITES)
        for check in SUITES[suite]
    ]
    if any(check.relation in LAYERS["marts"] for check in checks):
        audit = results.as_stored(audit)
    report = QualityReport(audit, checks)
    print(report)
    if args.store_failures:
        report.store_offending_records(f"{results.location}/failures")
    return _get_exit_code(report)


def _query(spark: SparkSession, args: Namespace) -> int:
    """Run one query by name."""
    return _output_results(
        QUERIES[args.query](spark, _audit(spark, args).inputs, args.settings), args
    )


def _sql(spark: SparkSession, args: Namespace) -> int:
    """Run SQL over the audit's relations, from clean_scans to dispute_findings."""
    audit = _audit(spark, args)
    views.publish_views(audit)
    for name in LAYERS["marts"]:
        audit.relation(name).createOrReplaceTempView(name)
    return _output_results(spark.sql(args.statement), args)


def _load_contract(spark: SparkSession, args: Namespace) -> int:
    """Overwrite the six contract tables with data from CSV files."""
    return _get_exit_code(
        loading.load_contract(
            args.files, Results(spark, args.input), _parse_assignments(args.name)
        )
    )


def _ingest(spark: SparkSession, args: Namespace) -> int:
    """Append newly landed JSON Lines files to the four raw tables."""
    rejected = loading.ingest_raw_files(args.landing, Results(spark, args.input))
    return DATA_PROBLEMS if any(rejected.values()) else OK


def _merge(spark: SparkSession, args: Namespace) -> int:
    """Re-audit only the parcels in a new batch, which must already be in the input tables."""
    folder = Folder(spark, args.delivery)
    batch_inputs = Inputs.from_folder(spark, args.delivery)
    batch_dfs = [
        batch_inputs[table] for table in RAW_TABLES if folder.has(f"{table}.parquet")
    ]
    if not batch_dfs:
        raise FileNotFoundError(f"there is no raw table in {args.delivery}")
    results = Results(spark, args.output)
    if not results["shipment_audit"].exists():
        raise FileNotFoundError(f"there is no audit to merge into in {args.output}")
    incremental.reaudit_batch(results["shipment_audit"], _audit(spark, args), batch_dfs)
    results.store_findings()
    return OK


def _compact(spark: SparkSession, args: Namespace) -> int:
    """Compact a stored table into one subfolder of plain data files and print its path."""
    table = Results(spark, args.output)[args.table]
    table.compact()
    print(*table.folders())
    return OK


def _ledger(spark: SparkSession, args: Namespace) -> int:
    """Merge the stored findings into the claim ledger."""
    results = Results(spark, args.output)
    findings = results["dispute_findings"]
    ledger = results["claim_ledger"]
    run_number = findings.version().number
    incremental.merge_into_ledger(ledger, findings.read(run_number), run_number)
    _show(ledger.read().groupBy("claim_state").count())
    return OK


def _amend(spark: SparkSession, args: Namespace) -> int:
    """Merge amended rates into the loaded rate card and list parcels whose price changes."""
    audit = _audit(spark, args)
    rates = files.read_csv(spark, args.rates, "rate_card")
    rate_cards = amendments.amend_rate_card(
        Results(spark, args.input)["rate_card"], rates
    )
    return _output_results(amendments.rate_change_effects(audit, *rate_cards), args)


def _export(spark: SparkSession, args: Namespace) -> int:
    """Export stored claims that qualify for filing as JSON and print the output path."""
    findings = Results(spark, args.output)["dispute_findings"].read()
    print(export.export_packets(findings, args.output))
    return OK


def _database(spark: SparkSession, args: Namespace) -> int:
    """Audit the database at PARCELPROOF_JDBC_URL and overwrite its two result tables."""
    database = Database.from_environment()
    table_names = _parse_assignments(args.name)
    results = Results(spark, args.output)
    report = build.build(
        Audit(database.read_inputs(spark, table_names), args.settings), results
    )
    build.publish_to_database(results, database, table_names)
    return _get_exit_code(report)


def _stream(spark: SparkSession, args: Namespace) -> int:
    """Stream incoming Parquet files into a table. Contract tables are read from --input."""
    feeds = Feeds(spark, args.landing, interval=args.interval)
    results = Results(spark, args.output)
    contract = Inputs.from_folder(spark, args.input)
    settings = args.settings
    match args.job:
        case "invoice-lines":
            query = intake.start_invoice_intake(
                feeds, f"{args.output}/invoice_lines", settings
            )
        case "pricing":
            output_path = f"{args.output}/priced_scans"
            query = intake.start_parcel_pricing(feeds, contract, output_path, settings)
        case "duplicates":
            query = monitors.start_duplicate_alerts(feeds, results, settings)
        case "weekly-spend":
            query = monitors.start_weekly_spend(feeds, results, settings)
        case "pairs":
            query = matching.start_scan_invoice_match(feeds, results)
        case _:
            query = matching.start_shipment_audit(feeds, contract, results, settings)
    query.awaitTermination()
    return OK


_COMMANDS: dict[str, tuple[Callable[[SparkSession, Namespace], int], str]] = {
    "build": (
        _build,
        "--input --output --set --register --keep-relations --store-failures",
    ),
    "rebuild": (_rebuild, "--input --output --set --register --resume"),
    "check": (_check, "--input --output --set --suite --store-failures"),
    "query": (_query, "query --input --set --to --format"),
    "sql": (_sql, "statement --input --set --to --format"),
    "load-contract": (_load_contract, "--files --input --name"),
    "ingest": (_ingest, "--landing --input"),
    "merge": (_merge, "--delivery --input --output --set"),
    "compact": (_compact, "table --output"),
    "ledger": (_ledger, "--output"),
    "amend": (_amend, "--rates --input --set --to --format"),
    "export": (_export, "--output"),
    "database": (_database, "--output --set --name"),
    "stream": (_stream, "job --landing --input --output --set --interval"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="parcelproof", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit gives one"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the queries.")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _parse_assignments(assignments: Sequence[str] | None) -> dict[str, str]:
    for assignment in assignments or ():
        if "=" not in assignment:
            raise ValueError(f"expected NAME=VALUE, not {assignment!r}")
    return dict(assignment.split("=", 1) for assignment in assignments or ())


def _audit(spark: SparkSession, args: Namespace) -> Audit:
    inputs = Inputs.from_folder(spark, args.input)
    configure_shuffle_partitions(
        spark, sum(estimate_size_bytes(inputs[table]) for table in RAW_TABLES)
    )
    return Audit(inputs, args.settings)


def _get_exit_code(report: QualityReport) -> int:
    return OK if report.passed else DATA_PROBLEMS


def _show(df: DataFrame) -> None:
    df.show(25, truncate=60)


def _output_results(df: DataFrame, args: Namespace) -> int:
    if args.to:
        files.write_files(df, args.to, args.format)
    else:
        _show(df)
    return OK
