"""Run the mart from a scheduler or a shell."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marginbook.audits.quality_gate import ForeignKeyGate, QualityGate
from marginbook.jobs import FACT_REPORTS, STREAMS, batch_jobs
from marginbook.loads.arrivals import load_arrived_files
from marginbook.loads.corrections import (
    backfill_month,
    repair_late_wallets,
    reprice,
    undo_load,
)
from marginbook.loads.fact_load import Audit, load_fact, get_watermark
from marginbook.loads.summary import refresh_summary
from marginbook.plans.clock import REPORTING_CLOCK, utc_now
from marginbook.session import build_session
from marginbook.sources.catalog import SCHEMAS, Sources
from marginbook.sources.preflight import verify_sources
from marginbook.storage.schemas import ContractViolation
from marginbook.storage.table import ConcurrentUpdate, Snapshot, open_table
from marginbook.streaming.runner import Landing

log = logging.getLogger(__name__)

Arguments = argparse.Namespace


def _open_sources(
    spark: SparkSession, args: Arguments, open_folder: Callable = Sources.from_folder
) -> Sources:
    table_mapping = dict(args.table)
    catalog = Sources.from_catalog(spark, table_mapping)
    default_sources = open_folder(spark, args.sources) if args.sources else catalog
    return Sources(
        spark,
        lambda table: (
            catalog[table] if table in table_mapping else default_sources[table]
        ),
    )


def _verified_sources(spark: SparkSession, args: Arguments) -> Sources:
    verify_sources(_open_sources(spark, args, Sources.as_stored))
    return _open_sources(spark, args)


def _build_audit(spark: SparkSession, args: Arguments) -> Audit:
    """Build the pre-publish audit from the CLI options. Dimensions are read when the staged snapshot is audited."""

    def audit(staged: Snapshot) -> None:
        if args.orphans:
            ForeignKeyGate(_open_sources(spark, args), refuse=args.orphans == "refuse")(
                staged
            )
        if args.gate:
            QualityGate(_open_sources(spark, args))(staged)

    return audit


def _bind_clock(job: Callable, args: Arguments) -> Callable:
    return (
        partial(job, clock=args.clock)
        if "clock" in inspect.signature(job).parameters
        else job
    )


def _run_post_load_steps(fact: Snapshot, args: Arguments) -> None:
    log.info(
        "%s is at version %d, watermark %s",
        fact.root,
        fact.version,
        get_watermark(fact),
    )
    if args.summary:
        refresh_summary(fact, args.summary)


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)


def _load(spark: SparkSession, args: Arguments) -> None:
    """Build the fact, or load what was delivered after its watermark."""
    sources = _verified_sources(spark, args)
    result = load_fact(
        sources,
        args.fact,
        args.clock,
        full_refresh=args.full_refresh,
        revisit_siblings=args.revisit_siblings,
        audit=_build_audit(spark, args),
        name=args.name,
    )
    _run_post_load_steps(result.table, args)


def _load_files(spark: SparkSession, args: Arguments) -> None:
    """Load the transaction files that the fact does not reflect yet, whatever their load dates."""
    open_sources = partial(_verified_sources, spark, args)
    _run_post_load_steps(
        load_arrived_files(
            spark, open_sources, args.fact, args.clock, audit=_build_audit(spark, args)
        ),
        args,
    )


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the transactions created in one month."""
    sources = _verified_sources(spark, args)
    _run_post_load_steps(
        backfill_month(
            sources, args.fact, args.clock, args.month, _build_audit(spark, args)
        ),
        args,
    )


def _repair_wallets(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the transactions of wallets whose rows arrived late."""
    sources = _verified_sources(spark, args)
    _run_post_load_steps(
        repair_late_wallets(
            sources,
            args.fact,
            args.clock,
            args.arrived_after,
            _build_audit(spark, args),
        ),
        args,
    )


def _reprice(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the loaded transactions that changed tariffs, rates or fee records affect."""
    _run_post_load_steps(
        reprice(
            _verified_sources(spark, args),
            args.fact,
            args.clock,
            audit=_build_audit(spark, args),
        ),
        args,
    )


def _undo(spark: SparkSession, args: Arguments) -> None:
    """Undo the load that published a version, so that the next load takes its rows again. Safe to repeat."""
    _run_post_load_steps(undo_load(spark, args.fact, args.version), args)


def _roll_back(spark: SparkSession, args: Arguments) -> None:
    """Make an earlier version of the fact current again, with its watermark."""
    _run_post_load_steps(
        open_table(spark, args.fact).restore(args.version).publish(), args
    )


def _report(spark: SparkSession, args: Arguments) -> None:
    """Run a report over the stored fact."""
    report = _bind_clock(FACT_REPORTS[args.name], args)
    _write_or_show(
        report(open_table(spark, args.fact).rows(), _verified_sources(spark, args)),
        args,
    )


def _run(spark: SparkSession, args: Arguments) -> None:
    """Run a job straight over the sources."""
    _write_or_show(
        _bind_clock(batch_jobs()[args.name], args)(spark, args.sources), args
    )


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Keep a table current from the files that land in a folder."""
    job = STREAMS[args.name](
        Landing(args.landing, _open_sources(spark, args), args.files_per_batch),
        args.store,
    )
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    else:
        job.catch_up()


def _parse_table_mapping(text: str) -> tuple[str, str]:
    source, table_name = text.split("=")
    if source not in SCHEMAS:
        raise argparse.ArgumentTypeError(f"{source} is not one of {', '.join(SCHEMAS)}")
    return source, table_name


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _parse_utc_clock(text: str) -> datetime:
    clock = datetime.fromisoformat(text)
    return clock.astimezone(UTC).replace(tzinfo=None) if clock.tzinfo else clock


def _build_parser() -> argparse.ArgumentParser:
    sources, fact, summary, clock, gate, result = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    sources.add_argument(
        "--sources",
        help="the folder of the source tables (default: the session's catalog)",
    )
    sources.add_argument(
        "--table",
        action="append",
        default=[],
        type=_parse_table_mapping,
        metavar="SOURCE=NAME",
        help="a source in the catalog",
    )
    fact.add_argument("--fact", required=True, help="the folder of the stored fact")
    summary.add_argument(
        "--summary",
        help="the folder of a daily profit summary to keep in step with the fact",
    )
    clock.add_argument(
        "--clock",
        type=_parse_utc_clock,
        default=utc_now(),
        help="the run's time in UTC (default: now)",
    )
    gate.add_argument(
        "--gate",
        action="store_true",
        help="check all constraints of the whole fact before publishing",
    )
    gate.add_argument(
        "--orphans",
        choices=("warn", "refuse"),
        help="check the foreign keys of the new rows",
    )
    result.add_argument(
        "--clock",
        type=_parse_utc_clock,
        default=REPORTING_CLOCK,
        help="when open-ended rates end (default: %(default)s UTC)",
    )
    result.add_argument("--output", help="write the result to this new Parquet folder")
    result.add_argument(
        "--show", type=int, default=20, help="rows to print when there is no --output"
    )

    parser = argparse.ArgumentParser(prog="marginbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    load_options = (sources, fact, summary, clock, gate)
    load = add_command("load", _load, *load_options)
    load.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild everything, ignoring the watermark",
    )
    load.add_argument(
        "--revisit-siblings",
        action="store_true",
        help="also rebuild what shares a new details id",
    )
    load.add_argument(
        "--name",
        help="keep a view of this name in the catalog that shows the current rows",
    )
    add_command("load-files", _load_files, *load_options)
    add_command("backfill", _backfill, *load_options).add_argument(
        "month", type=_parse_month, help="such as 2024-03"
    )
    repair = add_command("repair-wallets", _repair_wallets, *load_options)
    repair.add_argument(
        "arrived_after", type=datetime.fromisoformat, help="a local time"
    )
    add_command("reprice", _reprice, *load_options)
    add_command("undo", _undo, fact, summary).add_argument("version", type=int)
    add_command("roll-back", _roll_back, fact, summary).add_argument(
        "version", type=int
    )
    add_command("report", _report, sources, fact, result).add_argument(
        "name", choices=FACT_REPORTS
    )
    run = add_command("run", _run, result)
    run.add_argument("--sources", required=True, help="the folder of the source tables")
    run.add_argument(
        "name", choices=batch_jobs(), metavar="JOB", help="one of %(choices)s"
    )
    stream = add_command("stream", _stream, sources)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--landing",
        required=True,
        help="the folder in which files land, under their table's name",
    )
    stream.add_argument(
        "--store",
        required=True,
        help="the folder of the job's checkpoint, state and result",
    )
    stream.add_argument(
        "--files-per-batch",
        type=int,
        help="work off a backlog in batches of this many files",
    )
    stream.add_argument(
        "--every",
        help="keep running, such as every '5 minutes' (default: catch up and stop)",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code. A rejected command returns 1 and publishes nothing."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("marginbook").setLevel(logging.INFO)
    try:
        args.action(build_session(), args)
    except (ContractViolation, ConcurrentUpdate, FileNotFoundError) as error:
        log.error("refused: %s", error)
        return 1
    return 0
