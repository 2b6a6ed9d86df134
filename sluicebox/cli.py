"""The command line: build and maintain the layers, query them, and list or run single jobs."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from sluicebox.catalog import discover_jobs, get_job_description
from sluicebox.functions.times import instant, now
from sluicebox.plans.incremental.restatement import restate_month
from sluicebox.plans.incremental.roll_forward import roll_forward
from sluicebox.plans.layers import stages
from sluicebox.plans.layers.run import RunConfig, build_layers
from sluicebox.plans.layers.single_stage import STAGE_INPUTS, run_stage
from sluicebox.plans.quality.scorecards import read_ranked_history
from sluicebox.session import build_session, configure_shuffle_partitions
from sluicebox.sources.landing import get_total_size_bytes
from sluicebox.sources.warehouse import Warehouse
from sluicebox.trips.landing import LandingZone
from sluicebox.trips.rules import STANDARD_LIMITS, TripLimits


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("sluicebox").setLevel(logging.INFO)
    return options.command(options)


def _list_jobs(_: argparse.Namespace) -> int:
    for name, job in discover_jobs().items():
        print(f"{name:28} {get_job_description(job)}")
    return 0


def _run_build(options: argparse.Namespace) -> int:
    landing = LandingZone(options.landing, options.months, options.file_pattern)
    print(
        f"To restart this run, repeat the command with --run-ts {options.run_ts.isoformat()}"
    )
    spark = _create_session(options, *map(landing.path, landing.months))
    warehouse = _create_warehouse(spark, options)
    config = RunConfig(
        landing,
        _build_trip_limits(options),
        options.run_ts,
        [tuple(rule) for rule in options.rule],
    )
    result_df = build_layers(warehouse, config, options.stop_after)
    if options.stop_after:
        return 0
    _show_tables(
        warehouse,
        options,
        stages.AMOUNT_IMPACT,
        stages.PASSENGER_IMPACT,
        stages.RECONCILIATION,
    )
    return 0 if result_df.first().balanced else 1


def _run_stage(options: argparse.Namespace) -> int:
    warehouse = _create_warehouse(_create_session(options, options.warehouse), options)
    rules = [tuple(rule) for rule in options.rule]
    run_stage(
        warehouse, options.stage, _build_trip_limits(options), options.run_ts, rules
    )
    if options.stage == "analyse":
        _show_tables(warehouse, options, stages.AMOUNT_IMPACT, stages.PASSENGER_IMPACT)
    return 0


def _add_month(options: argparse.Namespace) -> int:
    landing = LandingZone(options.landing, [options.month], options.file_pattern)
    warehouse = _create_warehouse(
        _create_session(options, landing.path(options.month)), options
    )
    roll_forward(
        warehouse, landing, options.month, options.run_ts, _build_trip_limits(options)
    ).show()
    return 0


def _restate(options: argparse.Namespace) -> int:
    warehouse = _create_warehouse(_create_session(options, options.delivery), options)
    month = options.month
    limits = _build_trip_limits(options)
    changes_df = restate_month(
        warehouse, month, options.delivery, options.run_ts, limits
    )
    return _output_result(changes_df, options)


def _show_history(options: argparse.Namespace) -> int:
    return _output_result(
        read_ranked_history(_create_warehouse(build_session(options.master), options)),
        options,
    )


def _run_job(options: argparse.Namespace) -> int:
    job = discover_jobs()[options.job]
    parameters = inspect.signature(job).parameters
    limits = _build_trip_limits(options)
    if options.warehouse and "warehouse" not in parameters:
        raise SystemExit(
            f"{options.job} stores no tables; use --output to keep its result"
        )
    if limits != STANDARD_LIMITS and "limits" not in parameters:
        raise SystemExit(f"{options.job} takes no rule limits")
    spark = _create_session(options, options.data)
    job_kwargs = {"limits": limits} if "limits" in parameters else {}
    if options.warehouse:
        job_kwargs["warehouse"] = _create_warehouse(spark, options)
    return _output_result(job(spark, options.data, **job_kwargs), options)


def _run_query(options: argparse.Namespace) -> int:
    spark = build_session(options.master)
    warehouse = _create_warehouse(spark, options)
    if stages.GOLD in warehouse.tables() and not warehouse.exists(stages.GOLD_VIEW):
        stages.publish_gold_view(warehouse)
    return _output_result(warehouse.sql(options.statement), options)


def _show_tables(
    warehouse: Warehouse, options: argparse.Namespace, *tables: str
) -> None:
    for df in map(warehouse.read, tables):
        df.orderBy(df.columns[0]).show(options.rows, truncate=False)


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> int:
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=False)
    return 0


def _build_trip_limits(options: argparse.Namespace) -> TripLimits:
    limit_kwargs = {
        field.name: getattr(options, field.name) for field in fields(TripLimits)
    }
    return TripLimits(**limit_kwargs | {"vendors": tuple(options.vendors)})


def _create_session(options: argparse.Namespace, *input_paths: str) -> SparkSession:
    spark = build_session(options.master)
    configure_shuffle_partitions(spark, get_total_size_bytes(spark, *input_paths))
    return spark


def _create_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.namespace, options.warehouse)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--master", help="Spark master; leave out under spark-submit")
    common.add_argument(
        "--namespace", default="trips", help="schema, or catalog.schema"
    )
    common.add_argument(
        "--rows", type=int, default=30, help="rows of a result to print"
    )
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument("--output", help="new folder for the whole result as Parquet")
    limits = argparse.ArgumentParser(add_help=False)
    for field in fields(TripLimits):
        flag = f"--{field.name.replace('_', '-')}"
        if isinstance(field.default, tuple):
            limits.add_argument(flag, type=int, nargs="+", default=field.default)
        else:
            limits.add_argument(flag, type=type(field.default), default=field.default)
    warehouse = argparse.ArgumentParser(add_help=False, parents=[common])
    warehouse.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    pipeline = argparse.ArgumentParser(add_help=False, parents=[warehouse, limits])
    pipeline.add_argument(
        "--run-ts", type=instant, default=now(), help="time of a run to restart"
    )
    landing = argparse.ArgumentParser(add_help=False)
    landing.add_argument(
        "--landing", required=True, help="folder of the monthly deliveries"
    )
    landing.add_argument(
        "--file-pattern", default=LandingZone.file_pattern, help="as for strftime"
    )
    rules = argparse.ArgumentParser(add_help=False)
    rules.add_argument(
        "--rule",
        nargs=3,
        action="append",
        default=[],
        metavar=("NAME", "DIMENSION", "CONDITION"),
        help="a further rule, whose SQL condition is true for a good row",
    )

    parser = argparse.ArgumentParser(prog="sluicebox", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    build = commands.add_parser(
        "build", parents=[pipeline, landing, rules], help="build all layers"
    )
    build.set_defaults(command=_run_build)
    build.add_argument(
        "--months", nargs="+", default=LandingZone.months, metavar="YYYY-MM"
    )
    build.add_argument("--stop-after", metavar="TABLE", help="last table to build")

    stage = commands.add_parser(
        "stage", parents=[pipeline, rules], help="run one stage alone"
    )
    stage.set_defaults(command=_run_stage)
    stage.add_argument("stage", choices=STAGE_INPUTS)

    month = commands.add_parser(
        "add-month", parents=[pipeline, landing], help="add the next month"
    )
    month.set_defaults(command=_add_month)
    month.add_argument("month", metavar="YYYY-MM")

    restate = commands.add_parser(
        "restate", parents=[pipeline, output], help="replace a delivery"
    )
    restate.set_defaults(command=_restate)
    restate.add_argument("month", metavar="YYYY-MM")
    restate.add_argument("delivery", help="file or folder of the corrected delivery")

    history = commands.add_parser(
        "history", parents=[warehouse, output], help="rank the scorecards"
    )
    history.set_defaults(command=_show_history)

    run = commands.add_parser(
        "run", parents=[common, limits, output], help="run one job"
    )
    run.set_defaults(command=_run_job)
    run.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument("--warehouse", help="folder in which the job keeps its tables")

    sql = commands.add_parser(
        "sql", parents=[warehouse, output], help="query the stored tables"
    )
    sql.set_defaults(command=_run_query)
    sql.add_argument("statement")
    return parser
