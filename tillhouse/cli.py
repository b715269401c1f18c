"""Command-line interface for schedulers and analysts. Each command runs once and exits."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from inspect import signature

from tillhouse.entities import CUSTOMER, ENTITIES, PRODUCT
from tillhouse.marts.publishing import (
    MARTS,
    compute_mart_control_totals,
    refresh_through_marts,
    update_marts,
)
from tillhouse.plans.catalogue import get_jobs
from tillhouse.session import build_session
from tillhouse.sources import inspection
from tillhouse.sources.landing import LandingFolder
from tillhouse.warehouse.housekeeping import find_obsolete_folders
from tillhouse.warehouse.store import WarehouseSettings, Warehouse

_ENTITIES_BY_NAME = {entity.name: entity for entity in ENTITIES}
_FOLDER_OPTIONS = {
    "landing": "the folder that holds Customer/, Product/ and Order/",
    "warehouse": "the folder in which the warehouse is kept",
    "data": "the folder that holds the raw_* and landing_* tables",
    "location": "the folder in which the tables are kept",
}
_JOB_OPTIONS = {
    "location": (str, "where the job keeps its tables between runs"),
    "batch_bytes": (int, "how much of a feed a streaming job takes per batch"),
}


def inspect_landing(options: argparse.Namespace) -> None:
    """Show landing zone files, sample records and schema issues without loading any data."""
    spark = build_session()
    landing = LandingFolder(spark, options.landing)
    warehouse = Warehouse(spark, options.warehouse)
    ingested_files = {entity: warehouse.bronze(entity).files() for entity in ENTITIES}
    inventory_df = inspection.build_folder_inventory(landing.files(), ingested_files)
    inventory_df.groupBy("entity", "status").count().orderBy("entity", "status").show()
    for file in inventory_df.orderBy("file_name").toLocalIterator():
        print(f"{file.status:8}{file.bytes:14}  {file.file_name}")
    for entity in ENTITIES:
        landing_df = landing.read(entity)
        inspection.preview_records(landing_df, entity).show(truncate=100)
        if entity in (CUSTOMER, PRODUCT):
            schema_check_df = inspection.check_schema(landing_df, entity)
            schema_check_df.filter(
                "NOT layout_ok OR short_records + wide_records > 0"
            ).show(truncate=False)


def _configure_warehouse(options: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse(build_session(), options.warehouse)
    overrides = {
        setting.name: getattr(options, setting.name)
        for setting in fields(WarehouseSettings)
    }
    warehouse.configure(
        **{name: value for name, value in overrides.items() if value is not None}
    )
    return warehouse


def refresh(options: argparse.Namespace) -> None:
    """Load newly landed files, merge them into silver, and publish gold and the marts."""
    warehouse = _configure_warehouse(options)
    entities = [
        _ENTITIES_BY_NAME[name]
        for name in dict.fromkeys(options.entity or _ENTITIES_BY_NAME)
    ]
    landing = LandingFolder(warehouse.spark, options.landing)
    refresh_fn = Warehouse.refresh if options.no_marts else refresh_through_marts
    refresh_fn(warehouse, landing, entities=entities).show(truncate=False)


def rebuild_marts(options: argparse.Namespace) -> None:
    """Refresh the standard marts from the warehouse and publish them."""
    warehouse = _configure_warehouse(options)
    update_marts(warehouse)
    compute_mart_control_totals(warehouse.spark).show(len(MARTS), truncate=False)


def list_obsolete(options: argparse.Namespace) -> None:
    """List warehouse, live table or export folders used only by superseded versions."""
    for path in find_obsolete_folders(build_session(), options.location):
        print(path)


def list_jobs(_: argparse.Namespace) -> None:
    """List the available jobs."""
    for name, job in get_jobs().items():
        print(f"{name:32}{job.__doc__.splitlines()[0]}")


def run_job(options: argparse.Namespace) -> None:
    """Run one job over a folder of bronze and landing tables."""
    job = get_jobs()[options.job]
    job_kwargs = {
        name: value for name in _JOB_OPTIONS if (value := getattr(options, name))
    }
    for name in job_kwargs.keys() - signature(job).parameters.keys():
        raise SystemExit(f"{options.job} takes no {_to_cli_flag(name)}.")
    result_df = job(build_session(), options.data, **job_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *folders: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for folder in folders:
            subparser.add_argument(
                f"--{folder}", required=True, help=_FOLDER_OPTIONS[folder]
            )
        return subparser

    add_command("inspect", inspect_landing, "landing", "warehouse")
    refresh_parser = add_command("refresh", refresh, "landing", "warehouse")
    refresh_parser.add_argument(
        "--entity", action="append", choices=_ENTITIES_BY_NAME, help="default: all"
    )
    refresh_parser.add_argument(
        "--no-marts", action="store_true", help="stop once gold is published"
    )
    for command_parser in (
        refresh_parser,
        add_command("marts", rebuild_marts, "warehouse"),
    ):
        for setting in fields(WarehouseSettings):
            help_text = f"kept for later runs; at first {setting.default}"
            command_parser.add_argument(
                _to_cli_flag(setting.name), type=setting.type, help=help_text
            )
    add_command("obsolete", list_obsolete, "location")
    add_command("jobs", list_jobs)
    run_parser = add_command("run", run_job, "data")
    run_parser.add_argument(
        "job", choices=get_jobs(), metavar="job", help="a name listed by 'jobs'"
    )
    run_parser.add_argument(
        "--output", help="a new folder for the result; default: print the top"
    )
    for name, (option_type, help_text) in _JOB_OPTIONS.items():
        run_parser.add_argument(_to_cli_flag(name), type=option_type, help=help_text)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments (``sys.argv`` by default) and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    options.action(options)
