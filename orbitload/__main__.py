"""Command line: run the nightly job against a warehouse namespace.

    python -m orbitload nightly --namespace neo --feed PATH --browse PATH [--today YYYY-MM-DD]
        [--init-mode FULL] [--refined] [--refresh]
    python -m orbitload fetch-load --namespace neo [--api-key-variable NEO_API_KEY] [--today YYYY-MM-DD]
        [--init-mode FULL] [--refresh]

``nightly`` loads answers landed earlier in the given Parquet paths.
``fetch-load`` requests them itself, with the key that the named environment
variable holds. Staging and control tables live in the warehouse namespace
(created on first use). A failed load is logged and ends the job with exit
code 1.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os
import sys
import uuid

from pyspark.sql import functions as F

from orbitload.functions.time import utc_now
from orbitload.operators.control import MODE_PARAM
from orbitload.plans.fetch_load import fetch_and_load
from orbitload.plans.nightly import ensure_tables, nightly_load
from orbitload.plans.refine import BROWSE_ANSWERS, BROWSE_OBJECTS, REFINED, refine_browse, refine_feed
from orbitload.plans.runs import LoadFailed, RunResult
from orbitload.schemas import LOAD_PARAMS
from orbitload.session import build_session
from orbitload.sources.fetch import BROWSE_URL, FEED_URL, FetchSettings, Transport, http_transport
from orbitload.sources.landed import read_browse_responses, read_feed_responses
from orbitload.sources.tables import Warehouse


def arguments(argv: list[str] | None) -> argparse.Namespace:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--namespace", required=True)
    common.add_argument("--today", type=dt.date.fromisoformat, default=utc_now().date())
    common.add_argument("--warehouse-root", default=None)
    common.add_argument("--init-mode", default=None,
                        help="store this EXECUTION_MODE (e.g. FULL) if the parameter table has none")
    common.add_argument("--metastore", default=None,
                        help="folder of a persistent table catalog, so later runs find the tables again")
    common.add_argument("--refresh", action="store_true",
                        help="take every feed window from the refresh day of the parameter table on")
    parser = argparse.ArgumentParser(prog="orbitload")
    sub = parser.add_subparsers(dest="command", required=True)
    nightly = sub.add_parser("nightly", parents=[common], help="feed load, catalogue load, mode promotion")
    nightly.add_argument("--feed", required=True, help="landed feed answers (Parquet)")
    nightly.add_argument("--browse", required=True, help="landed catalogue answers (Parquet)")
    nightly.add_argument("--refined", action="store_true",
                         help="parse newly landed answers once into refined tables and load from those")
    fetch = sub.add_parser("fetch-load", parents=[common], help="request both services, land the answers and load them")
    fetch.add_argument("--api-key-variable", default="NEO_API_KEY", help="environment variable that holds the service key")
    return parser.parse_args(argv)


def load_landed(warehouse: Warehouse, args: argparse.Namespace, feed_run, catalogue_run) -> None:
    spark = warehouse.spark
    feed, browse = read_feed_responses(spark, args.feed), read_browse_responses(spark, args.browse)
    refined = refined_catalogue = None
    if args.refined:
        refine_feed(warehouse, feed)
        refine_browse(warehouse, browse)
        refined = warehouse.read(REFINED)
        refined_catalogue = (warehouse.read(BROWSE_ANSWERS), warehouse.read(BROWSE_OBJECTS))
    report(nightly_load(warehouse, feed, browse, feed_run, catalogue_run, args.today, refined=refined,
                        refined_catalogue=refined_catalogue, refresh=args.refresh))


def report(results: list[RunResult]) -> None:
    for r in results:
        print(r.run_name, r.run_id, r.run_status, r.records_inserted, r.error or "")


def main(argv: list[str] | None = None, transport: Transport = http_transport) -> int:
    """Run a command; ``transport`` answers the requests of ``fetch-load``."""
    args = arguments(argv)
    spark = build_session(metastore=args.metastore)
    warehouse = Warehouse(spark, args.namespace, args.warehouse_root)
    ensure_tables(warehouse)
    if args.init_mode is not None:
        params = warehouse.read("load_params")
        if params.where(F.col("param_name") == MODE_PARAM).isEmpty():
            warehouse.append("load_params", spark.createDataFrame([(MODE_PARAM, args.init_mode)], LOAD_PARAMS))
    feed_run, catalogue_run = ((str(uuid.uuid4()), utc_now()) for _ in range(2))
    try:
        if args.command == "nightly":
            load_landed(warehouse, args, feed_run, catalogue_run)
        else:
            secret = {"api_key": os.environ[args.api_key_variable]}
            feed, browse = (FetchSettings(transport, url, secret) for url in (FEED_URL, BROWSE_URL))
            fetch_and_load(warehouse, feed_run, catalogue_run, args.today, feed, browse, refresh=args.refresh).show(1000, truncate=False)
    except LoadFailed as failed:
        report(failed.results)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
