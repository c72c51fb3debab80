"""Command-line interface. Input and output default to $VARIETAL_INPUT and $VARIETAL_OUTPUT."""

import argparse
import importlib
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from varietal import plans
from varietal.plans.dishes import dataset, features, models
from varietal.plans.economies.growth import DEFAULT_YEAR_RANGE, Years
from varietal.plans.emissions import records
from varietal.plans.emissions.catalog import load_catalog
from varietal.plans.markets.prices import DEFAULT_DATE_RANGE, Period, PriceTable
from varietal.plans.ontology.populate import (
    COMPANIES,
    import_ontology,
    populate_and_report,
)
from varietal.plans.trips import jobs
from varietal.plans.trips.enrichment import read_trip_csv, read_zone_csv
from varietal.plans.zones import zone_graph
from varietal.session import build_session
from varietal.sources import rdf_xml
from varietal.sources.csv_files import read_csv
from varietal.sources.photo_files import decode_pam, decode_with_pillow
from varietal.sources.tables import create_local_table, read_table
from varietal.streaming.emissions import CarbonTotalStream, RecordStream
from varietal.streaming.ontology import MappedGraphStream
from varietal.streaming.predictions import LearningCurveStream
from varietal.streaming.prices import DailyReturnStream
from varietal.streaming.trips import BusinessMonthStream, EnrichedTripStream, TripStream

STREAMS = {
    "enriched-trips": EnrichedTripStream,
    "business-months": BusinessMonthStream,
    "daily-returns": DailyReturnStream,
    "emission-records": RecordStream,
    "carbon-totals": CarbonTotalStream,
    "mapped-graph": MappedGraphStream,
    "learning-curves": LearningCurveStream,
}
DECODERS = {"pillow": decode_with_pillow, "pam": decode_pam}

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("varietal").setLevel(logging.INFO)
    options.command(build_session(), options)


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each ``queries`` module, keyed by '<package>.<function>'."""
    queries = {}
    for package in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{package.name}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[f"{package.name}.{name}"] = function
    return queries


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a query on the input Parquet tables and write the result to a new directory."""
    query_fn = available_queries()[options.name]
    artifacts_dir = options.files or f"{options.output}-files"
    available_kwargs = {
        "period": Period(options.first_day, options.last_day),
        "years": Years(options.first_year, options.last_year),
        "seed": options.seed,
        "epoch": options.epoch,
        "quarantine": f"{options.output}-quarantine",
        "progress": f"{options.output}-progress",
        "output": artifacts_dir,
        "graph": f"{artifacts_dir}/graph",
        "run": jobs.TripRun(
            spark, artifacts_dir, options.stamp, enriched_format="parquet"
        ),
    }
    query_params = inspect.signature(query_fn).parameters
    kwargs = {
        name: value for name, value in available_kwargs.items() if name in query_params
    }
    query_fn(spark, options.input, **kwargs).write.parquet(options.output)


def _trips(spark: SparkSession, options: argparse.Namespace) -> None:
    """Enrich ride_trips.csv with taxi_zones.csv and run the reports; a stamp resumes its run."""
    run = jobs.TripRun(spark, options.output, options.stamp, options.enriched_format)
    trips = read_trip_csv(spark, f"{options.input}/ride_trips.csv")
    zones = read_zone_csv(spark, f"{options.input}/taxi_zones.csv")
    if options.redo is None:
        run.run_all(trips, zones).show(truncate=False)
        return
    if options.redo == jobs.ENRICHMENT_JOB:
        run.write_enriched(trips, zones)
    else:
        run.write_report(options.redo)
    run.count_rows(options.redo)


def _zones(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store the graph of ride_trips.csv and taxi_zones.csv, describe it and rank its zones."""
    raw_graph = zone_graph.read_graph(
        spark, f"{options.input}/ride_trips.csv", f"{options.input}/taxi_zones.csv"
    )
    graph = raw_graph.saved(options.output)
    zone_graph.summarize(graph).write.parquet(f"{options.output}/summary")
    zone_graph.same_area_edges(graph).write.parquet(f"{options.output}/same_area_edges")
    zone_graph.rank_zones(graph).write.parquet(f"{options.output}/pagerank")


def _populate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Map both sources into the graph, export it as RDF/XML and print a report; rerun to resume."""
    quads = read_table(spark, options.input, "kg_triples")
    populate_and_report(quads, options.output).show(truncate=False)


def _import_rdf(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append the axioms and triples from RDF/XML files to the output kg_triples table."""
    namespaces = rdf_xml.NAMESPACES | {rdf_xml.DEFAULT_PREFIX: options.namespace}
    import_ontology(spark, options.input, options.output, options.graph, namespaces)


def _merge_prices(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the downloaded input prices into the output price table."""
    table = PriceTable(
        spark, options.output, Period(options.first_day, options.last_day)
    )
    table.merge(read_table(spark, options.input, "index_prices"))


def _merge_events(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge store and delete events, and optionally form submissions, into the record table."""
    events = read_table(spark, options.input, "emission_events")
    table = records.RecordTable(spark, options.output)
    table.merge(records.changes(events))
    if options.form_report:
        catalog = load_catalog(read_table(spark, options.input, "vehicle_catalog"))
        table.submit(events, catalog, options.form_report)


def _records(spark: SparkSession, options: argparse.Namespace) -> None:
    """Delete, then fetch, records by customer name in the input table and write the results."""
    schema = "customer_name string"
    name_dfs = (
        read_csv(spark, path, schema) if path else create_local_table(spark, [], schema)
        for path in (options.delete, options.fetch)
    )
    records.RecordTable(spark, options.input).delete_and_fetch(*name_dfs).write.parquet(
        options.output
    )


def _allergens(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compare the allergen classifiers on dishes.csv and photos/*.jpg in the input directory."""
    dishes, photos = dataset.read_dishes_and_photos(
        spark, options.input, DECODERS[options.decoder]
    )
    feature_table = features.build_feature_table(dataset.label_dishes(dishes), photos)
    models.compare_models(feature_table).write.parquet(options.output)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job that updates the output as files arrive in the input directory."""
    stream_cls = STREAMS[options.name]
    if not issubclass(stream_cls, TripStream):
        job = stream_cls(spark, options.output)
    elif options.zones:
        zones = read_zone_csv(spark, options.zones)
        job = stream_cls(
            spark, options.output, zones, options.header, options.split_files
        )
    else:
        raise SystemExit("A trip stream needs --zones.")
    job.start(
        options.input, options.files_per_batch, options.interval
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="varietal", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, epilog: str | None = None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=command.__doc__,
            description=command.__doc__,
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for path_option in ("input", "output"):
            default = os.environ.get(f"VARIETAL_{path_option.upper()}")
            subparser.add_argument(
                f"--{path_option}", default=default, required=not default
            )
        return subparser

    queries = available_queries()
    query_help = "\n".join(
        f"{name}\n    {function.__doc__}" for name, function in queries.items()
    )
    query_parser = add_command("query", _query, epilog=query_help)
    query_parser.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    query_parser.add_argument(
        "--files", help="for what it stores besides; by default <output>-files"
    )
    query_parser.add_argument(
        "--first-year", type=int, default=DEFAULT_YEAR_RANGE.first_year
    )
    query_parser.add_argument(
        "--last-year", type=int, default=DEFAULT_YEAR_RANGE.last_year
    )
    query_parser.add_argument("--seed", type=int, default=0)
    query_parser.add_argument("--epoch", type=int, default=1)
    for command_parser in (query_parser, add_command("merge-prices", _merge_prices)):
        command_parser.add_argument(
            "--first-day", type=date.fromisoformat, default=DEFAULT_DATE_RANGE.first_day
        )
        command_parser.add_argument(
            "--last-day", type=date.fromisoformat, default=DEFAULT_DATE_RANGE.last_day
        )

    trips_parser = add_command("trips", _trips)
    for command_parser in (query_parser, trips_parser):
        command_parser.add_argument(
            "--stamp", default=jobs.new_stamp(), help="by default the time"
        )
    trips_parser.add_argument(
        "--redo",
        choices=[jobs.ENRICHMENT_JOB, *jobs.REPORTS],
        help="rerun just this job",
    )
    trips_parser.add_argument(
        "--enriched-format", choices=["csv", "parquet"], default="csv"
    )

    add_command("zones", _zones)
    add_command("populate", _populate)
    import_parser = add_command("import-rdf", _import_rdf)
    import_parser.add_argument("--graph", default=COMPANIES)
    import_parser.add_argument(
        "--namespace",
        default=rdf_xml.NAMESPACES[rdf_xml.DEFAULT_PREFIX],
        help="the ontology's own",
    )
    events_parser = add_command("merge-events", _merge_events)
    events_parser.add_argument(
        "--form-report", help="also store the forms, and report their fate here"
    )
    records_parser = add_command("records", _records)
    for action in ("delete", "fetch"):
        records_parser.add_argument(
            f"--{action}", help=f"a header CSV of the names to {action}"
        )
    add_command("allergens", _allergens).add_argument(
        "--decoder", choices=DECODERS, default="pillow"
    )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument("--zones", help="the zone CSV, for the trip streams")
    stream_parser.add_argument(
        "--header", nargs="+", help="the columns of the trip files"
    )
    stream_parser.add_argument(
        "--split-files", action="store_true", help="no trip field has a line break"
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--interval", help="such as '1 minute'; without it, stop once caught up"
    )
    return parser
