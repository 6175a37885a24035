"""The command line: run the price study or a part of it, load saved files, or run any job."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfprice.errors import InputError, NoDataError
from shelfprice.operators.charts import CHART_COLUMNS, NOTHING_TO_CHART
from shelfprice.operators.extraction import RENDERED_SITES
from shelfprice.operators.source_rules import RULES_SCHEMA
from shelfprice.plans import study
from shelfprice.plans.deliveries import load_saved
from shelfprice.plans.extraction import (
    extract_page_files,
    extract_with_rules,
    read_page_files,
)
from shelfprice.plans.indicators import load_indicator_files
from shelfprice.plans.registry import discover_jobs
from shelfprice.schemas import INPUT_SCHEMAS
from shelfprice.session import build_session
from shelfprice.sources.outputs import Outputs
from shelfprice.sources.releases import Releases
from shelfprice.sources.tables import (
    empty_table,
    read_catalog,
    read_csv_or_parquet,
    repartition_if_needed,
)

log = logging.getLogger("shelfprice")

_RENDERED_HELP = (
    "parts of the URLs whose browser-rendered text is read instead of their HTML"
)
# Options forwarded to jobs that accept a parameter of the same name.
_JOB_OPTION_SPECS = {
    "start": {"help": "first day of indicator values, as day/month/year"},
    "end": {"help": "last day of indicator values; by default today"},
    "codes": {"help": "the indicators to load", "nargs": "+", "type": int},
    "rendered_sites": {"help": _RENDERED_HELP, "nargs": "*"},
    "clean_table": {"help": "saved clean listings to chart, CSV or Parquet"},
}


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _get_spark_session(options: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(options.cores)


def _resolve_source(
    spark: SparkSession, catalog: DataFrame, options: argparse.Namespace
) -> study.Origin:
    if options.pages:
        captures = repartition_if_needed(spark.read.parquet(options.pages))
        return study.from_captures(catalog, captures, options.rendered_sites)
    if options.page_files:
        return study.from_page_files(catalog, options.page_files)
    if options.archive:
        return study.from_archive(
            repartition_if_needed(spark.read.parquet(options.archive))
        )
    return study.from_csv(options.replay)


def _run_study(options: argparse.Namespace) -> None:
    spark = _get_spark_session(options)
    catalog = read_catalog(spark, options.catalog)
    run = study.publish_study if options.publish else study.run_study
    tables = run(
        _resolve_source(spark, catalog, options), catalog, Outputs(spark, options.out)
    )
    tables.quality.orderBy("metric_pos").show(truncate=False)
    if tables.charts is None:
        raise NoDataError(NOTHING_TO_CHART)


def _run_published(options: argparse.Namespace) -> None:
    release = Releases(Outputs(_get_spark_session(options), options.out)).latest()
    print(f"Run {release.run_no} is in {release.outputs.folder}")
    study.read_study(release.outputs).quality.orderBy("metric_pos").show(truncate=False)


def _run_charts(options: argparse.Namespace) -> None:
    outputs = Outputs(_get_spark_session(options), options.out)
    catalog = read_catalog(outputs.spark, options.catalog) if options.catalog else None
    study.publish_charts(
        load_saved(options.clean, outputs, CHART_COLUMNS), catalog, outputs
    )


def _run_extract(options: argparse.Namespace) -> None:
    spark = _get_spark_session(options)
    catalog = read_catalog(spark, options.catalog)
    outputs = Outputs(spark, options.out)
    if options.page_files and not options.rules:
        extract_page_files(catalog, options.page_files, outputs).show()
        return
    rules = empty_table(spark, RULES_SCHEMA)
    if options.rules:
        rules = read_csv_or_parquet(spark, options.rules, RULES_SCHEMA)
    if options.page_files:
        captures = read_page_files(options.page_files, outputs)
        rendered_sites = ()
    else:
        captures = spark.read.parquet(options.pages)
        rendered_sites = options.rendered_sites
    extract_with_rules(
        catalog, repartition_if_needed(captures), rules, outputs, rendered_sites
    ).show()


def _run_indicator_files(options: argparse.Namespace) -> None:
    outputs = Outputs(_get_spark_session(options), options.out)
    catalog = read_csv_or_parquet(
        outputs.spark, options.indicators, INPUT_SCHEMAS["indicator_catalog"]
    )
    load_indicator_files(options.files, catalog, outputs).fields.orderBy(
        "field_name"
    ).show()


def _run_job(options: argparse.Namespace) -> None:
    job = discover_jobs()[options.name]
    job_params = inspect.signature(job).parameters
    job_kwargs = {
        name: value
        for name in _JOB_OPTION_SPECS
        if (value := getattr(options, name)) is not None
    }
    if unsupported := sorted(job_kwargs.keys() - job_params.keys()):
        raise InputError(
            f"{options.name} does not take {', '.join(map(_to_cli_flag, unsupported))}"
        )

    spark = _get_spark_session(options)
    writes_tables = "out_dir" in job_params
    if writes_tables:
        job_kwargs["out_dir"] = options.out
    result = job(spark, options.data, **job_kwargs)
    if options.out and not writes_tables:
        result = Outputs(spark, options.out).write(options.name, result)
    result.show()


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _add_page_options(parser: argparse.ArgumentParser):
    """Add the options for reading pages and return the mutually exclusive source group."""
    parser.add_argument(
        "--catalog", required=True, help="retailer catalog, YAML or Parquet"
    )
    parser.add_argument("--out", required=True, help="folder for the tables")
    parser.add_argument(
        "--rendered-sites", nargs="*", default=RENDERED_SITES, help=_RENDERED_HELP
    )
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--pages", help="Parquet table of captured pages")
    source_group.add_argument(
        "--page-files", help="folder of saved HTML files with their index"
    )
    return source_group


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfprice", description=__doc__)
    parser.add_argument(
        "--cores", type=int, help="run on this machine with so many cores"
    )
    subparsers = parser.add_subparsers(required=True)

    study_parser = subparsers.add_parser(
        "study", help="write listings, reports and chart tables"
    )
    source_group = _add_page_options(study_parser)
    source_group.add_argument(
        "--replay", help="raw CSV file or folder to start from instead"
    )
    source_group.add_argument(
        "--archive", help="Parquet archive of raw listings to start from instead"
    )
    study_parser.add_argument(
        "--publish", action="store_true", help="keep the last run until this one ends"
    )
    study_parser.set_defaults(command=_run_study)

    published_parser = subparsers.add_parser(
        "published", help="show the run that readers see"
    )
    published_parser.add_argument(
        "--out", required=True, help="folder that runs were published to"
    )
    published_parser.set_defaults(command=_run_published)

    extract_parser = subparsers.add_parser(
        "extract", help="only extract listings, by rules per source"
    )
    _add_page_options(extract_parser)
    extract_parser.add_argument(
        "--rules", help="keyword and currency per source, CSV or Parquet"
    )
    extract_parser.set_defaults(command=_run_extract)

    indicator_parser = subparsers.add_parser(
        "indicator-files", help="load XML files into one typed table"
    )
    indicator_parser.add_argument(
        "--files", required=True, help="folder of XML files with their index"
    )
    indicator_parser.add_argument(
        "--indicators", required=True, help="indicator catalog, CSV or Parquet"
    )
    indicator_parser.add_argument("--out", required=True, help="folder for the tables")
    indicator_parser.set_defaults(command=_run_indicator_files)

    charts_parser = subparsers.add_parser(
        "charts", help="rebuild the chart tables from clean listings"
    )
    charts_parser.add_argument(
        "--clean", required=True, help="saved clean listings, CSV or Parquet"
    )
    charts_parser.add_argument("--catalog", help="retailer catalog, YAML or Parquet")
    charts_parser.add_argument(
        "--out", required=True, help="folder for the chart tables"
    )
    charts_parser.set_defaults(command=_run_charts)

    job_parser = subparsers.add_parser(
        "job", help="run one job on a folder of input tables"
    )
    job_parser.add_argument("name", choices=discover_jobs(), metavar="name")
    job_parser.add_argument("--data", required=True, help="folder of input tables")
    job_parser.add_argument("--out", help="folder for the job's tables")
    for name, spec in _JOB_OPTION_SPECS.items():
        job_parser.add_argument(_to_cli_flag(name), **spec)
    job_parser.set_defaults(command=_run_job)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.command(options)
    except InputError as error:
        log.error("%s", error)
        return 1
    return 0
