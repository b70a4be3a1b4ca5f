"""The command line. Each command starts one job and shows, or stores, the tables that it gives."""

import argparse
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescope.enrichment.language_model import ModelEnricher
from rulescope.learning.classifier import TopicClassifier, train_and_classify
from rulescope.learning.embedding import learn_embeddings
from rulescope.operators.documents import Enricher
from rulescope.operators.filings import Market
from rulescope.plans import build, pages, upkeep
from rulescope.plans.questions import answer_logged_questions
from rulescope.plans.verify import reconcile_layers
from rulescope.queries.catalog import named_queries
from rulescope.reports.market_metrics import summarize_exposure, summarize_filings
from rulescope.reports.overview import ALL, Setting
from rulescope.reports.views import REGULATION_VIEW, Between, Breakdown
from rulescope.search import hybrid
from rulescope.search.index import SearchIndex
from rulescope.session import get_session
from rulescope.sources import api, landing
from rulescope.sources.document_store import FolderStore, TableStore, write_listing
from rulescope.sources.downloads import sync_files
from rulescope.sources.fetching import Fetcher, FetchError, HttpFetcher
from rulescope.sources.inputs import Inputs
from rulescope.storage import files, tables
from rulescope.storage.scratch import create_local_dataframe
from rulescope.storage.warehouse import Warehouse
from rulescope.streaming.layers import watch_folder

Results = dict[str, DataFrame]

_PLUGIN_ARG_OPTIONS = {"type": pkgutil.resolve_name, "metavar": "MODULE:NAME"}
_SHARED_OPTIONS = {
    "--inputs": {
        "required": True,
        "help": "folder of the landing table and the delivered tables",
    },
    "--warehouse": {"required": True, "help": "folder of the derived tables"},
    "--model": {
        **_PLUGIN_ARG_OPTIONS,
        "help": "a language model, in place of the offline rules",
    },
    "--learned-topics": {
        "action": "store_true",
        "help": "use the classifier, not the word list",
    },
    "--fetcher": {**_PLUGIN_ARG_OPTIONS, "help": "a fetcher, in place of plain HTTP"},
    "--output": {"help": "store the results in this folder instead of showing them"},
    "--rows": {
        "type": int,
        "default": 20,
        "help": "how many rows of each result to show",
    },
}


@dataclass
class Commands:
    """One method per command. Its docstring is the command's help."""

    spark: SparkSession
    options: argparse.Namespace

    @cached_property
    def _inputs(self) -> Inputs:
        return Inputs(self.spark, self.options.inputs)

    @cached_property
    def _landing_area(self) -> Warehouse:
        return Warehouse(self.spark, self.options.inputs)

    @cached_property
    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse)

    @cached_property
    def _enricher(self) -> Enricher | None:
        if self.options.model:
            return ModelEnricher(self.options.model)
        return (
            TopicClassifier.load(self._warehouse).enrich
            if self.options.learned_topics
            else None
        )

    @cached_property
    def _fetcher(self) -> Fetcher:
        return self.options.fetcher or HttpFetcher()

    def land(self) -> Results:
        """Append a folder of API responses to the landing table."""
        load = landing.land_folder(self._landing_area, self.options.folder)
        return {"payloads": load.receipts().groupBy("status").count()}

    def watch(self) -> Results:
        """Land the response files that appear in a folder, each exactly once."""
        watch_folder(
            self._landing_area, self.options.folder, self.options.every
        ).awaitTermination()
        return {}

    def fetch(self) -> Results:
        """Fetch all pages of the publisher's API into the landing table."""
        listing = api.Listing(self.options.endpoint)
        landed = api.fetch_listing(
            self._landing_area, listing, self._fetcher, self.options.crawl
        )
        return {"documents": api.extract_listing_documents(landed)}

    def seed(self) -> Results:
        """Append ten sample documents to the landing table."""
        samples = landing.generate_sample_pages(self.spark, date.today())
        load = landing.land(
            self._landing_area, samples, landing.generate_load_id("sample")
        )
        return {"payloads": load.receipts().groupBy("status").count()}

    def build(self) -> Results:
        """Build every table of the warehouse from the inputs."""
        strict = self.options.strict_dates
        return {
            "tables": build.build_all(
                self._inputs, self._warehouse, self._enricher, strict
            )
        }

    def catch_up(self) -> Results:
        """Take newly landed pages into the document tables, the index and the alerts."""
        upkeep.catch_up(self._inputs, self._warehouse, self._enricher)
        return {"tables": build.count_rows(self._warehouse, *build.DOCUMENT_TABLES)}

    def refresh(self) -> Results:
        """Apply the company changes and renew the company-side tables."""
        changes = self._inputs.read_optional(tables.COMPANY_CHANGES)
        build.refresh_companies(self._warehouse, self._inputs.company_data(), changes)
        return {"tables": build.count_rows(self._warehouse, *build.COMPANY_TABLES)}

    def verify(self) -> Results:
        """Check that no document was lost or doubled between the layers; fail if one was."""
        layers = reconcile_layers(self._inputs.read(tables.LANDING), self._warehouse)
        if differing := layers.filter(~F.col("matches_raw")).collect():
            raise tables.TableError(
                f"Layers differ from the landing table: {differing}"
            )
        return {"layers": layers}

    def sync_files(self) -> Results:
        """Download the files that the document store lacks, and renew its listing."""
        store = FolderStore(self.spark, self.options.store)
        documents = self._warehouse.read(tables.DOCUMENTS)
        status = sync_files(self._warehouse, store, documents, self._fetcher)
        write_listing(self._warehouse, store, documents)
        return {"documents": status.groupBy("status").count()}

    def learn_topics(self) -> Results:
        """Train the topic classifier on the hand labels, for later use with --learned-topics."""
        labels = self._inputs.read(tables.TOPIC_LABELS)
        train_and_classify(
            self._warehouse, self._warehouse.read(tables.DOCUMENTS), labels
        )
        return {"accuracy": self._warehouse.read(tables.CLASSIFIER_ACCURACY)}

    def learn_vectors(self) -> Results:
        """Learn vectors from the abstracts, so that a search for a text also goes by meaning."""
        learn_embeddings(self._warehouse, self._warehouse.read(tables.DOCUMENTS))
        return {"tables": build.count_rows(self._warehouse, tables.LEARNED_VECTORS)}

    def search(self) -> Results:
        """Search the stored index for a text."""
        table, given = tables.SEARCH_REQUESTS, {**vars(self.options), "request_id": 1}
        request = create_local_dataframe(
            self.spark, table.ddl, [tuple(map(given.get, table.columns))]
        )
        if self._warehouse.has(tables.LEARNED_VECTORS):
            hits = hybrid.search_with_learned_vectors(self._warehouse, request)
        else:
            hits = hybrid.search(SearchIndex.read(self._warehouse), request)
        return {"hits": hits.orderBy("rank")}

    def saved_searches(self) -> Results:
        """Answer all saved searches from the stored index."""
        requests = self._inputs.read(tables.SEARCH_REQUESTS)
        hits = hybrid.search(SearchIndex.read(self._warehouse), requests)
        return {"hits": hits.orderBy("request_id", "rank")}

    def ask(self) -> Results:
        """Have the assistant reply to every logged question."""
        if self.options.store:
            store = FolderStore(self.spark, self.options.store)
        else:
            store = TableStore(self._inputs.read(tables.REGULATION_FILES))
        return {
            "replies": answer_logged_questions(
                self._inputs, self._warehouse, store, self.options.model
            )
        }

    def metrics(self) -> Results:
        """Count regulations, exposure or filings by dimensions of your choice."""
        options = self.options
        asked = [
            Breakdown(options.view, options.by, dict(options.only))
        ], options.metrics
        if options.view == "regulations":
            return {
                "metrics": REGULATION_VIEW.summarize(
                    self._warehouse.read(tables.GOLD), *asked
                )
            }
        documents = self._warehouse.read(tables.ENRICHED)
        market = Market.read(self._warehouse)
        if options.view == "exposure":
            return {"metrics": summarize_exposure(documents, market.members, *asked)}
        return {"metrics": summarize_filings(documents, market, *asked)}

    def overview(self) -> Results:
        """Show the dashboard's overview for one setting of its filters."""
        setting = Setting(
            self.options.category, self.options.type, self.options.min_companies
        )
        return pages.overview_page(self._warehouse, setting)

    def regulation(self) -> Results:
        """Show one regulation with its companies and filings."""
        return pages.regulation_page(self._warehouse, self.options.number)

    def company(self) -> Results:
        """Show one ticker's regulations and filings or, without a ticker, the directory."""
        if self.options.ticker is None:
            return pages.explorer_page(self._warehouse)
        return pages.company_page(self._warehouse, self.options.ticker)

    def query(self) -> Results:
        """Run a named query straight from the inputs."""
        name = self.options.name
        return {name: named_queries()[name](self.spark, self.options.inputs)}


def make_parser() -> argparse.ArgumentParser:
    """The parser for all commands."""
    parser = argparse.ArgumentParser(
        prog="rulescope", description=sys.modules[__package__].__doc__
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[[Commands], Results], *shared: str
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run)
        for flag in (*shared, "--output", "--rows"):
            sub.add_argument(flag, **_SHARED_OPTIONS[flag])
        return sub

    command(Commands.land, "--inputs").add_argument("folder")
    watch = command(Commands.watch, "--inputs")
    watch.add_argument("folder")
    watch.add_argument("--every", help="keep running at an interval such as '1 minute'")
    fetch = command(Commands.fetch, "--inputs", "--fetcher")
    fetch.add_argument("endpoint", help="URL of the API's document listing")
    fetch.add_argument(
        "--crawl", default=str(date.today()), help="name under which to resume"
    )
    command(Commands.seed, "--inputs")
    enriching = ("--inputs", "--warehouse", "--model", "--learned-topics")
    command(Commands.build, *enriching).add_argument(
        "--strict-dates",
        action="store_true",
        help="fail on an unreadable publication date",
    )
    command(Commands.catch_up, *enriching)
    command(Commands.refresh, "--inputs", "--warehouse")
    command(Commands.verify, "--inputs", "--warehouse")
    command(Commands.sync_files, "--warehouse", "--fetcher").add_argument("store")
    command(Commands.learn_topics, "--inputs", "--warehouse")
    command(Commands.learn_vectors, "--warehouse")

    search = command(Commands.search, "--warehouse")
    search.add_argument("query_text")
    for flag in ("--agency-name", "--regulation-type", "--primary-topic"):
        search.add_argument(flag)
    for flag in ("--date-from", "--date-to"):
        search.add_argument(flag, type=date.fromisoformat)
    command(Commands.saved_searches, "--inputs", "--warehouse")
    command(Commands.ask, "--inputs", "--warehouse", "--model").add_argument(
        "--store", help="folder of document files, in place of the file table"
    )

    metrics = command(Commands.metrics, "--warehouse")
    metrics.add_argument("view", choices=["regulations", "exposure", "filings"])
    metrics.add_argument("--by", nargs="+", default=[], metavar="DIMENSION")
    metrics.add_argument("--metrics", nargs="+", default=[], metavar="METRIC")
    metrics.add_argument(
        "--only",
        nargs="+",
        default=[],
        type=_filter,
        metavar="COLUMN=VALUE",
        help="or LOW..HIGH",
    )
    overview = command(Commands.overview, "--warehouse")
    overview.add_argument("--category", default=ALL)
    overview.add_argument("--type", default=ALL)
    overview.add_argument("--min-companies", type=int, default=0)
    command(Commands.regulation, "--warehouse").add_argument("number")
    command(Commands.company, "--warehouse").add_argument("ticker", nargs="?")

    query = command(Commands.query, "--inputs")
    query.add_argument("name", choices=named_queries(), metavar="NAME")
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name:28}{run.__doc__}" for name, run in named_queries().items()
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. An unfit table or a failed fetch ends it with a message and status 1."""
    options = make_parser().parse_args(arguments)
    logging.basicConfig()
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        results = options.run(Commands(get_session(), options))
    except (tables.TableError, FetchError, ValueError) as error:
        sys.exit(f"rulescope: {error}")
    for name, rows in results.items():
        if options.output:
            rows.write.parquet(files.join(options.output, f"{name}.parquet"))
        else:
            print(name)
            rows.show(options.rows, truncate=60)


def _filter(text: str) -> tuple[str, object]:
    column, wanted = text.split("=", 1)
    return column, Between(*wanted.split("..", 1)) if ".." in wanted else wanted
