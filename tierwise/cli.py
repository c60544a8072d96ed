"""Command-line interface: ``python -m tierwise <job> --tables ... --workspace ... --month ...``."""

import argparse
import datetime as dt
import logging
import pkgutil
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tierwise.functions.periods import month_range
from tierwise.keys import MODEL_MONTH_KEY
from tierwise.models.settings import Boosting
from tierwise.operators.periods import filter_periods
from tierwise.operators.population import label_summary
from tierwise.operators.quality import missing_snapshots, require_snapshots
from tierwise.operators.registry import cycle_status
from tierwise.operators.scores import labelled_scores
from tierwise.plans.cycle import cycle_report, publish_month, run_monthly_cycle
from tierwise.plans.feature_store import (
    check_stored_months,
    load_snapshots,
    stored_tables,
)
from tierwise.plans.gate import Gate, stored_digests
from tierwise.plans.reports import log_backtests
from tierwise.plans.retrain import FAILED, Outcome, resume_retraining
from tierwise.plans.samples import register_samples
from tierwise.plans.workspace import Run, Workspace
from tierwise.session import build_session
from tierwise.sources.tables import FEATURE_TABLES, Tables

MAX_DISPLAY_ROWS = 1_000


class Jobs:
    """CLI subcommands. Each public method runs one job and returns its exit code."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        product_catalogue = pkgutil.resolve_name(options.catalogue)(options.month)
        self.products = [
            product_catalogue[name] for name in options.products or product_catalogue
        ]
        if options.database:
            self.tables = Tables.in_catalog(
                spark, options.database, options.feature_tables
            )
        else:
            self.tables = Tables.in_folder(
                spark, options.tables, options.feature_tables
            )
        self.population = options.population and pkgutil.resolve_name(
            options.population
        )
        customers_df = self.tables[
            "customer_master" if self.population else "population"
        ]
        customer_id_type = customers_df.schema["customer_id"].dataType.simpleString()
        self.workspace = Workspace(spark, options.workspace, customer_id_type)
        if options.adopt_history:
            self.workspace.adopt_history(self.tables)
        self.options, self.sources, self.pieces = (
            options,
            self.tables,
            dict(options.pieces),
        )
        if options.from_store:
            self.tables = stored_tables(self.workspace, self.sources, self.pieces)
        else:
            self.tables = self.sources.with_pieces(self.pieces)
        self.month = options.month
        self.cycle_day = options.cycle_day
        self.run = Run(options.run_at, options.detail)
        self.boosting = Boosting(trees=options.trees)
        self.gate = (
            Gate(options.baseline_month, options.exempt, self.pieces)
            if options.from_store
            else None
        )

    def check(self) -> int:
        """List the snapshots that the cycle lacks. With --from-store, also those with wrong keys or columns."""
        months = self._needed_months()
        failure_dfs = [missing_snapshots(self.tables.snapshots, months)]
        if self.options.from_store:
            master_df = filter_periods(self.tables["customer_master"], months)
            table_names = self.tables.feature_tables
            baseline_month = self.options.baseline_month or min(months)
            exempt_tables = self.options.exempt
            report_df = check_stored_months(
                self.workspace,
                master_df,
                table_names,
                baseline_month,
                self.run,
                exempt_tables,
                self.pieces,
            )
            failure_dfs.append(report_df.filter("NOT (keys_ok AND columns_ok)"))
        for df in failure_dfs:
            _show_report(df)
        return int(not all(df.isEmpty() for df in failure_dfs))

    def load(self) -> int:
        """Load the customer master and feature tables, including split tables, into the monthly snapshot store."""
        unsplit_names = (
            name
            for name in ("customer_master", *self.tables.feature_tables)
            if name not in self.pieces
        )
        candidate_names = (
            candidate
            for name, parts in self.pieces.items()
            for candidate in (name, *parts)
        )
        sources = self.sources.named(
            *unsplit_names,
            *(
                name
                for name in candidate_names
                if self.sources.optional(name) is not None
            ),
        )
        months = month_range(min(self._needed_months()), self.month)
        load_snapshots(self.workspace, sources, months, self.run)
        stored_digests(self.workspace, sources, months)
        return 0

    def sample(self) -> int:
        """Populate the sample registry."""
        registry_df = register_samples(
            self.workspace, self.tables["population"], self.products, self.run
        )
        _show_report(label_summary(registry_df, MODEL_MONTH_KEY))
        return 0

    def retrain(self) -> int:
        """Train the models that this cycle has not finished. With --from-store, only on months that pass the checks."""
        self._require(() if self.gate else self._modelled_months())
        retrain_args = (
            self.tables,
            self.workspace,
            self.products,
            self.cycle_day,
            self.run,
            self.boosting,
        )
        outcomes = resume_retraining(
            *retrain_args,
            require_saved=True,
            population=self.population,
            gate=self.gate,
        )
        return self._report(outcomes)

    def publish(self) -> int:
        """Validate, score and publish the month, mark the current model versions and export feature importances."""
        self._require([self.month])
        publish_month(
            self.tables,
            self.workspace,
            self.products,
            self.month,
            self.cycle_day,
            self.run,
            self.population,
        )
        return 0

    def cycle(self) -> int:
        """Retrain, then publish."""
        self._require([self.month] if self.gate else self._needed_months())
        cycle_args = (
            self.month,
            self.cycle_day,
            self.run,
            self.boosting,
            self.population,
            self.gate,
        )
        return self._report(
            run_monthly_cycle(self.tables, self.workspace, self.products, *cycle_args)
        )

    def backtest(self) -> int:
        """Backtest stored scores whose labels are available and log the results."""
        log_backtests(
            self.workspace,
            labelled_scores(self.tables["model_scores"]),
            self.products,
            self.run,
        )
        _show_report(
            self.workspace.backtest_log.read().select(
                *MODEL_MONTH_KEY, "n_rows", "backtest_auc"
            )
        )
        return 0

    def status(self) -> int:
        """Show the cycle status of each logged product."""
        logs = (
            self.workspace.retrain_log,
            self.workspace.model_log,
            self.workspace.run_info,
        )
        _show_report(
            cycle_status(
                *(log.read() for log in logs), self.products, self.cycle_day, self.month
            )
        )
        return 0

    def _require(self, months: Sequence[int]) -> None:
        table_names = (
            "customer_master",
            *(() if self.population else ["population"]),
            *self.tables.feature_tables,
        )
        if months:
            require_snapshots(self.tables.named(*table_names), months)

    def _modelled_months(self) -> list[int]:
        return sorted({month for product in self.products for month in product.months})

    def _needed_months(self) -> list[int]:
        return [*self._modelled_months(), self.month]

    def _report(self, outcomes: Sequence[Outcome]) -> int:
        _show_report(cycle_report(self.workspace, outcomes, self.month))
        return int(any(outcome.status == FAILED for outcome in outcomes))


def _show_report(report_df: DataFrame) -> None:
    report_df.orderBy(*report_df.columns).show(MAX_DISPLAY_ROWS, truncate=False)


def _table_and_pieces(text: str) -> tuple[str, list[str]]:
    table_name, part_names = text.split("=")
    return table_name, part_names.split(",")


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    source_group = common_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--tables", help="folder that holds the input tables as <name>.parquet"
    )
    source_group.add_argument(
        "--database", help="catalog database that holds the input tables"
    )
    common_parser.add_argument(
        "--workspace",
        required=True,
        help="shared folder for samples, models, logs and lists",
    )
    common_parser.add_argument(
        "--month", required=True, type=int, help="the month to score, as yyyymm"
    )
    common_parser.add_argument(
        "--catalogue",
        default="tierwise.products:catalogue",
        help="function from month to products",
    )
    common_parser.add_argument(
        "--products", nargs="+", help="run only these products of the catalogue"
    )
    common_parser.add_argument(
        "--feature-tables",
        nargs="+",
        default=FEATURE_TABLES,
        help="their names, in join order",
    )
    common_parser.add_argument(
        "--pieces",
        nargs="+",
        type=_table_and_pieces,
        default=(),
        help="tables that may come split: table=piece,piece",
    )
    common_parser.add_argument(
        "--adopt-history",
        action="store_true",
        help="start empty logs as copies of the input logs",
    )
    common_parser.add_argument(
        "--from-store",
        action="store_true",
        help="read master and features as `load` stored them",
    )
    common_parser.add_argument(
        "--run-at",
        type=dt.datetime.fromisoformat,
        default=dt.datetime.now(),
        help="time to log",
    )
    common_parser.add_argument(
        "--detail",
        default=Run.detail,
        help="what changed; decides the next edition number",
    )
    common_parser.add_argument(
        "--trees", type=int, default=Boosting.trees, help="the most trees per model"
    )

    parser = argparse.ArgumentParser(
        prog="tierwise", description="Propensity and churn models on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in (
        Jobs.check,
        Jobs.load,
        Jobs.sample,
        Jobs.retrain,
        Jobs.publish,
        Jobs.cycle,
        Jobs.backtest,
        Jobs.status,
    ):
        job_parser = subparsers.add_parser(
            job.__name__,
            parents=[common_parser],
            help=job.__doc__,
            description=job.__doc__,
        )
        job_parser.set_defaults(
            job=job, cycle_day=None, population=None, baseline_month=None, exempt=()
        )
        if job in (Jobs.retrain, Jobs.publish, Jobs.cycle, Jobs.status):
            job_parser.add_argument(
                "--cycle-day",
                required=True,
                type=dt.date.fromisoformat,
                help="the day on which this cycle began",
            )
        if job in (Jobs.retrain, Jobs.publish, Jobs.cycle):
            job_parser.add_argument(
                "--population", help="function that stands in for the population table"
            )
        if job in (Jobs.check, Jobs.retrain, Jobs.cycle):
            job_parser.add_argument(
                "--baseline-month",
                type=int,
                help="whose columns count; by default the first needed",
            )
            job_parser.add_argument(
                "--exempt",
                nargs="+",
                default=(),
                help="tables whose columns may change",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tierwise").setLevel(logging.INFO)
    return options.job(
        Jobs(SparkSession.getActiveSession() or build_session(), options)
    )
