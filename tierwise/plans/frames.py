"""Build model frames: labelled rows joined with their features and market indicators."""

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.functions.products import is_training_month
from tierwise.functions.text import quoted
from tierwise.keys import MODEL_MONTH_KEY, PANEL_KEY
from tierwise.operators.assembly import attach_indicators, join_features, filter_by_keys
from tierwise.operators.features import (
    coerce_features,
    drop_by_keyword,
    feature_names,
    has_keyword,
    select_features,
    numeric_fields,
    raw_value,
)
from tierwise.operators.key_filter import KeyFilter
from tierwise.operators.periods import filter_periods
from tierwise.operators.population import eligible_rows
from tierwise.operators.quality import (
    MIN_FRAME_ROWS,
    require_snapshots,
    snapshot_consistency,
)
from tierwise.plans.samples import Samples, backtest_rows
from tierwise.plans.workspace import Run, Workspace
from tierwise.products import Product
from tierwise.runtime import (
    WIDE_FRAME_SETTINGS,
    run_concurrently,
    create_literal_df,
    materialize,
    make_scratch_path,
    session_defaults,
    union_all,
)
from tierwise.sources.formats import export_parquet
from tierwise.sources.tables import Tables

logger = logging.getLogger(__name__)

# Skip key filtering for months with more requested customers than this. Their keys would only saturate the filter.
MAX_FILTERED_ROWS_PER_MONTH = 10_000_000

# Also skip it for months that request more than this fraction of the customer master. Their keys would pass through
# the driver to build a filter that holds more keys than the rows it removes from the shuffle.
MAX_FILTERED_SHARE = 0.5


def join_frame(
    tables: Tables,
    rows: DataFrame,
    feature_filter: Callable[[str], bool] = lambda _: True,
    indicators: bool = True,
    fill_zero: bool = True,
) -> DataFrame:
    """Join features to the rows that exist in the customer master and in every feature table.

    Reads only the months in ``rows`` and the features accepted by ``feature_filter``. For sampled months,
    customers outside the sample are filtered out at the scan, so they are never shuffled.
    """
    rows = materialize(rows)
    row_counts = dict(rows.groupBy("yyyymm").count().collect())
    master_counts = dict(
        filter_periods(tables["customer_master"], row_counts)
        .groupBy("yyyymm")
        .count()
        .collect()
    )
    limits = {
        month: min(
            MAX_FILTERED_SHARE * master_counts.get(month, 0),
            MAX_FILTERED_ROWS_PER_MONTH,
        )
        for month in row_counts
    }
    skip_key_filter = F.col("yyyymm").isin(
        [month for month, n_rows in row_counts.items() if n_rows > limits[month]]
    )
    key_filter = KeyFilter(rows.filter(~skip_key_filter), PANEL_KEY)
    sources = tables.named("customer_master", *tables.feature_tables)
    filtered_sources = {
        name: key_filter.thin(filter_periods(table, row_counts), skip_key_filter)
        for name, table in sources.items()
    }
    panel = coerce_features(_join_sources(rows, filtered_sources), fill_zero)
    return select_features(
        attach_indicators(panel, tables["market_indicators"]) if indicators else panel,
        feature_filter,
    )


def assemble_frame(
    tables: Tables,
    rows: DataFrame,
    feature_filter: Callable[[str], bool] = lambda _: True,
    indicators: bool = True,
    products: Sequence[Product] = (),
) -> DataFrame:
    """Run ``join_frame`` and persist the result, for rows that are read repeatedly and may belong to many models.

    Returns one row per product, customer and month. Each feature table is read once for all models, and each
    customer's features are written once to the shared scratch directory that backs the result. Null numeric
    features are filled with 0, except in rows of ``products`` that have ``fill_zero`` disabled.
    """
    no_fill_products = [product.name for product in products if not product.fill_zero]
    memberships = F.collect_list(
        F.struct(*(name for name in rows.columns if name not in PANEL_KEY))
    )
    customers = rows.groupBy(*PANEL_KEY).agg(memberships.alias("models"))
    panel = join_frame(
        tables, customers, feature_filter, indicators, fill_zero=not no_fill_products
    )
    with session_defaults(tables.spark, WIDE_FRAME_SETTINGS):
        persisted = export_parquet(panel, make_scratch_path(tables.spark, "frame"))
    frame = persisted.select(
        *PANEL_KEY, F.inline("models"), *map(quoted, feature_names(persisted))
    )
    if not no_fill_products:
        return frame
    fill_value = F.when(~F.col("product").isin(no_fill_products), 0.0)
    fields = numeric_fields(
        frame.drop(*tables["market_indicators"].columns) if indicators else frame
    )
    return frame.withColumns(
        {field.name: F.coalesce(raw_value(field), fill_value) for field in fields}
    )


def _join_sources(
    rows: DataFrame, sources: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    feature_tables = {
        name: table for name, table in sources.items() if name != "customer_master"
    }
    return join_features(
        filter_by_keys(rows, sources["customer_master"]), feature_tables, how
    )


def select_model_frame(frame: DataFrame, product: Product, segment: str) -> DataFrame:
    """Select one model's rows from a shared frame and drop the features that would cause label leakage."""
    model_rows = frame.filter(
        (F.col("product") == product.name) & (F.col("segment") == segment)
    )
    return drop_by_keyword(model_rows, product.drop_keywords)


def build_labelled_frame(
    tables: Tables, product: Product, months: Sequence[int]
) -> DataFrame:
    """Return all eligible rows in ``months`` with their customer features, as input for model tuning."""
    rows = eligible_rows(filter_periods(tables["population"], months), [product])
    return assemble_frame(
        tables,
        rows,
        _build_feature_filter([product]),
        indicators=False,
        products=[product],
    )


def _build_feature_filter(products: Sequence[Product]) -> Callable[[str], bool]:
    return lambda feature: not all(
        has_keyword(feature, product.drop_keywords) for product in products
    )


def build_training_frame(
    tables: Tables,
    workspace: Workspace,
    products: Sequence[Product],
    run: Run,
    check_months: bool = True,
) -> DataFrame:
    """Build the frame shared by the products' models.

    Training months use the registered samples, and the backtest is unsampled. Monthly row counts are appended
    to the assembly log. If ``check_months`` is set, a month without population rows raises an error.
    """
    population = tables["population"]
    model_months = [
        (product.name, segment, month)
        for product in products
        for segment in product.segments
        for month in product.months
    ]
    samples, _ = run_concurrently(
        tables.spark,
        lambda: Samples(workspace, population, products),
        lambda: check_months
        and require_snapshots(
            {"population": population}, [month for *_, month in model_months]
        ),
    )
    parts = [backtest_rows(population, products)]
    if samples.drawn is not None:
        parts.append(samples.drawn)
    if samples.earlier is not None:
        # Labels mature after sampling, so read them from the population rather than the sample registry.
        labels = eligible_rows(
            KeyFilter(samples.earlier, PANEL_KEY).thin(population), products
        )
        labels = labels.filter(is_training_month(products))
        parts.append(
            samples.earlier.drop("y").join(
                labels, [*MODEL_MONTH_KEY, "customer_id"], "left"
            )
        )
    frame, _ = run_concurrently(
        tables.spark,
        lambda: assemble_frame(
            tables, union_all(parts), _build_feature_filter(products), products=products
        ),
        lambda: samples.register(run),
    )

    counts = frame.groupBy(*MODEL_MONTH_KEY).agg(
        F.count("*").alias("feature_rows"), F.count("y").alias("labelled_rows")
    )
    status = (
        create_literal_df(
            tables.spark, model_months, "product string, segment string, yyyymm int"
        )
        .join(counts, list(MODEL_MONTH_KEY), "left")
        .fillna(0)
        .withColumn("kept_all", F.col("labelled_rows") == F.col("feature_rows"))
        .withColumn("large_enough", F.col("labelled_rows") >= MIN_FRAME_ROWS)
    )
    workspace.assembly_log.append(run.stamp(status))
    return frame.filter(F.col("y").isNotNull())


def build_unsampled_frame(
    tables: Tables, product: Product, months: Sequence[int]
) -> DataFrame:
    """Build a product's unsampled frame. Feature tables are left-joined, so customers missing from one are kept."""
    snapshots = {
        name: filter_periods(table, months) for name, table in tables.snapshots.items()
    }
    labelled_df = eligible_rows(snapshots.pop("population"), [product])
    frame = drop_by_keyword(
        _join_sources(labelled_df, snapshots, "left"), product.drop_keywords
    )
    return attach_indicators(
        coerce_features(frame, product.fill_zero), tables["market_indicators"]
    )


def get_or_build_frame(
    tables: Tables,
    workspace: Workspace,
    product: Product,
    months: Sequence[int],
    run: Run,
) -> DataFrame:
    """Return the result of ``build_unsampled_frame``, cached by month.

    Before building uncached months, checks that every table contains them and records in the consistency
    log any tables whose rows or keys differ from the customer master's.
    """

    def build_months(missing_months: list[int]) -> DataFrame:
        snapshots = {
            name: filter_periods(table, missing_months)
            for name, table in tables.snapshots.items()
        }
        tables_to_check = {
            name: table
            for name, table in snapshots.items()
            if name != "customer_master"
        }
        mismatches = snapshot_consistency(
            snapshots["customer_master"], tables_to_check
        ).filter(~F.col("consistent"))
        _, n_mismatches = run_concurrently(
            tables.spark,
            lambda: require_snapshots(snapshots, missing_months),
            lambda: workspace.consistency_log.append(run.stamp(mismatches)),
        )
        logger.info("%d snapshots differ from the master.", n_mismatches)
        return build_unsampled_frame(tables, product, missing_months)

    return workspace.snapshots(
        f"frame_{product.name}_{'_'.join(product.segments)}"
    ).cached(months, build_months)
