"""Table schemas and schema enforcement."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    VarcharType,
)

from tierwise.functions.text import quoted

MODEL_SCORES_SCHEMA = """
    customer_id bigint, product string, segment string, yyyymm int, score double, y int, scored_at timestamp_ntz
"""
APP_ACTIVITY_SCHEMA = """
    session_id bigint, app_uid bigint, snap_day int, started_at timestamp_ntz, device string, quote_views int,
    news_views int, alert_taps int, dwell_sec int, order_cnt int, order_doc string
"""
FEAT_TRADING_SCHEMA = """
    customer_id bigint, yyyymm int, main_channel string, trade_cnt_1m int, trade_cnt_3m int, trade_cnt_12m bigint,
    trade_amt_3m bigint, day_trade_cnt int, days_since_trade int, margin_ratio double, net_flow_amt double,
    fund_order_cnt int, futures_lot_cnt int, mail_open_cnt int, research_view_cnt int, product_cnt int,
    fee_rate_txt string
"""
MARKET_INDICATORS_SCHEMA = "ym int, index_close double, index_return double, policy_rate double, fx_rate double"

# Expected column count for a snapshot of each table, including key columns.
BASELINE_COLUMN_COUNTS = {
    "population": 17,
    "feat_profile": 13,
    "feat_assets": 16,
    "feat_trading": 17,
}


class SchemaViolationError(ValueError):
    """Raised when data does not conform to its declared schema."""


def build_casts_and_checks(
    df: DataFrame, schema: StructType
) -> tuple[list[Column], dict[str, Column]]:
    """Return expressions that cast ``df`` to ``schema``, and named checks that are true for invalid values.

    Columns are matched by name. Missing columns are filled with null; undeclared columns raise an error.
    """
    undeclared = [name for name in df.columns if name not in schema.names]
    if undeclared:
        raise SchemaViolationError(f"Undeclared columns: {undeclared}")
    source_fields = {field.name: field for field in df.schema}
    casts, checks = [], {}
    for field in schema:
        cast_col, column_checks = _build_column_cast_and_checks(
            source_fields.get(field.name), field
        )
        casts.append(cast_col.alias(field.name))
        checks.update(
            {
                f"{field.name} {violation}": check
                for violation, check in column_checks.items()
            }
        )
    return casts, checks


def _build_column_cast_and_checks(
    source: StructField | None, target: StructField
) -> tuple[Column, dict[str, Column]]:
    storage_type = (
        StringType() if isinstance(target.dataType, VarcharType) else target.dataType
    )
    cast_col = source_col = (
        F.col(quoted(target.name)) if source else F.lit(None).cast(storage_type)
    )
    checks = {}
    if source and source.dataType != storage_type:
        cast_col = source_col.try_cast(storage_type)
        checks[f"is no {storage_type.simpleString()}"] = (
            source_col.isNotNull() & cast_col.isNull()
        )
        if isinstance(source.dataType, FractionalType) and isinstance(
            storage_type, IntegralType
        ):
            checks["is not whole"] = cast_col != source_col
    if isinstance(target.dataType, VarcharType):
        checks["is too long"] = F.length(cast_col) > target.dataType.length
    if not target.nullable:
        checks["is null"] = source_col.isNull()
    return cast_col, checks
