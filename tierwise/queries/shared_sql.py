"""DuckDB SQL fragments shared by the reference queries."""

PROFILE_CATEGORIES = "gender_code edu_level postal_code occupation risk_grade email_flag pro_investor_flag".split()
NUMERIC_FEATURES = {
    "feat_profile": "age tenure_months account_cnt income_txt".split(),
    "feat_assets": (
        "aum_amt cash_amt stock_amt fund_amt bond_amt structured_amt futures_margin_amt loan_amt aum_growth_3m "
        "roi_12m holding_cnt product_cnt bonus_points credit_limit_txt"
    ).split(),
    "feat_trading": (
        "trade_cnt_1m trade_cnt_3m trade_cnt_12m trade_amt_3m day_trade_cnt days_since_trade margin_ratio "
        "net_flow_amt fund_order_cnt futures_lot_cnt mail_open_cnt research_view_cnt product_cnt fee_rate_txt"
    ).split(),
}
CATEGORICAL_FEATURES = {
    "feat_profile": PROFILE_CATEGORIES,
    "feat_assets": [],
    "feat_trading": ["main_channel"],
}
JOINED_COLUMN_NAMES = {
    ("feat_assets", "product_cnt"): "product_cnt_y",
    ("feat_trading", "product_cnt"): "product_cnt_x",
}

PROBABILITY_TIER = """
    1 + len(list_filter(
        CASE WHEN product = 'structured' THEN [0.065, 0.01, 0.004, 0.002] ELSE [0.62, 0.40, 0.31, 0.22] END::DOUBLE[],
        lambda bound: score < bound))::INT
"""

GLOSSARY = """
    SELECT DISTINCT CASE WHEN glossary = 'customer' THEN lower(feature) ELSE feature END AS feature, meaning
    FROM feature_glossary
"""

MONTH_END = "last_day(make_date(yyyymm // 100, yyyymm % 100, 1))"


def parse_decimal_sql(column: str) -> str:
    return rf"CASE WHEN regexp_full_match({column}, ' *-?[0-9]+(\.[0-9]+)? *') THEN trim({column})::DOUBLE END"


def number(column: str) -> str:
    """Return a SQL expression that casts a numeric feature to DOUBLE, with NULL for NaN or unparseable values."""
    return (
        parse_decimal_sql(column)
        if column.endswith("_txt")
        else f"if(isnan({column}), NULL, {column}::DOUBLE)"
    )


def months(start_month: int, end_month: int) -> str:
    return f"SELECT range::INT AS yyyymm FROM range({start_month}, {end_month + 1}) WHERE range % 100 BETWEEN 1 AND 12"


def newest(log_table: str) -> str:
    """Return a query for the latest log record per model and segment, with a derived ``product`` column."""
    return f"""
        SELECT *, regexp_replace(model_name, '_model$', '') AS product FROM {log_table}
        QUALIFY row_number() OVER (PARTITION BY model_name, segment ORDER BY retrain_time DESC, log_id DESC) = 1
    """


def parse_list_sql(column: str) -> str:
    """Return a SQL expression that parses a serialised list into a list of trimmed strings."""
    return f"""
        CASE WHEN {column} LIKE '[%]' THEN list_transform(string_split({column}[2:-2], ','), lambda e: trim(e)) END
    """
