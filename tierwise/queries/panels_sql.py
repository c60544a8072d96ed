"""DuckDB SQL reference queries for the preprocessed feature tables and panels."""

from tierwise.queries.shared_sql import (
    CATEGORICAL_FEATURES,
    JOINED_COLUMN_NAMES,
    NUMERIC_FEATURES,
    number,
)

_INDICATOR_COLUMNS = "index_close, index_return, policy_rate, fx_rate"


def _zero_filled_columns(table: str, *excluded_keywords: str) -> str:
    numeric_exprs = (
        f"coalesce({number(f'{table}.{name}')}, 0) AS {JOINED_COLUMN_NAMES.get((table, name), name)}"
        for name in NUMERIC_FEATURES[table]
        if not any(keyword in name for keyword in excluded_keywords)
    )
    return ", ".join([*CATEGORICAL_FEATURES[table], *numeric_exprs])


def _feature_joins(join_type: str) -> str:
    return " ".join(
        f"{join_type} (SELECT DISTINCT * FROM {table}) {table} USING (customer_id, yyyymm)"
        for table in NUMERIC_FEATURES
    )


COERCED_TRADING = f"""
    SELECT * RENAME (product_cnt_x AS product_cnt)
    FROM (SELECT DISTINCT customer_id, yyyymm, {_zero_filled_columns("feat_trading", "fund", "futures")} FROM feat_trading)
"""

_FEATURE_RANGES = " UNION ALL ".join(f"""
        SELECT '{table}' AS table_name, '{name}' AS feature, min({number(name)}) AS min_value,
               max({number(name)}) AS max_value, typeof(min({name})) AS stored FROM {table}
    """ for table, names in NUMERIC_FEATURES.items() for name in names)

NARROWEST_TYPES = f"""
    SELECT * EXCLUDE (stored), CASE
        WHEN stored = 'DOUBLE' THEN if(greatest(-min_value, max_value) < 3.4028234663852886e38, 'FLOAT', 'DOUBLE')
        WHEN min_value > -128 AND max_value < 127 THEN 'TINYINT'
        WHEN min_value > -32768 AND max_value < 32767 THEN 'SMALLINT'
        WHEN min_value > -2147483648 AND max_value < 2147483647 THEN 'INT' ELSE 'BIGINT' END AS narrow_type
    FROM ({_FEATURE_RANGES}) WHERE stored IN ('INTEGER', 'BIGINT', 'DOUBLE')
"""

ALIGNED_ASSETS = f"""
    SELECT DISTINCT customer_id, yyyymm, {number("roi_12m")} AS roi_12m, 0::DOUBLE AS plan_amt_6m,
           {number("aum_amt")} AS aum_amt, holding_cnt::DOUBLE AS holding_cnt, 0::DOUBLE AS gold_cnt_1m,
           {number("cash_amt")} AS cash_amt
    FROM feat_assets
"""

CUSTOMER_PANEL = """
    SELECT DISTINCT * FROM (SELECT customer_id, yyyymm FROM customer_master)
    JOIN feat_profile USING (customer_id, yyyymm)
    JOIN (SELECT * RENAME (product_cnt AS product_cnt_y) FROM feat_assets) USING (customer_id, yyyymm)
    JOIN (SELECT * RENAME (product_cnt AS product_cnt_x) FROM feat_trading) USING (customer_id, yyyymm)
"""

MERGED_BOOKS = """
    FROM customer_master WHERE months_from_last_txn IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, yyyymm ORDER BY months_from_last_txn DESC, book = 'main' DESC, book) = 1
"""

_FORWARD_FILL_COLUMNS = ", ".join(
    f"last_value({name if name.endswith('_txt') else f'if(isnan({name}), NULL, {name})'} IGNORE NULLS) "
    f"OVER history AS {name}"
    for name in NUMERIC_FEATURES["feat_assets"]
)

FORWARD_FILLED_ASSETS = f"""
    SELECT customer_id, yyyymm, {_FORWARD_FILL_COLUMNS} FROM (SELECT DISTINCT * FROM feat_assets)
    WINDOW history AS (PARTITION BY customer_id ORDER BY yyyymm)
"""

# Only valid if no month exceeds the sample cap of 150,000 rows.
FUND_TRAINING_FRAME = f"""
    SELECT customer_id, yyyymm, coalesce(fund_y, 0) AS y,
           {", ".join(_zero_filled_columns(table, "fund") for table in NUMERIC_FEATURES)}, {_INDICATOR_COLUMNS}
    FROM (SELECT DISTINCT * FROM population) SEMI JOIN customer_master USING (customer_id, yyyymm)
    {_feature_joins("JOIN")} LEFT JOIN market_indicators ON ym = yyyymm
    WHERE segment = 'established' AND coalesce(fund_flag, 0) = 0
      AND (yyyymm BETWEEN 202412 AND 202509 OR yyyymm = 202512)
"""

CHURN_FEATURES = f"""
    SELECT customer_id, yyyymm, coalesce(churn_y, 1) AS y,
           {", ".join(map(_zero_filled_columns, NUMERIC_FEATURES))}, {_INDICATOR_COLUMNS}
    FROM (SELECT DISTINCT * FROM population) SEMI JOIN customer_master USING (customer_id, yyyymm)
    {_feature_joins("LEFT JOIN")} LEFT JOIN market_indicators ON ym = yyyymm
    WHERE churn_flag = 1 AND yyyymm IN (202403, 202406, 202409, 202412, 202503)
"""

_ACTIVITY_SUMS = ", ".join(
    f"sum(coalesce({name}, 0))::BIGINT AS {name}"
    for name in ("quote_views", "news_views", "alert_taps", "dwell_sec", "order_cnt")
)
_LAGGED_SCORES = ", ".join(f"""
        coalesce((SELECT max(score) FROM model_scores s
                  WHERE s.customer_id = t.customer_id AND s.yyyymm = d.yyyymm
                    AND product = '{product}' AND score BETWEEN 0 AND 1), 0) AS {product}_score
    """ for product in ("wealth", "futures", "churn"))

BIWEEKLY_PANEL = f"""
    WITH days AS (
        SELECT snap_day, (SELECT max(yyyymm) FROM population WHERE yyyymm < snap_day // 100) AS yyyymm,
               strftime(strptime(snap_day::VARCHAR, '%Y%m%d') + INTERVAL 14 DAY, '%Y%m%d')::INT AS next_day
        FROM (SELECT DISTINCT snap_day FROM app_activity)
    ), totals AS (
        SELECT app_uid AS customer_id, snap_day, count(*) AS sessions, {_ACTIVITY_SUMS}
        FROM (SELECT DISTINCT * FROM app_activity) GROUP BY ALL
    )
    SELECT t.customer_id, t.snap_day, segment, t.* EXCLUDE (customer_id, snap_day), {_LAGGED_SCORES},
           CASE WHEN next_day IN (SELECT snap_day FROM days) THEN EXISTS (
               FROM app_activity a WHERE a.app_uid = t.customer_id AND a.snap_day = next_day AND a.order_cnt > 0
           )::INT END AS y
    FROM totals t JOIN days d USING (snap_day)
    JOIN (SELECT DISTINCT customer_id, yyyymm, segment FROM population) USING (customer_id, yyyymm)
"""
