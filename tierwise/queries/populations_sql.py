"""DuckDB SQL reference queries for the populations. Queries that use random sampling have no SQL equivalent."""

MODEL_ROWS = """
    WITH customers AS (SELECT DISTINCT * FROM population),
    segmented AS (FROM customers WHERE segment IN ('prospect', 'established')),
    models(product, segment, customer_id, yyyymm, flag, y) AS (
        SELECT 'wealth', segment, customer_id, yyyymm, wealth_flag, wealth_y FROM segmented
        UNION ALL SELECT 'futures', segment, customer_id, yyyymm, futures_flag, futures_y FROM segmented
        UNION ALL SELECT 'fund', segment, customer_id, yyyymm, fund_flag, fund_y FROM segmented
        UNION ALL SELECT 'structured', segment, customer_id, yyyymm, structured_flag, structured_y
            FROM customers WHERE segment = 'established' AND blocked IS NULL
        UNION ALL SELECT 'premium', 'everyone', customer_id, yyyymm, premium_flag, premium_y FROM customers
        UNION ALL SELECT 'churn', 'everyone', customer_id, yyyymm, churn_flag, coalesce(churn_y, 1) FROM customers
    )
    SELECT * REPLACE (coalesce(flag, 0) AS flag, coalesce(y, 0) AS y),
           coalesce(flag, 0) = (product = 'churn')::INT AS eligible
    FROM models
"""

MASKED_SCORING_POPULATION = """
    SELECT DISTINCT customer_id, yyyymm, coalesce(premium_now_flag, 0) = 1 AS excluded,
           CASE WHEN yyyymm <= 202512 THEN coalesce(premium_y, 0) END AS y
    FROM population
"""

LABEL_SUMMARY = f"""
    SELECT product, segment, yyyymm, count(*) AS n_rows, sum(y)::BIGINT AS n_positive, avg(y) AS positive_rate
    FROM ({MODEL_ROWS}) WHERE eligible GROUP BY ALL
"""

CACHED_POPULATION = """
    SELECT DISTINCT customer_id, yyyymm, coalesce(futures_flag, 0) AS flag, coalesce(futures_y, 0) AS y,
           if(yyyymm <= 202503, 1, 2) AS written_by
    FROM population WHERE segment = 'established' AND yyyymm BETWEEN 202403 AND 202603
"""

RECOMMENDED_TRAINING_SIZES = f"""
    WITH models AS (
        FROM (VALUES ('wealth'), ('futures'), ('fund'), ('structured')) p(product),
             (VALUES ('prospect'), ('established')) s(segment)
        WHERE product <> 'structured' OR segment = 'established'
    ), counts AS (
        SELECT product, segment, count(y) AS n_rows, count(*) FILTER (y = 1) AS n_positive
        FROM models LEFT JOIN (FROM ({MODEL_ROWS}) WHERE eligible AND yyyymm BETWEEN 202412 AND 202509)
        USING (product, segment) GROUP BY ALL
    )
    SELECT *, if(segment = 'prospect', [0.001477, 0.005346, 0.03583], [0.001049, 0.005516, 0.019517])
                  [1 + (n_positive > 2000)::INT + (n_positive > 10000)::INT]::DOUBLE AS share,
           floor(n_positive / share / 0.9)::BIGINT AS build_size, n_rows > build_size AS needs_sampling
    FROM counts
"""

OVERSAMPLED_POSITIVES = """
    WITH candidates AS (
        SELECT DISTINCT customer_id, yyyymm, coalesce(wealth_y, 0) AS y FROM population
        WHERE yyyymm <= 202512 AND segment = 'established' AND coalesce(wealth_flag, 0) = 0
    )
    SELECT customer_id, yyyymm, unnest(if(y = 1 AND recency = 2, [1, 2, 3], [1])) AS copy_no, y
    FROM (SELECT *, dense_rank() OVER (ORDER BY yyyymm DESC) AS recency FROM candidates)
"""

REQUESTED_POPULATIONS = """
    WITH unblocked AS (
        SELECT DISTINCT customer_id, yyyymm, coalesce(structured_flag, 0) AS flag, coalesce(structured_y, 0) AS y
        FROM population WHERE segment = 'established' AND blocked IS NULL
    ), traders AS (
        SELECT DISTINCT customer_id, yyyymm, yyyymm // 100 * 12 + yyyymm % 100 AS month_no,
               coalesce(trade_cnt_3m > 0, false)::INT AS flag
        FROM feat_trading
    ), answers AS (
        SELECT 'sql' AS request, 13 AS asked, * FROM unblocked WHERE yyyymm BETWEEN 202412 AND 202512
        UNION ALL SELECT 'gaps', 25, * FROM unblocked WHERE yyyymm BETWEEN 202403 AND 202603
        UNION ALL SELECT 'table', 5, t.customer_id, t.yyyymm, t.flag, coalesce(later.flag, 0)
        FROM traders t LEFT JOIN traders later ON later.customer_id = t.customer_id AND later.month_no = t.month_no + 3
        WHERE t.yyyymm IN (202412, 202503, 202506, 202509, 202512)
    )
    SELECT * EXCLUDE (asked) FROM answers QUALIFY asked - count(DISTINCT yyyymm) OVER (PARTITION BY request) < 4
"""
