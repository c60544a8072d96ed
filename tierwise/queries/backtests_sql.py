"""DuckDB reference queries for the backtest reports, using standard window functions over entire groups."""

from tierwise.queries.shared_sql import PROBABILITY_TIER

_GROUP_COLUMNS = "product, segment, yyyymm"

_CURVE_CTE = f"""
    WITH scores AS (
        SELECT DISTINCT {_GROUP_COLUMNS}, customer_id, score, y FROM model_scores WHERE score BETWEEN 0 AND 1 AND y IN (0, 1)
    ), curve AS (
        SELECT *, row_number() OVER down AS score_rank, (sum(y) OVER down)::BIGINT AS hits
        FROM scores WINDOW down AS (PARTITION BY {_GROUP_COLUMNS} ORDER BY score DESC, customer_id)
    ), model_months AS (
        SELECT {_GROUP_COLUMNS}, sum(y)::BIGINT AS positives,
               lead(yyyymm) OVER (PARTITION BY product, segment ORDER BY yyyymm) AS applied_yyyymm
        FROM scores GROUP BY {_GROUP_COLUMNS}
    )
"""

_TIER_AGGREGATES = (
    "count(y) AS n_rows, count(*) FILTER (y = 1) AS hits, avg(y) AS hit_rate"
)

PRECISION_CURVE = f"""
    {_CURVE_CTE} SELECT {_GROUP_COLUMNS}, customer_id, score, score_rank, hits, hits / score_rank AS hit_rate FROM curve
"""

RANK_TIER_REPORT = f"""
    {_CURVE_CTE}, edges AS (
        SELECT unnest(range(0, 1000, 100) || range(1000, 20000, 1000) || range(20000, 100000, 10000)
                      || range(100000, 200001, 20000) || [1000000]) AS low
    ), rungs AS (
        SELECT (row_number() OVER (ORDER BY low))::INT AS tier, low, lead(low) OVER (ORDER BY low) AS high
        FROM edges QUALIFY high IS NOT NULL
    ), tiered AS (
        SELECT * EXCLUDE (low, high) FROM curve JOIN rungs ON score_rank > low AND score_rank <= high
    )
    SELECT {_GROUP_COLUMNS}, tier, concat('tier', tier, '_rank_', low, '-', high) AS tier_label, {_TIER_AGGREGATES},
           round(min(score), 7) AS min_score
    FROM (FROM model_months, rungs) LEFT JOIN tiered USING ({_GROUP_COLUMNS}, tier) GROUP BY ALL
"""

PROBABILITY_TIER_REPORT = f"""
    {_CURVE_CTE}
    SELECT {_GROUP_COLUMNS}, tier, {_TIER_AGGREGATES}, round(min(score), 7) AS min_score
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS tier FROM model_months)
    LEFT JOIN (SELECT *, {PROBABILITY_TIER} AS tier FROM scores) USING ({_GROUP_COLUMNS}, tier) GROUP BY ALL
"""

_RECALL_CUTOFFS_CTE = f"""
    {_CURVE_CTE}, levels AS (
        SELECT *, sum(y) OVER tied AS captured, count(*) OVER tied AS reached
        FROM scores WINDOW tied AS (PARTITION BY {_GROUP_COLUMNS} ORDER BY score DESC)
    ), targets AS (
        SELECT *, positives * share // 100 AS whole, positives * share % 100 AS rest,
               whole + (rest > 50 OR (rest = 50 AND whole % 2 = 1))::INT AS target
        FROM model_months, (VALUES (1, 10), (2, 25), (3, 40), (4, 60)) shares(tier, share) WHERE positives > 0
    ), cuts AS (
        SELECT {_GROUP_COLUMNS}, applied_yyyymm, tier, max(score) AS cutoff, min(reached) AS last_rank
        FROM targets JOIN levels USING ({_GROUP_COLUMNS}) WHERE captured >= target GROUP BY ALL
        UNION ALL SELECT {_GROUP_COLUMNS}, applied_yyyymm, 5, 0, 5000000 FROM model_months WHERE positives > 0
    )
"""

RECALL_TIER_REPORT = f"""
    {_RECALL_CUTOFFS_CTE}, tiered AS (
        SELECT {_GROUP_COLUMNS}, customer_id, y, min(tier) AS tier
        FROM scores JOIN cuts USING ({_GROUP_COLUMNS}) WHERE score >= cutoff GROUP BY ALL
    )
    SELECT {_GROUP_COLUMNS}, tier, cutoff, {_TIER_AGGREGATES} FROM cuts LEFT JOIN tiered USING ({_GROUP_COLUMNS}, tier) GROUP BY ALL
"""

RECALL_EDGES_NEXT_MONTH = f"""
    {_RECALL_CUTOFFS_CTE}, tiered AS (
        SELECT {_GROUP_COLUMNS}, customer_id, y, min(tier) AS tier
        FROM (SELECT * RENAME (yyyymm AS applied_yyyymm) FROM curve) JOIN cuts USING (product, segment, applied_yyyymm)
        WHERE score_rank <= last_rank GROUP BY ALL
    ), counted AS (
        SELECT {_GROUP_COLUMNS}, tier, applied_yyyymm, last_rank, count(y) AS n_rows, count(*) FILTER (y = 1) AS hits
        FROM cuts LEFT JOIN tiered USING ({_GROUP_COLUMNS}, tier) GROUP BY ALL
    )
    SELECT counted.*, sum(hits) OVER (PARTITION BY {_GROUP_COLUMNS} ORDER BY tier) / nullif(positives, 0) AS recall
    FROM counted JOIN (SELECT product, segment, yyyymm AS applied_yyyymm, positives FROM model_months)
    USING (product, segment, applied_yyyymm)
"""

_PRODUCT_TARGETS = """
    CASE WHEN product = 'wealth' THEN [2000, 1000, 500, 0] WHEN product = 'futures' THEN [1000, 500, 300, 0]
         WHEN product IN ('fund', 'structured') THEN [500, 300, 100, 0] END
"""


def _conversion_targets_cte(basis_points: str) -> str:
    return f"""
        {_CURVE_CTE}, targets AS (
            SELECT *, unnest(points) AS target, generate_subscripts(points, 1)::INT AS tier
            FROM (SELECT *, {basis_points} AS points FROM model_months)
        ), last_rows AS (
            SELECT {_GROUP_COLUMNS}, applied_yyyymm, tier, target, max(score_rank) AS score_rank
            FROM targets JOIN curve USING ({_GROUP_COLUMNS}) WHERE hits * 10000 >= target * score_rank GROUP BY ALL
        ), kept AS (
            SELECT {_GROUP_COLUMNS}, applied_yyyymm, tier, target, score AS cutoff, score_rank AS n_rows,
                   hits / score_rank AS hit_rate,
                   printf('C%02d', target // 100) || rtrim(printf('%02d', target % 100), '0') AS conv_label
            FROM last_rows JOIN curve USING ({_GROUP_COLUMNS}, score_rank)
            QUALIFY target = max(target) OVER (PARTITION BY {_GROUP_COLUMNS}, score)
        ), bands AS (
            SELECT *, lag(cutoff, 1, 1) OVER down AS upper_bound,
                   CASE WHEN lead(cutoff) OVER down IS NULL THEN 0 ELSE cutoff END AS lower_bound
            FROM kept WINDOW down AS (PARTITION BY {_GROUP_COLUMNS} ORDER BY cutoff DESC)
        )
    """


CONVERSION_CUTOFFS = f"""
    {_conversion_targets_cte(_PRODUCT_TARGETS)} SELECT {_GROUP_COLUMNS}, tier, conv_label, cutoff, n_rows, hit_rate FROM kept
"""

CONVERSION_LOOKUP = f"""
    {_conversion_targets_cte("range(10) || range(10, 100, 10) || range(100, 2501, 100)")}
    SELECT {_GROUP_COLUMNS}, conv_label, n_rows, hit_rate, upper_bound, lower_bound FROM bands
"""

CONVERSION_TIERS_NEXT_MONTH = f"""
    {_conversion_targets_cte(_PRODUCT_TARGETS)}, tiered AS (
        SELECT {_GROUP_COLUMNS}, customer_id, y, min(tier) AS tier
        FROM (SELECT * RENAME (yyyymm AS applied_yyyymm) FROM scores)
        JOIN bands USING (product, segment, applied_yyyymm) WHERE score >= lower_bound GROUP BY ALL
    )
    SELECT {_GROUP_COLUMNS}, tier, applied_yyyymm, lower_bound AS cutoff, {_TIER_AGGREGATES}
    FROM bands LEFT JOIN tiered USING ({_GROUP_COLUMNS}, tier) WHERE applied_yyyymm IS NOT NULL GROUP BY ALL
"""

ROC_AUC = f"""
    {_CURVE_CTE}, midranks AS (
        SELECT *, (rank() OVER up + count(*) OVER up) / 2 AS midrank
        FROM scores WINDOW up AS (PARTITION BY {_GROUP_COLUMNS} ORDER BY score)
    )
    SELECT {_GROUP_COLUMNS}, sum(y)::BIGINT AS n_positive, sum(1 - y)::BIGINT AS n_negative,
           (sum(y * midrank) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
    FROM midranks GROUP BY {_GROUP_COLUMNS}
"""

BACKTEST_LOG = f"""
    SELECT {_GROUP_COLUMNS}, sum(n_rows)::BIGINT AS n_rows, auc AS backtest_auc,
           list(n_rows ORDER BY tier)::VARCHAR AS tier_sizes, list(hits ORDER BY tier)::VARCHAR AS tier_hits
    FROM ({PROBABILITY_TIER_REPORT}) JOIN ({ROC_AUC}) USING ({_GROUP_COLUMNS}) GROUP BY ALL
"""

TIER_COUNTS_BY_SUBSET = f"""
    WITH scores AS (
        SELECT DISTINCT customer_id, product, score, premium_now_flag
        FROM model_scores JOIN population USING (customer_id, yyyymm)
        WHERE yyyymm = 202603 AND product = 'premium' AND score BETWEEN 0 AND 1
    ), ranked AS (
        SELECT *, row_number() OVER (PARTITION BY subset_name ORDER BY score DESC, customer_id) AS place
        FROM (SELECT *, unnest(['all', if(premium_now_flag = 1, 'flagged', 'unflagged')]) AS subset_name FROM scores)
    ), tiered AS (
        SELECT subset_name, 'probability' AS tier_mode, {PROBABILITY_TIER} AS tier, score FROM ranked
        UNION ALL
        SELECT subset_name, 'rank',
               1 + len(list_filter([500, 1000, 2000, 3000, 10000, 10000000], lambda edge: place > edge))::INT, score
        FROM ranked
    ), cells AS (
        FROM (VALUES ('all'), ('flagged'), ('unflagged')) s(subset_name),
             (VALUES ('rank'), ('probability')) m(tier_mode), (SELECT unnest([1, 2, 3, 4, 5, 6]) AS tier)
        WHERE tier <= 5 OR tier_mode = 'rank'
    )
    SELECT subset_name, tier_mode, tier, count(score) AS n_rows, min(score) AS min_score
    FROM cells LEFT JOIN tiered USING (subset_name, tier_mode, tier) GROUP BY ALL
"""

TOP_CUSTOMERS = f"""
    SELECT (row_number() OVER (ORDER BY score DESC, customer_id, yyyymm, product))::INT AS place, *
    FROM (SELECT DISTINCT customer_id, {_GROUP_COLUMNS}, score FROM model_scores WHERE score BETWEEN 0 AND 1)
    QUALIFY place <= 10000
"""
