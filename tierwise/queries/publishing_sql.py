"""DuckDB SQL reference queries for the published lists."""

from tierwise.queries.registry_sql import QUALITY_GATE
from tierwise.queries.shared_sql import (
    MONTH_END,
    PROBABILITY_TIER,
    parse_list_sql,
    newest,
)

_SNAP_DATE = "DATE '2026-03-31' AS snap_date"
_MARKETING_FILTER = "product IN ('wealth', 'futures', 'fund', 'structured')"

_SCORES = """
    SELECT DISTINCT product, s.segment, customer_id, CASE WHEN score BETWEEN 0 AND 1 THEN score END AS score,
           coalesce(CASE product WHEN 'wealth' THEN wealth_flag WHEN 'futures' THEN futures_flag
                                 WHEN 'fund' THEN fund_flag WHEN 'structured' THEN structured_flag
                                 WHEN 'premium' THEN premium_now_flag WHEN 'churn' THEN churn_flag END, 0) AS flag
    FROM model_scores s JOIN population USING (customer_id, yyyymm) WHERE yyyymm = 202603
"""

CONVERSION_LISTS = f"""
    WITH rules AS (
        SELECT product, segment, r.edition, {parse_list_sql("conv_labels")} AS labels, {parse_list_sql("tier_edges")} AS configured,
               try_cast({parse_list_sql("conv_cutoffs")} AS DOUBLE[]) AS cutoffs
        FROM ({newest("retrain_log")}) r LEFT JOIN ({newest("model_log")}) USING (product, segment)
        WHERE product IN (SELECT product FROM ({QUALITY_GATE}) WHERE may_score) AND {_MARKETING_FILTER}
          AND (segment = 'established' OR (segment = 'prospect' AND product <> 'structured'))
    ), customers AS (
        SELECT * REPLACE (CASE WHEN flag = 0 THEN score END AS score) FROM ({_SCORES})
    ), banded AS (
        SELECT *, list_transform(cutoffs, lambda c, i: score >= if(i = len(cutoffs), 0, c)) AS reached,
               labels[list_position(reached, true)] AS quoted_label
        FROM customers JOIN rules USING (product, segment)
    )
    SELECT product, segment, customer_id, edition, {_SNAP_DATE}, score,
           trim(quoted_label, '''') AS conv_label, list_position(configured, quoted_label) AS tier,
           CASE WHEN flag = 1 THEN product || '_flag' END AS reason
    FROM banded
"""


def _build_ranked_list_sql(
    product: str, excluded_flag: int, exclusion_reason: str, rank_cutoffs_sql: str
) -> str:
    return f"""
        WITH customers AS (
            SELECT customer_id, edition, CASE WHEN flag <> {excluded_flag} THEN score END AS score,
                   CASE WHEN flag = {excluded_flag} THEN '{exclusion_reason}' END AS reason,
                   try_cast({parse_list_sql("tier_sizes")} AS BIGINT[]) AS sizes
            FROM ({_SCORES}) JOIN ({newest("retrain_log")}) USING (product, segment)
            WHERE product = '{product}' AND segment = 'everyone' AND passed = '1'
        ), ranked AS (
            SELECT *, {rank_cutoffs_sql} AS ends,
                   CASE WHEN score IS NOT NULL THEN row_number() OVER (ORDER BY score DESC, customer_id) END AS place
            FROM customers
        )
        SELECT customer_id, edition, {_SNAP_DATE}, score,
               list_position(list_transform(ends, lambda last: place <= last), true) AS tier, reason
        FROM ranked
    """


VALUE_LIST = _build_ranked_list_sql(
    "premium", 1, "premium_now_flag", "[500, 1000, 2000, 3000, 10000, 10000000]"
)

CHURN_LIST = _build_ranked_list_sql(
    "churn",
    0,
    "not churn_flag",
    "list_transform(sizes, lambda s, i: if(i = len(sizes), 5000000, list_sum(sizes[:i])))",
)

LISTS_WITH_HOLDERS = f"""
    SELECT product, segment, customer_id, {_SNAP_DATE}, score,
           CASE WHEN score IS NOT NULL THEN {PROBABILITY_TIER} END AS tier, flag AS exception_tag
    FROM ({_SCORES}) WHERE {_MARKETING_FILTER}
"""

UNMODELLED_LIST = f"""
    SELECT DISTINCT customer_id, 'structured' AS product, segment, {_SNAP_DATE}, 'potential_tag' AS tag_name,
           NULL::DOUBLE AS score, NULL::VARCHAR AS edition
    FROM population SEMI JOIN customer_master USING (customer_id, yyyymm)
    WHERE yyyymm = 202603 AND segment = 'prospect' AND blocked IS NULL
"""

LISTS_AFTER_RESTART = f"""
    SELECT product, segment, {MONTH_END} AS snap_date, count(*) AS list_rows,
           count(*) FILTER (score BETWEEN 0 AND 1) AS scored_rows, 1::BIGINT AS run_records,
           if(yyyymm = max(yyyymm) OVER (), 2, 1) AS finished_in_run
    FROM (SELECT DISTINCT * FROM model_scores) GROUP BY product, segment, yyyymm
"""
