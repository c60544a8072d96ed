"""DuckDB SQL reference queries for the model registry reports."""

from tierwise.queries.shared_sql import GLOSSARY, MONTH_END, parse_list_sql, newest

_PRODUCT_EXPR = "regexp_replace(model_name, '_model$', '')"
_EDITION_SORT_KEY = r"""
    CASE WHEN regexp_full_match(edition, '[0-9]{1,3}\.[0-9]{1,3}')
         THEN split_part(edition, '.', 1)::INT * 1000 + split_part(edition, '.', 2)::INT END
"""
_SAME_RUN_CONDITION = """
    m.model_name = r.model_name AND m.segment = r.segment
    AND abs(epoch(try_strptime(m.retrain_time, '%Y%m%d %H:%M'))
            - epoch(try_strptime(r.retrain_time, '%Y%m%d %H:%M'))) <= 60
"""
_EXPECTED_SEGMENTS = """
    unnest(CASE WHEN product IN ('premium', 'churn') THEN ['everyone']
                WHEN product = 'structured' THEN ['established'] ELSE ['prospect', 'established'] END) AS segment
"""

MERGED_GLOSSARY = GLOSSARY

FINISHED_MODELS = f"""
    SELECT DISTINCT {_PRODUCT_EXPR} AS product, segment FROM retrain_log r
    WHERE retrain_time >= '20260327 00:00' AND EXISTS (FROM model_log m WHERE {_SAME_RUN_CONDITION})
"""

CYCLE_STATUS = f"""
    WITH expected AS (
        SELECT product, {_EXPECTED_SEGMENTS}
        FROM (SELECT {_PRODUCT_EXPR} AS product FROM retrain_log UNION SELECT {_PRODUCT_EXPR} FROM model_log)
    ), finished AS (
        SELECT *, 1 AS trained FROM ({FINISHED_MODELS})
    ), listed AS (
        SELECT DISTINCT product, segment, 1 AS published FROM run_info WHERE snap_date = '2026/03/31'
    )
    SELECT product, count(*)::INT AS expected_segments, count(trained)::INT AS trained_segments,
           count(published)::INT AS published_segments,
           CASE WHEN trained_segments < expected_segments THEN 'retrain'
                WHEN published_segments < expected_segments THEN 'publish' ELSE 'done' END AS next_step
    FROM expected LEFT JOIN finished USING (product, segment) LEFT JOIN listed USING (product, segment)
    GROUP BY product
"""

MODEL_LINEAGE = f"""
    SELECT r.log_id AS retrain_id, m.log_id AS model_id, p.run_id, r.product, r.segment, r.edition, m.target_name,
           coalesce(p.snap_date, 'unpublished') AS snap_date
    FROM (SELECT *, {_PRODUCT_EXPR} AS product FROM retrain_log) r
    LEFT JOIN model_log m ON m.edition = r.edition AND {_SAME_RUN_CONDITION}
    LEFT JOIN run_info p
        ON p.product = r.product AND p.segment = r.segment AND p.edition = r.edition AND p.target_name = m.target_name
"""

QUALITY_GATE = f"""
    SELECT product, (count(*) FILTER (passed = '1'))::INT AS passed_segments,
           count(log_id)::INT - passed_segments AS failed_segments,
           (count(*) - count(log_id))::INT AS missing_segments, passed_segments = count(*) AS may_score
    FROM (SELECT product, {_EXPECTED_SEGMENTS} FROM (SELECT DISTINCT {_PRODUCT_EXPR} AS product FROM retrain_log))
    LEFT JOIN ({newest("retrain_log")}) USING (product, segment) GROUP BY product
"""

NEXT_EDITIONS = f"""
    WITH published AS (
        SELECT *, {_EDITION_SORT_KEY} AS value FROM run_info WHERE frequency = 'batch' AND value IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY product, target_name, segment ORDER BY pred_time DESC, run_id DESC) = 1
    )
    SELECT product, target_name, segment, new_detail, edition AS last_edition,
           CASE WHEN edition IS NULL THEN '1.1'
                WHEN new_detail IN (edition_detail, 'new data retrain')
                    THEN concat(value // 1000, '.', value % 1000 + 1)
                ELSE concat(value // 1000 + 1, '.1') END AS next_edition
    FROM (SELECT DISTINCT {_PRODUCT_EXPR} AS product, target_name, segment FROM model_log)
    LEFT JOIN published USING (product, target_name, segment),
    (VALUES ('all months, zero fill'), ('new data retrain')) changes(new_detail)
"""

HIGHEST_EDITIONS = f"""
    SELECT model_name, segment, test_period,
           first(edition ORDER BY value DESC, log_id DESC) FILTER (value IS NOT NULL) AS max_edition,
           first(edition ORDER BY value DESC, log_id DESC)
               FILTER (value IS NOT NULL AND retrain_time >= '20260319 00:00') AS cycle_edition,
           count(*) AS n_runs
    FROM (SELECT *, {_EDITION_SORT_KEY} AS value FROM retrain_log) GROUP BY ALL
"""

CURRENT_EDITIONS = f"""
    SELECT run_id, product, target_name, segment, edition, snap_date,
           if(value = max(value) OVER (PARTITION BY product, target_name, segment), 'Y', 'N') AS valid_flag
    FROM (SELECT *, {_EDITION_SORT_KEY} AS value FROM run_info)
"""

TIER_SPECS = f"""
    WITH specs AS (
        SELECT model_name, segment, {parse_list_sql("tier_edges")} AS items,
               try_cast({parse_list_sql("tier_sizes")} AS BIGINT[]) AS sizes,
               CASE WHEN contains(items[2], 'C') THEN 'conversion' WHEN items[2] LIKE '''%''' THEN 'recall'
                    WHEN regexp_full_match(items[2], '[0-9]+') THEN 'rank' ELSE 'probability' END AS tier_mode
        FROM ({newest("model_log")}) LEFT JOIN ({newest("retrain_log")}) USING (model_name, segment)
    ), places AS (
        SELECT *, trim(unnest(items), '''') AS item, generate_subscripts(items, 1)::INT - 1 AS place
        FROM specs WHERE len(items) > 1
    )
    SELECT model_name, segment, place, tier_mode,
           CASE WHEN tier_mode <> 'conversion' THEN try_cast(item AS DOUBLE) END AS edge,
           CASE WHEN tier_mode = 'conversion' THEN item END AS conv_label,
           CASE WHEN tier_mode = 'rank' THEN edge WHEN tier_mode <> 'recall' THEN NULL WHEN place = 0 THEN 0
                WHEN place = len(items) - 1 THEN 5000000
                WHEN list_count(sizes[:place]) = place THEN list_sum(sizes[:place]) END::BIGINT AS scoring_rank
    FROM places
"""

PUBLISHED_BY_SNAPSHOT = """
    WITH snapshots AS (
        SELECT snap_date, list(DISTINCT [product, target_name, segment]) AS models,
               count(DISTINCT product) AS n_products,
               strftime(last_day(try_strptime(snap_date, '%Y/%m/%d') - INTERVAL 1 MONTH), '%Y/%m/%d') AS previous
        FROM run_info GROUP BY snap_date
    )
    SELECT s.snap_date, len(s.models) AS n_models, s.n_products,
           coalesce(len(list_filter(p.models, lambda model: NOT list_contains(s.models, model))), 0) AS n_dropped
    FROM snapshots s LEFT JOIN snapshots p ON p.snap_date = s.previous
"""

PENDING_LISTS = f"""
    WITH scored AS (
        SELECT product, segment, strftime({MONTH_END}, '%Y/%m/%d') AS snap_date, count(DISTINCT customer_id) AS n
        FROM model_scores GROUP BY ALL
    ), recorded AS (
        SELECT product, segment, snap_date, count(*) AS records
        FROM run_info SEMI JOIN scored USING (product, snap_date) GROUP BY ALL
    )
    SELECT product, segment, snap_date, coalesce(n, 0) AS list_rows, coalesce(records, 0) AS run_records,
           n IS NULL OR records IS NULL AS pending
    FROM scored FULL JOIN recorded USING (product, segment, snap_date)
"""


def _build_ranked_features_sql(model_relation: str) -> str:
    return rf"""
        SELECT *, regexp_replace(feature, '(_x|_y|\.1)$', '') AS base_feature,
               (row_number() OVER (PARTITION BY log_id ORDER BY importance DESC NULLS LAST, feature))::INT AS place
        FROM (SELECT log_id, model_name, segment, unnest(importances, recursive := true) FROM {model_relation})
    """


TOP_FEATURES_DESCRIBED = f"""
    SELECT model_name, segment, place, f.feature, base_feature, importance, meaning
    FROM ({_build_ranked_features_sql(f"({newest('model_log')})")}) f
    LEFT JOIN ({GLOSSARY}) g ON g.feature = base_feature AND meaning IS NOT NULL WHERE place <= 20
"""

_TOP_FEATURE_COLUMNS = ", ".join(
    f"min({expr}) FILTER (place = {index + 1}) AS {prefix}_{index}"
    for prefix, expr in {
        "feature": "base_feature",
        "meaning": "meaning",
        "importance": "round(importance, 3)",
    }.items()
    for index in range(50)
)

IMPORTANCE_REPORT = f"""
    WITH models AS (
        SELECT DISTINCT model_id, product, l.target_name, l.segment, l.edition, algorithm_name, snap_date, test_period
        FROM ({MODEL_LINEAGE}) l JOIN retrain_log r ON r.log_id = retrain_id JOIN model_log m ON m.log_id = model_id
    ), tops AS (
        SELECT log_id AS model_id, {_TOP_FEATURE_COLUMNS}
        FROM ({_build_ranked_features_sql("model_log")}) LEFT JOIN ({GLOSSARY}) g ON g.feature = base_feature GROUP BY log_id
    )
    FROM models LEFT JOIN tops USING (model_id)
"""
