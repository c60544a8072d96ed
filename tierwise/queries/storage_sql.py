"""DuckDB reference queries for the expected contents of stored, exported and transferred tables."""

from tierwise.queries.shared_sql import (
    CATEGORICAL_FEATURES,
    MONTH_END,
    NUMERIC_FEATURES,
    months,
)

LOAD_LOG = " UNION ALL ".join(f"""
        SELECT '{table}' AS table_name, yyyymm, if(count(customer_id) > 0, 'Y', 'N') AS status,
               count(customer_id) AS stored_rows, if(stored_rows > 0, 1, 2)::BIGINT AS loads
        FROM ({months(202403, 202604)}) LEFT JOIN {table} USING (yyyymm) GROUP BY yyyymm
    """ for table in ("customer_master", *NUMERIC_FEATURES))

WEALTH_EXTRACT = """
    SELECT customer_id, yyyymm, coalesce(wealth_flag, 0) AS flag, coalesce(wealth_y, 0) AS y
    FROM population WHERE segment = 'established' AND yyyymm BETWEEN 202412 AND 202512
"""

ORDER_DOCUMENTS = """
    WITH documents AS (
        SELECT DISTINCT session_id,
               CASE WHEN json_valid(order_doc) AND trim(order_doc) LIKE '{%' THEN order_doc END AS doc
        FROM app_activity WHERE order_doc IS NOT NULL
    )
    SELECT session_id, doc IS NOT NULL AS well_formed,
           try_cast(CASE WHEN json_type(doc, 'order_id') LIKE '%INT' THEN doc ->> 'order_id' END AS BIGINT) AS order_id,
           try_cast(CASE WHEN json_type(doc, 'amount') LIKE '%INT' THEN doc ->> 'amount' END AS BIGINT) AS amount,
           doc ->> 'status' AS status, doc ->> 'venue' AS venue, doc ->> 'memo' AS memo
    FROM documents
"""

ORDER_FIELDS = """
    WITH documents AS (
        SELECT DISTINCT session_id, order_doc FROM app_activity WHERE json_valid(order_doc) AND trim(order_doc) LIKE '{%'
    ), cells AS (
        SELECT field, order_doc ->> field AS value, json_type(order_doc, field) AS json_type,
               CASE WHEN json_type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 2 WHEN json_type = 'BOOLEAN' THEN 3
                    WHEN json_type <> 'NULL' THEN 1 END AS kind
        FROM (SELECT order_doc, unnest(json_keys(order_doc)) AS field FROM documents)
    ), kinds AS (
        SELECT field, kind AS chosen FROM cells WHERE kind IS NOT NULL GROUP BY field, kind
        QUALIFY row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, kind) = 1
    )
    SELECT field,
           CASE WHEN coalesce(chosen, 1) = 1 THEN 'STRING' WHEN chosen = 3 THEN 'BOOLEAN'
                WHEN bool_and(json_type LIKE '%INT' AND try_cast(value AS BIGINT) IS NOT NULL) FILTER (kind = 2)
                THEN 'BIGINT' ELSE 'DOUBLE' END AS column_type,
           count(*) FILTER (kind = chosen) AS n_values, count(*) FILTER (kind <> chosen) AS n_clashes,
           count(*) FILTER (kind IS NULL) AS n_null, (SELECT count(*) FROM documents) - count(*) AS n_absent,
           count(DISTINCT if(kind = 2, try_cast(value AS DOUBLE)::VARCHAR, value)) FILTER (kind = chosen) AS n_distinct
    FROM cells LEFT JOIN kinds USING (field) GROUP BY field, chosen
"""

_SINK_COLUMNS = {
    table: ["customer_id", "yyyymm", *CATEGORICAL_FEATURES[table], *numeric_columns]
    for table, numeric_columns in NUMERIC_FEATURES.items()
} | {
    "app_activity": (
        "session_id app_uid snap_day started_at device quote_views news_views alert_taps dwell_sec order_cnt order_doc"
    ).split()
}

_MAX_VALUE_LENGTHS = " UNION ALL ".join(f"""
        SELECT '{table}' AS table_name, '{name}' AS column_name, typeof(min({name})) AS stored,
               coalesce(max(strlen({name}::VARCHAR)), 0)::INT AS longest FROM {table}
    """ for table, names in _SINK_COLUMNS.items() for name in names)

SINK_SCHEMAS = f"""
    SELECT table_name, column_name,
           CASE WHEN stored = 'VARCHAR' THEN 'VARCHAR' WHEN stored LIKE '%INT%' THEN 'INTEGER'
                WHEN stored = 'TIMESTAMP' THEN 'DATETIME' ELSE 'FLOAT' END AS sink_type,
           CASE WHEN stored = 'VARCHAR' THEN longest END AS max_bytes, max_bytes * 6 // 5 AS width
    FROM ({_MAX_VALUE_LENGTHS})
"""

EXPORTED_SCORES = f"""
    SELECT customer_id::VARCHAR AS party_id, product, segment, {MONTH_END} AS snap_date,
           if(isnan(score), NULL, score) AS probability
    FROM model_scores
"""

INSERT_ATTEMPTS = """
    WITH attempts(attempt, offered_rows, accepted) AS (
        SELECT 1, count(app_uid), true FROM app_activity WHERE snap_day < 20260125
        UNION ALL SELECT 2, count(*), count(*) = count(app_uid) FROM app_activity WHERE snap_day >= 20260125
        UNION ALL SELECT 3, count(app_uid), true FROM app_activity WHERE snap_day >= 20260125
    )
    SELECT *, if(accepted, offered_rows, 0) AS inserted_rows,
           (sum(inserted_rows) OVER (ORDER BY attempt))::BIGINT AS table_rows
    FROM attempts
"""

MASTER_WITH_ADDED_COLUMN = """
    SELECT customer_id, yyyymm, book, CASE WHEN book <> 'main' THEN months_from_last_txn END AS months_from_last_txn
    FROM customer_master
"""

CORRECTED_SCORES = """
    FROM (SELECT customer_id, product, segment, yyyymm, CASE WHEN score BETWEEN 0 AND 1 THEN score END AS score,
                 nullif(y, 999) AS y FROM model_scores)
    WHERE (score < 0.01 AND y = 0) IS NOT TRUE
"""

TRANSFERRED_SCORES = """
    SELECT product, s.segment, yyyymm, count(*) AS n_rows, count(*) FILTER (score BETWEEN 0 AND 1) AS valid_scores,
           count(p.segment) AS with_segment
    FROM model_scores s LEFT JOIN (SELECT DISTINCT * FROM population) p USING (customer_id, yyyymm) GROUP BY ALL
"""
