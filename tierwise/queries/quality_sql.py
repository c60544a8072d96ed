"""DuckDB SQL reference queries for the snapshot data quality checks."""

from tierwise.queries.shared_sql import (
    CATEGORICAL_FEATURES,
    GLOSSARY,
    MONTH_END,
    NUMERIC_FEATURES,
    months,
    number,
)

_CHECKED_TABLES = ["population", *NUMERIC_FEATURES]

SNAPSHOT_CALENDAR = f"""
    WITH snapshots(grain, snapshot_no, snap_date, n_customers) AS (
        SELECT 'month', yyyymm, {MONTH_END}, count(DISTINCT customer_id) FROM customer_master GROUP BY yyyymm
        UNION ALL
        SELECT 'day', snap_day, strptime(snap_day::VARCHAR, '%Y%m%d')::DATE, count(DISTINCT app_uid)
        FROM app_activity GROUP BY snap_day
    )
    SELECT grain, snapshot_no, snap_date, strftime(snap_date, '%Y/%m/%d') AS snap_text,
           last_day(snap_date - INTERVAL 1 MONTH) AS previous_month_end,
           (snap_date + INTERVAL 3 MONTH)::DATE AS horizon_date, n_customers
    FROM snapshots
"""

_MISSING_TABLE_MONTHS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, yyyymm FROM ({months(202403, 202604)}) ANTI JOIN {table} USING (yyyymm)"
    for table in ("customer_master", *_CHECKED_TABLES)
)

MISSING_SNAPSHOTS = f"SELECT *, count(*) OVER (PARTITION BY yyyymm) = 5 AS whole_month FROM ({_MISSING_TABLE_MONTHS})"

SNAPSHOT_CONSISTENCY = " UNION ALL ".join(f"""
        SELECT '{table}' AS table_name, yyyymm, count(known) AS master_customers,
               coalesce(sum(copies), 0)::BIGINT AS table_rows, table_rows - count(copies) AS repeated_rows,
               count(*) - count(copies) AS missing_customers, count(*) - count(known) AS extra_customers,
               repeated_rows + missing_customers + extra_customers = 0 AS consistent
        FROM (SELECT DISTINCT customer_id, yyyymm, true AS known FROM customer_master)
        FULL JOIN (SELECT customer_id, yyyymm, count(*) AS copies FROM {table} GROUP BY ALL)
        USING (customer_id, yyyymm) GROUP BY yyyymm
    """ for table in _CHECKED_TABLES)

ASSEMBLY_STATUS = f"""
    SELECT months.yyyymm, count(DISTINCT p.customer_id) AS in_population,
           count(DISTINCT m.customer_id) AS with_master, count(DISTINCT f.customer_id) AS with_profile,
           count(DISTINCT a.customer_id) AS with_assets, count(DISTINCT t.customer_id) AS with_trading,
           in_population > 0 AS covered, with_trading = in_population AS kept_all, with_trading >= 1000 AS large_enough
    FROM ({months(202403, 202603)}) months LEFT JOIN population p ON p.yyyymm = months.yyyymm
    LEFT JOIN customer_master m ON m.customer_id = p.customer_id AND m.yyyymm = p.yyyymm
    LEFT JOIN feat_profile f ON f.customer_id = m.customer_id AND f.yyyymm = m.yyyymm
    LEFT JOIN feat_assets a ON a.customer_id = f.customer_id AND a.yyyymm = f.yyyymm
    LEFT JOIN feat_trading t ON t.customer_id = a.customer_id AND t.yyyymm = a.yyyymm
    GROUP BY months.yyyymm
"""

NULL_AUDIT = " UNION ALL ".join(
    f"""
        SELECT '{table}' AS table_name, yyyymm, '{name}' AS feature, count(*) AS n_rows,
               count(*) - count({name}) AS n_null,
               count({name}) - count({number(name) if name in numeric_features else name}) AS n_unreadable,
               EXISTS (FROM ({GLOSSARY}) g WHERE g.feature = '{name}' AND meaning IS NOT NULL) AS described
        FROM (SELECT DISTINCT customer_id, yyyymm, {name} FROM {table}) GROUP BY yyyymm
    """
    for table, numeric_features in NUMERIC_FEATURES.items()
    for name in (*CATEGORICAL_FEATURES[table], *numeric_features)
)
