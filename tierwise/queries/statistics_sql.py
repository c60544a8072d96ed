"""DuckDB reference queries for feature statistics. DuckDB has no t or chi-square distribution, so p-values are omitted."""

from collections.abc import Callable

from tierwise.queries.shared_sql import CATEGORICAL_FEATURES, NUMERIC_FEATURES, number

_FEATURE_KEYS = "yyyymm, table_name, feature"


def _build_unpivot_sql(
    features_by_table: dict[str, list[str]], value_expr: Callable[[str], str]
) -> str:
    return " UNION ALL ".join(f"""
            SELECT yyyymm, '{table}' AS table_name, '{name}' AS feature, {value_expr(name)} AS value, y
            FROM labels JOIN (SELECT DISTINCT customer_id, yyyymm, {name} FROM {table}) USING (customer_id, yyyymm)
        """ for table, names in features_by_table.items() for name in names)


_FEATURE_VALUES_CTE = f"""
    WITH labels AS (
        SELECT DISTINCT customer_id, yyyymm, coalesce(wealth_y, 0) AS y
        FROM population WHERE coalesce(wealth_flag, 0) = 0
    ), numbers AS ({_build_unpivot_sql(NUMERIC_FEATURES, number)}), categories AS ({_build_unpivot_sql(CATEGORICAL_FEATURES, str)})
"""

_BINS_CTE = f"""
    {_FEATURE_VALUES_CTE}, totals AS (
        SELECT {_FEATURE_KEYS}, sum(1 - y) AS negatives, sum(y) AS positives
        FROM (SELECT {_FEATURE_KEYS}, y FROM numbers UNION ALL SELECT {_FEATURE_KEYS}, y FROM categories) GROUP BY ALL
    ), sorted AS (
        SELECT {_FEATURE_KEYS}, list(value ORDER BY value) AS v FROM numbers WHERE value <> 0 GROUP BY ALL
    ), quantiles AS (
        SELECT {_FEATURE_KEYS}, v[1] AS lowest, (len(v) - 1) * third AS h, v[h // 3 + 1] AS low, v[(h + 2) // 3 + 1] AS high,
               low + (high - low) * (h % 3) / 3 AS upper_edge
        FROM sorted, (VALUES (1), (2), (3)) thirds(third)
    ), edges AS (
        SELECT *, (row_number() OVER up)::INT AS bin_no, lag(upper_edge, 1, '-inf') OVER up AS lower_edge
        FROM (SELECT DISTINCT {_FEATURE_KEYS}, upper_edge FROM quantiles WHERE upper_edge > lowest)
        WINDOW up AS (PARTITION BY {_FEATURE_KEYS} ORDER BY upper_edge)
    ), tertile_bins AS (
        SELECT {_FEATURE_KEYS}, bin_no, upper_edge,
               count(*) FILTER (y = 0 AND value > lower_edge AND value <= upper_edge) AS n_negative,
               count(*) FILTER (y = 1 AND value > lower_edge AND value <= upper_edge) AS n_positive
        FROM edges JOIN numbers USING ({_FEATURE_KEYS}) GROUP BY ALL
    )
"""

_WOE = "CASE WHEN n_negative > 0 AND n_positive > 0 THEN ln((n_negative / negatives) / (n_positive / positives)) END"

WEIGHT_OF_EVIDENCE_BINS = f"""
    {_BINS_CTE} SELECT tertile_bins.*, {_WOE} AS woe FROM tertile_bins JOIN totals USING ({_FEATURE_KEYS})
"""

INFORMATION_VALUE = f"""
    {_BINS_CTE}, bins AS (
        SELECT {_FEATURE_KEYS}, n_negative, n_positive FROM tertile_bins WHERE n_negative + n_positive > 0
        UNION ALL
        SELECT {_FEATURE_KEYS}, sum(1 - y), sum(y) FROM categories WHERE value IS NOT NULL GROUP BY {_FEATURE_KEYS}, value
    )
    SELECT {_FEATURE_KEYS}, CASE
        WHEN min(least(negatives, positives)) = 0 THEN NULL
        WHEN min(least(n_negative, n_positive)) = 0 THEN 99
        ELSE sum((n_negative / negatives - n_positive / positives) * {_WOE}) END AS iv
    FROM totals LEFT JOIN bins USING ({_FEATURE_KEYS}) GROUP BY {_FEATURE_KEYS}
"""

WELCH_STATISTICS = f"""
    {_FEATURE_VALUES_CTE}, classes AS (
        SELECT {_FEATURE_KEYS}, y, count(*) AS n, avg(v) AS mean, var_samp(v) / n AS noise, min(v) < max(v) AS varies
        FROM (SELECT *, coalesce(value, 0) AS v FROM numbers) GROUP BY {_FEATURE_KEYS}, y
    ), tests AS (
        SELECT {_FEATURE_KEYS}, sum(if(y = 1, mean, -mean)) / sqrt(sum(noise)) AS t_stat,
               sum(noise) ** 2 / sum(noise ** 2 / (n - 1)) AS dof
        FROM classes GROUP BY {_FEATURE_KEYS} HAVING count(*) = 2 AND min(n) > 1 AND bool_or(varies)
    )
    FROM (SELECT DISTINCT {_FEATURE_KEYS} FROM classes) LEFT JOIN tests USING ({_FEATURE_KEYS})
"""

CHI_SQUARE_STATISTICS = f"""
    {_FEATURE_VALUES_CTE}, observed AS (
        SELECT {_FEATURE_KEYS}, value, class, count(*) FILTER (y = class) AS n
        FROM categories, (VALUES (0), (1)) classes(class) WHERE value IS NOT NULL GROUP BY ALL
    ), cells AS (
        SELECT *, sum(n) OVER (PARTITION BY {_FEATURE_KEYS}, value) * sum(n) OVER (PARTITION BY {_FEATURE_KEYS}, class)
                      / sum(n) OVER whole AS expected,
               (count(*) OVER whole // 2 - 1)::INT AS dof
        FROM observed WINDOW whole AS (PARTITION BY {_FEATURE_KEYS})
    ), tests AS (
        SELECT {_FEATURE_KEYS}, dof, sum(greatest(abs(n - expected) - if(dof = 1, 0.5, 0), 0) ** 2 / expected) AS chi2
        FROM cells GROUP BY ALL HAVING dof > 0 AND min(expected) > 0
    )
    SELECT {_FEATURE_KEYS}, coalesce(chi2, 0) AS chi2, coalesce(dof, 0) AS dof
    FROM (SELECT DISTINCT {_FEATURE_KEYS} FROM categories) LEFT JOIN tests USING ({_FEATURE_KEYS})
"""
