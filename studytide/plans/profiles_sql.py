"""DuckDB reference queries for the ``profiles`` plans that do not use clustering."""

from studytide.plans.common_sql import (
    MEASURE_COLUMNS,
    render_per_column,
    round_half_even,
)

_CLUSTERING_MEASURES = MEASURE_COLUMNS.removesuffix(", assignments_late")
_RECOMMENDATION_MEASURES = _CLUSTERING_MEASURES.replace(" avg_score,", "")
_BEHAVIOUR_ORDER = f"list_position([{render_per_column(_RECOMMENDATION_MEASURES, repr('@'))}], behaviour)"
_Z_SCORE_EXPR = """if(min(@_mean) OVER () + 1e-12 < max(@_mean) OVER (),
    (@_mean - avg(@_mean) OVER ()) / stddev_pop(@_mean) OVER (), 0) AS @_z"""

BEHAVIOUR_VECTORS = f"""
SELECT *, {render_per_column(_CLUSTERING_MEASURES, _Z_SCORE_EXPR)}
FROM (SELECT student_id, {render_per_column(_CLUSTERING_MEASURES, "coalesce(avg(@), 0) AS @_mean")} FROM weekly_features GROUP BY 1)"""


def _build_peer_ctes(membership_sql: str) -> str:
    """Build the peer group CTEs from ``membership_sql``, a query returning ``student_id`` and ``peers``."""
    return f"""
    WITH observed AS (
        SELECT student_id, peers, age, gain, unnest([{render_per_column(_RECOMMENDATION_MEASURES, repr("@"))}]) AS behaviour,
            unnest([{render_per_column(_RECOMMENDATION_MEASURES, "@::DECIMAL(18, 4)")}]) AS value
        FROM (
            SELECT *, row_number() OVER newest AS age, lag(avg_score) OVER newest - avg_score AS gain
            FROM weekly_features JOIN ({membership_sql}) USING (student_id)
            WINDOW newest AS (PARTITION BY student_id ORDER BY week_start DESC)
        )
    ), correlations AS (
        SELECT peers, behaviour, count(*) AS n_pairs, corr(coalesce(value, 0), gain) AS r
        FROM observed WHERE gain IS NOT NULL GROUP BY ALL
        HAVING count(DISTINCT coalesce(value, 0)) > 1 AND count(DISTINCT gain) > 1
    ), ranked AS (
        SELECT *, if(round(r, 9) > 0 AND place <= 3, place::INT, NULL) AS rank
        FROM (
            SELECT *, row_number() OVER (PARTITION BY peers ORDER BY round(r, 9) DESC, {_BEHAVIOUR_ORDER}) AS place
            FROM correlations
        )
    ), sorted AS (
        SELECT peers, behaviour, [75, 70, 75, 75, 80, 75, 90][{_BEHAVIOUR_ORDER}] AS percentile,
            count(value) AS n_values, list(value ORDER BY value) FILTER (value IS NOT NULL) AS v
        FROM observed GROUP BY peers, behaviour
    ), targets AS (
        SELECT peers, behaviour, percentile, n_values,
            {round_half_even("v[i] * (100 - part) + coalesce(v[i + 1], 0) * part", "100", 2)} AS target_value
        FROM (
            SELECT *, (n_values - 1) * percentile // 100 + 1 AS i, (n_values - 1) * percentile % 100 AS part
            FROM sorted
        )
    )"""


def build_recommendations_sql(membership_sql: str) -> str:
    """Build the recommendations query; ``membership_sql`` maps each ``student_id`` to a ``peers`` group."""
    return f"""{_build_peer_ctes(membership_sql)}, habits AS (
        SELECT peers, rank, behaviour, r FROM ranked WHERE rank IS NOT NULL
        UNION ALL
        SELECT peers, unnest([1, 2, 3]), unnest(['login_count', 'videos_watched', 'quiz_attempts']),
            unnest([0.4, 0.35, 0.3])
        FROM (SELECT peers FROM observed EXCEPT SELECT peers FROM ranked WHERE rank IS NOT NULL)
    ), standing AS (
        SELECT student_id, peers, behaviour, {round_half_even("sum(value)", "count(value)", 2)} AS current_value
        FROM observed WHERE age <= 4 GROUP BY ALL
    )
    SELECT student_id, rank, peers, behaviour, round_even(round(r * 1e4, 8), 0) / 1e4 AS correlation,
        current_value, target_value, round_even(round(20 * r, 8), 0)::INT AS improvement_pct
    FROM habits JOIN standing USING (peers, behaviour) JOIN targets USING (peers, behaviour)"""


_COHORT_MEMBERS = (
    "SELECT student_id, cohort_id AS peers FROM students WHERE cohort_id IS NOT NULL"
)

LEAD_CORRELATIONS = f"""{_build_peer_ctes(_COHORT_MEMBERS)}
SELECT peers AS cohort_id, behaviour, n_pairs, round(r, 4) AS correlation, rank FROM ranked"""

COHORT_TARGETS = f"""{_build_peer_ctes(_COHORT_MEMBERS)}
SELECT peers AS cohort_id, behaviour, percentile, n_values, target_value FROM targets"""

PEER_RECOMMENDATIONS = f"""
SELECT student_id, rank, peers AS cohort_id, behaviour, correlation, current_value, target_value,
    '+' || nullif(improvement_pct, 0) || '% score moyen estimé' AS expected_improvement
FROM ({build_recommendations_sql(_COHORT_MEMBERS)})"""
