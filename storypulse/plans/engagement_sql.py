"""Straightforward DuckDB SQL reference implementations of the engagement queries, used by the tests."""

TIER_LIST = "(VALUES ('Low', 0), ('Mid', 1), ('High', 2), ('Viral', 3)) AS tier_list(tier, tier_enc)"
KNOWN_TIERS = "('Low', 'Mid', 'High', 'Viral')"

PARSED_TIME = """
CASE WHEN strftime(try_strptime(dt, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = dt
          AND length(dt) = 19 AND dt NOT LIKE '0000%'
     THEN try_strptime(dt, '%Y-%m-%d %H:%M:%S') END
"""
DATED_POSTS = f"(SELECT * REPLACE ({PARSED_TIME} AS dt) FROM posts)"

LATEST_FETCHES = "SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1"
CURRENT_POSTS = f"(SELECT * REPLACE ({PARSED_TIME} AS dt) FROM ({LATEST_FETCHES}))"


def tier_edges_x100_sql(source: str, group_key: str = "0") -> str:
    """Build a subquery for each group's five tier edges, scaled by 100, from its fully sorted note counts."""
    return f"""(
    SELECT grp, [counts[p // 100 + 1] * (100 - p % 100) + coalesce(counts[p // 100 + 2], 0) * (p % 100)
                 FOR p IN [percent * (len(counts) - 1) FOR percent IN [0, 25, 60, 85, 100]]] AS edges
    FROM (SELECT {group_key} AS grp, list(note_count::HUGEINT ORDER BY note_count) AS counts
          FROM {source} WHERE note_count IS NOT NULL GROUP BY grp))"""


TIER_FROM_EDGES = """
CASE WHEN note_count::HUGEINT * 100 <= edges[2] THEN 'Low' WHEN note_count::HUGEINT * 100 <= edges[3] THEN 'Mid'
     WHEN note_count::HUGEINT * 100 <= edges[4] THEN 'High' WHEN note_count::HUGEINT * 100 > edges[4] THEN 'Viral' END
"""


def with_tiers(source: str, group_key: str = "0") -> str:
    """Build a subquery that adds the group's ``edges`` and the resulting ``tier`` to each source row."""
    return f"""(
    SELECT *, {TIER_FROM_EDGES} AS tier
    FROM (SELECT *, {group_key} AS grp FROM {source}) LEFT JOIN {tier_edges_x100_sql(source, group_key)} USING (grp))"""


_TIER_IF_DISTINCT_EDGES = "CASE WHEN list_unique(edges) = 5 THEN tier END AS tier"

ENGAGEMENT_TIERS = f"SELECT post_id, note_count, tier FROM {with_tiers('posts')}"

TIER_SUMMARY = f"""
WITH labelled AS {with_tiers("posts")}
SELECT tier, tier_enc,
       (SELECT any_value(edges) FROM labelled)[tier_enc + 1] / 100 AS lower_edge,
       (SELECT any_value(edges) FROM labelled)[tier_enc + 2] / 100 AS upper_edge,
       count(note_count) AS posts, median(note_count)::DOUBLE AS median_notes
FROM {TIER_LIST} LEFT JOIN labelled USING (tier) GROUP BY tier, tier_enc
"""

ENGAGEMENT_TIERS_BY_BLOG = f"""
SELECT post_id, blog_id, note_count, {_TIER_IF_DISTINCT_EDGES} FROM {with_tiers("posts", "blog_id")}
"""

ENGAGEMENT_TIERS_BY_YEAR = f"""
SELECT post_id, year(dt)::INT AS year, note_count, {_TIER_IF_DISTINCT_EDGES} FROM {with_tiers(DATED_POSTS, "year(dt)")}
"""

CALENDAR_FEATURES = f"""
SELECT post_id, dt, dt::DATE AS post_date, year(dt)::INT AS year, month(dt)::INT AS month,
       (isodow(dt) - 1)::INT AS dayofweek, hour(dt)::INT AS hour,
       CASE WHEN note_count >= 0 THEN ln(1 + note_count::DOUBLE) END AS log_notes
FROM {DATED_POSTS}
"""

POSTING_TIME_ENGAGEMENT = f"""
SELECT (slot // 24)::INT AS dayofweek, (slot % 24)::INT AS hour, count(note_count) AS posts,
       median(note_count)::DOUBLE AS median_notes, avg((tier = 'Viral')::INT) AS viral_share
FROM range(168) AS week(slot) LEFT JOIN {with_tiers(DATED_POSTS)} ON slot = (isodow(dt) - 1) * 24 + hour(dt)
GROUP BY slot
"""

BLOG_PORTFOLIO_KPIS = f"""
SELECT blog_id, count(*) AS posts, median(note_count)::DOUBLE AS median_notes,
       count(*) FILTER (tier = 'Viral') AS viral_posts, min(dt)::DATE AS first_date, max(dt)::DATE AS last_date
FROM {with_tiers(CURRENT_POSTS)} GROUP BY blog_id
"""
