"""Answer SQL (DuckDB dialect) of the wiki dump jobs in :mod:`linkrank.plans.wiki`.

Each constant states what the job of the same name returns, over a view
``wiki_dump`` of the table.  Tests run them in DuckDB and compare the Spark
jobs' results with them; they are never run by the jobs.  Line breaks in the
token pattern are those of Java's ``.``: LF, CR, NEL, LS and PS.
"""

from __future__ import annotations

from linkrank.plans.rank_sql import peel_ctes, rank_steps_ctes, with_ctes

PAGES_CTE = r"""pages AS MATERIALIZED (
  SELECT record_id,
         regexp_extract(record, '(?s)<title>(.*?)</title>', 1) AS title,
         regexp_extract(record, '(?s)<text[^>]*>(.*?)</text>', 1) AS text
  FROM (SELECT DISTINCT record_id, record FROM wiki_dump)
  WHERE contains(record, '</page>') AND regexp_matches(record, '(?s)<title>.*?</title>')
)"""

TOKENS_CTE = r"""tokens AS MATERIALIZED (
  SELECT record_id, title,
         unnest(regexp_extract_all(replace(text, ' ', '_'),
                                   '\[[^\n\r\x{85}\x{2028}\x{2029}]+?\]')) AS token
  FROM pages
)"""

ACCEPTED_CTE = r"""accepted AS MATERIALIZED (
  SELECT record_id, title, token, inner_part FROM (
    SELECT record_id, title, token, regexp_replace(token, '^\[\[?', '') AS inner_part FROM tokens
  )
  WHERE length(inner_part) >= 2 AND length(token) <= 100
    AND NOT regexp_matches(inner_part, '^[#,.&''{-]') AND NOT regexp_matches(token, '[:,&]')
)"""

EDGES_CTE = r"""edges AS MATERIALIZED (
  SELECT record_id, src, dst FROM (
    SELECT record_id,
           regexp_replace(title, '\s', '_', 'g') AS src,
           regexp_replace(regexp_extract(inner_part, '^([^\]|#]*)', 1), '\s', '_', 'g') AS dst
    FROM accepted
  ) WHERE dst <> ''
)"""

GRAPH_CTE = r"""graph AS MATERIALIZED (
  SELECT src AS page, count(*)::INTEGER AS out_degree FROM edges GROUP BY src
)"""

START_CTE = "start AS MATERIALIZED (SELECT page, 1.0::DOUBLE AS rank FROM graph)"

LINK_CTES = [PAGES_CTE, TOKENS_CTE, ACCEPTED_CTE, EDGES_CTE]
GRAPH_CTES = LINK_CTES + [GRAPH_CTE]

EXTRACT_PAGES_SQL = with_ctes([PAGES_CTE], "SELECT record_id, title, text FROM pages")

EXTRACT_LINK_TOKENS_SQL = with_ctes([PAGES_CTE, TOKENS_CTE], "SELECT record_id, title, token FROM tokens")

FILTER_ARTICLE_LINKS_SQL = with_ctes(
    [PAGES_CTE, TOKENS_CTE, ACCEPTED_CTE], "SELECT record_id, title, token FROM accepted"
)

LINK_EDGES_SQL = with_ctes(LINK_CTES, "SELECT src, dst FROM edges")

DUMP_TO_LINK_STATE_SQL = with_ctes(
    LINK_CTES,
    "SELECT src AS page, 1.0::DOUBLE AS rank, list_sort(list(dst)) AS links FROM edges GROUP BY src",
)

_RANK_CTES, _RANKED = rank_steps_ctes("step", "start", "graph", "edges", 10)

DUMP_TO_RANKING_SQL = with_ctes(
    GRAPH_CTES + [START_CTE] + _RANK_CTES, f"SELECT page, rank FROM {_RANKED} ORDER BY rank, page"
)

# Titles keep their whitespace as page names; targets are made as usual.
_LITERAL_EDGES_CTE = r"""literal_edges AS MATERIALIZED (
  SELECT a.title AS src, e.dst FROM edges e JOIN pages a USING (record_id)
)"""
_LITERAL_GRAPH_CTE = r"""literal_graph AS MATERIALIZED (
  SELECT src AS page, count(*)::INTEGER AS out_degree FROM literal_edges GROUP BY src
)"""
_LITERAL_RANK_CTES, _LITERAL_RANKED = rank_steps_ctes("lstep", "literal_start", "literal_graph",
                                                      "literal_edges", 10)
DUMP_TO_RANKING_LITERAL_SQL = with_ctes(
    LINK_CTES + [_LITERAL_EDGES_CTE, _LITERAL_GRAPH_CTE,
                 "literal_start AS MATERIALIZED (SELECT page, 1.0::DOUBLE AS rank FROM literal_graph)"]
    + _LITERAL_RANK_CTES,
    f"SELECT page, rank FROM {_LITERAL_RANKED} ORDER BY rank, page",
)

TOP_PAGES_SQL = with_ctes(
    GRAPH_CTES + [START_CTE] + _RANK_CTES,
    f"""SELECT CAST(row_number() OVER (ORDER BY rank DESC, page) AS INTEGER) AS position, page, rank
FROM {_RANKED} ORDER BY rank DESC, page LIMIT 20""",
)

_MASS_ROWS = ["SELECT 0 AS step, count(*) AS pages, sum(rank) AS rank_sum, max(rank) AS max_rank FROM start"] + [
    f"SELECT {k}, count(*), sum(rank), max(rank) FROM step{k}" for k in range(1, 11)
]
RANK_MASS_BY_STEP_SQL = with_ctes(
    GRAPH_CTES + [START_CTE] + _RANK_CTES,
    "SELECT CAST(step AS INTEGER) AS step, CAST(pages AS BIGINT) AS pages, rank_sum, max_rank FROM (\n"
    + "\nUNION ALL ".join(_MASS_ROWS) + "\n) ORDER BY step",
)

_CHANGE_ROWS = [
    f"SELECT {k} AS step, max(abs(a.rank - b.rank)) AS max_change, sum(abs(a.rank - b.rank)) AS total_change "
    f"FROM step{k} a JOIN {'start' if k == 1 else f'step{k - 1}'} b USING (page)"
    for k in range(1, 11)
]
RANK_CHANGE_BY_STEP_SQL = with_ctes(
    GRAPH_CTES + [START_CTE] + _RANK_CTES,
    "SELECT CAST(step AS INTEGER) AS step, max_change, total_change FROM (\n"
    + "\nUNION ALL ".join(_CHANGE_ROWS) + "\n) ORDER BY step",
)

_PEEL_CTES, _LEADERS = peel_ctes("peel_", "start", "graph", "edges", rounds=10, steps=2)

DUMP_TO_TOPIC_LEADERS_SQL = with_ctes(
    GRAPH_CTES + [START_CTE] + _PEEL_CTES,
    f"SELECT CAST(round AS INTEGER) AS round, page, rank FROM {_LEADERS}",
)

LEADER_ROUND_SIZES_SQL = with_ctes(
    GRAPH_CTES + [START_CTE] + _PEEL_CTES,
    f"""SELECT CAST(r.round AS INTEGER) AS round, CAST(coalesce(l.n, 0) AS BIGINT) AS leaders,
       CAST((SELECT count(*) FROM graph)
            - sum(coalesce(l.n, 0)) OVER (ORDER BY r.round ROWS UNBOUNDED PRECEDING) AS BIGINT) AS "left"
FROM range(10) r(round)
LEFT JOIN (SELECT round, count(*) AS n FROM {_LEADERS} GROUP BY round) l ON l.round = r.round
ORDER BY round""",
)

LINK_GRAPH_SUMMARY_SQL = with_ctes(
    GRAPH_CTES + [START_CTE] + _RANK_CTES,
    f"""SELECT
  (SELECT count(*) FROM edges) AS edges,
  (SELECT count(*) FROM graph) AS vertices,
  (SELECT count(*) FROM edges) - (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM edges)) AS repeated_edges,
  (SELECT count(*) FROM edges WHERE src = dst) AS self_links,
  (SELECT count(*) FROM edges WHERE dst NOT IN (SELECT page FROM graph)) AS red_links,
  (SELECT count(*) FROM graph g
     WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.dst = g.page AND e.src <> g.page)) AS orphans,
  (SELECT max(rank) FROM {_RANKED}) AS top_rank""",
)

MOST_LINKED_PAGES_SQL = with_ctes(
    GRAPH_CTES,
    """SELECT g.page, CAST(count(e.src) AS BIGINT) AS in_edges, CAST(count(DISTINCT e.src) AS BIGINT) AS in_pages
FROM graph g LEFT JOIN edges e ON e.dst = g.page GROUP BY g.page""",
)

ORPHAN_PAGES_SQL = with_ctes(
    GRAPH_CTES,
    """SELECT page, out_degree AS out_links FROM graph g
WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.dst = g.page AND e.src <> g.page)""",
)

DEAD_END_PAGES_SQL = with_ctes(
    GRAPH_CTES,
    r"""SELECT n.page, n.blocks, CAST((SELECT count(*) FROM edges e WHERE e.dst = n.page) AS BIGINT) AS linked_from
FROM (SELECT regexp_replace(title, '\s', '_', 'g') AS page, CAST(count(DISTINCT record_id) AS BIGINT) AS blocks
      FROM pages GROUP BY 1) n
WHERE n.page NOT IN (SELECT page FROM graph)""",
)

OUT_DEGREE_HISTOGRAM_SQL = with_ctes(
    GRAPH_CTES, "SELECT out_degree, CAST(count(*) AS BIGINT) AS pages FROM graph GROUP BY out_degree"
)

SELF_LINKING_PAGES_SQL = with_ctes(
    LINK_CTES, "SELECT src AS page, CAST(count(*) AS BIGINT) AS self_links FROM edges WHERE src = dst GROUP BY src"
)

MUTUAL_LINKS_SQL = with_ctes(
    LINK_CTES,
    """SELECT a.src AS page_a, a.dst AS page_b, a.n AS a_to_b, b.n AS b_to_a
FROM (SELECT src, dst, CAST(count(*) AS BIGINT) AS n FROM edges GROUP BY src, dst) a
JOIN (SELECT src, dst, CAST(count(*) AS BIGINT) AS n FROM edges GROUP BY src, dst) b
  ON a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst""",
)

RED_LINK_TARGETS_SQL = with_ctes(
    GRAPH_CTES,
    """SELECT dst AS target, CAST(count(*) AS BIGINT) AS edges, CAST(count(DISTINCT src) AS BIGINT) AS sources
FROM edges WHERE dst NOT IN (SELECT page FROM graph) GROUP BY dst""",
)

RED_LINK_SHARE_SQL = with_ctes(
    GRAPH_CTES,
    """SELECT CAST(hits AS BIGINT) AS hits, CAST(total AS BIGINT) AS total,
       CASE WHEN total = 0 THEN NULL ELSE hits::DOUBLE / total END AS estimate
FROM (SELECT count(*) FILTER (WHERE dst NOT IN (SELECT page FROM graph)) AS hits, count(*) AS total FROM edges)""",
)

DUMP_BLOCK_QUALITY_SQL = r"""WITH blocks AS (SELECT DISTINCT record_id, dump_file, byte_offset, scanned_at, record FROM wiki_dump),
starts AS (SELECT dump_file, min(scanned_at) AS file_start FROM wiki_dump GROUP BY dump_file)
SELECT b.record_id, b.dump_file, b.byte_offset,
  CASE WHEN NOT contains(b.record, '</page>') THEN 'cut_off'
       WHEN NOT regexp_matches(b.record, '(?s)<title>.*?</title>') THEN 'no_title'
       WHEN regexp_matches(b.record, '(?s)<text([^>]*[^>/])?>')
            AND NOT regexp_matches(regexp_replace(b.record, '(?s)^.*?<text([^>]*[^>/])?>', ''), '</text>')
         THEN 'unclosed_text'
       ELSE 'ok' END AS status,
  b.scanned_at > s.file_start + INTERVAL 2 DAY AS late
FROM blocks b JOIN starts s USING (dump_file)"""

DUMP_FILE_SUMMARY_SQL = with_ctes(
    LINK_CTES,
    """SELECT b.dump_file, CAST(count(*) AS BIGINT) AS blocks,
  CAST(count(*) FILTER (WHERE p.record_id IS NOT NULL) AS BIGINT) AS usable,
  CAST(coalesce(sum(ec.n), 0) AS BIGINT) AS edges,
  CAST(count(*) FILTER (WHERE b.scanned_at > s.file_start + INTERVAL 2 DAY) AS BIGINT) AS late_blocks
FROM (SELECT DISTINCT record_id, dump_file, scanned_at FROM wiki_dump) b
JOIN (SELECT dump_file, min(scanned_at) AS file_start FROM wiki_dump GROUP BY dump_file) s USING (dump_file)
LEFT JOIN pages p USING (record_id)
LEFT JOIN (SELECT record_id, count(*) AS n FROM edges GROUP BY record_id) ec USING (record_id)
GROUP BY b.dump_file""",
)

TITLE_BLOCK_COUNTS_SQL = with_ctes(
    [PAGES_CTE],
    """SELECT p.title, CAST(count(DISTINCT p.record_id) AS BIGINT) AS blocks,
  CAST(count(DISTINCT w.dump_file) AS BIGINT) AS files, min(w.scanned_at) AS first_scanned,
  max(w.scanned_at) AS last_scanned
FROM pages p JOIN (SELECT DISTINCT record_id, dump_file, scanned_at FROM wiki_dump) w USING (record_id)
GROUP BY p.title HAVING count(DISTINCT p.record_id) >= 2""",
)
