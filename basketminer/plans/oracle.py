"""Reference SQL (DuckDB) stating what the jobs return, over views named like the tables.

Each constant is one job's result at its default parameters. Mining results
come from one recursive query: occurrences of frequent k-sets in baskets are
extended by a greater item of the same basket and kept when the extended set
reaches the support, which is the definition of a frequent itemset written
level by level. Tests run these statements on the same Parquet tables and
compare them with the Spark jobs.
"""

from __future__ import annotations

# Pairs of the reviews table: basket user, item business, null ids dropped.
USER_PAIRS = (
    "SELECT '' AS g, user_id AS b, business_id AS i FROM reviews "
    "WHERE user_id IS NOT NULL AND business_id IS NOT NULL"
)

# The same pairs transposed: basket business, item user.
BUSINESS_PAIRS = (
    "SELECT '' AS g, business_id AS b, user_id AS i FROM reviews "
    "WHERE user_id IS NOT NULL AND business_id IS NOT NULL"
)

# Raw lines parsed positionally: one trailing CR removed, header lines dropped,
# lines with fewer than two fields skipped, nothing trimmed.
LINE_FIELDS = """
SELECT line_id, file_name, line_no, value, txt, string_split(txt, ',') AS f
FROM (SELECT *, CASE WHEN ends_with(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS txt
      FROM review_lines)
"""

LINE_PAIRS = f"""
SELECT line_id, file_name, line_no, f[1] AS user_id, f[2] AS business_id
FROM ({LINE_FIELDS}) WHERE txt <> 'user_id,business_id' AND len(f) >= 2
"""

LINE_USER_PAIRS = f"SELECT '' AS g, user_id AS b, business_id AS i FROM ({LINE_PAIRS})"

# Frequent itemsets of a pair query with columns g (group), b (basket), i (item);
# {threshold} is a number or a scalar subquery over the CTE ``e``.
ITEMSETS_OF_PAIRS = """
WITH RECURSIVE e AS (
  SELECT DISTINCT g, b, i FROM ({pairs}) WHERE b IS NOT NULL AND i IS NOT NULL
), th AS (SELECT {threshold} AS s),
occ(g, b, tail, itemset) AS (
  SELECT g, b, i, [i] FROM e
  QUALIFY count(*) OVER (PARTITION BY g, i) >= (SELECT s FROM th)
  UNION ALL
  SELECT o.g, o.b, e.i, list_append(o.itemset, e.i)
  FROM occ o JOIN e ON e.g = o.g AND e.b = o.b AND e.i > o.tail
  QUALIFY count(*) OVER (PARTITION BY o.g, o.itemset, e.i) >= (SELECT s FROM th)
)
SELECT g, itemset, len(itemset)::INTEGER AS size, count(*)::BIGINT AS support FROM occ GROUP BY g, itemset
"""


def itemsets_sql(pairs: str, threshold: str) -> str:
    """Frequent itemsets ``(g, itemset, size, support)`` of a pair query at a threshold."""
    return ITEMSETS_OF_PAIRS.format(pairs=pairs, threshold=threshold)


def plain_itemsets_sql(pairs: str, threshold: str) -> str:
    return f"SELECT itemset, size, support FROM ({itemsets_sql(pairs, threshold)})"


def large_basket_pairs(pairs: str, k: int) -> str:
    return f"SELECT * FROM ({pairs}) QUALIFY count(DISTINCT i) OVER (PARTITION BY g, b) > {k}"


# Current business rows.
LATEST_BUSINESSES_SQL = (
    "SELECT * FROM businesses QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY updated_ts DESC) = 1"
)

# Latest version of each review.
DEDUPE_REVIEWS_SQL = (
    "SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_ts DESC) = 1"
)

# Clean (business, category) pairs of current rows.
BUSINESS_CATEGORIES_SQL = f"""
SELECT DISTINCT business_id, category FROM (
  SELECT business_id, lower(trim(regexp_replace(raw, '\\s+', ' ', 'g'))) AS category
  FROM (SELECT business_id, unnest(string_split(categories, ',')) AS raw FROM ({LATEST_BUSINESSES_SQL}))
) WHERE category <> ''
"""

BASKETS_SQL = """
SELECT {b} AS {b}, list_sort(list(DISTINCT {i})) AS items, count(DISTINCT {i})::INTEGER AS n_items
FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL GROUP BY {b}
"""

BUILD_BASKETS_SQL = BASKETS_SQL.format(b="user_id", i="business_id")
BUILD_BASKETS_TRANSPOSED_SQL = BASKETS_SQL.format(b="business_id", i="user_id")
FILTER_BASKETS_SQL = f"SELECT * FROM ({BUILD_BASKETS_SQL}) WHERE n_items > 5"

REVIEW_PAIRS_SQL = "SELECT user_id, business_id FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL"

DISTINCT_PAIRS = f"SELECT DISTINCT user_id, business_id FROM ({REVIEW_PAIRS_SQL})"

BASKET_SIZE_HISTOGRAM_SQL = f"""
SELECT n_items::INTEGER AS n_items, count(*)::BIGINT AS n_baskets
FROM (SELECT user_id, count(*) AS n_items FROM ({DISTINCT_PAIRS}) GROUP BY user_id) GROUP BY n_items
"""

BASKET_SUMMARY_SQL = f"""
SELECT count(DISTINCT user_id)::BIGINT AS n_baskets, count(DISTINCT business_id)::BIGINT AS n_items,
       count(*)::BIGINT AS n_pairs,
       (SELECT max(n) FROM (SELECT count(*) AS n FROM ({DISTINCT_PAIRS}) GROUP BY user_id))::INTEGER AS max_size,
       (count(*) / count(DISTINCT user_id))::DOUBLE AS mean_size
FROM ({DISTINCT_PAIRS})
"""

# Chunk 0 for keys starting with an ASCII capital, chunk 1 otherwise.
CAPITAL_CHUNK = "CASE WHEN regexp_matches(substr(user_id, 1, 1), '^[A-Z]$') THEN 0 ELSE 1 END"

PROFILE_CHUNKS_SQL = f"""
WITH p AS (SELECT {CAPITAL_CHUNK} AS chunk_id, user_id, business_id FROM ({DISTINCT_PAIRS}))
SELECT chunk_id::INTEGER AS chunk_id, count(DISTINCT user_id)::BIGINT AS n_baskets,
       count(DISTINCT business_id)::BIGINT AS n_items,
       max(n)::INTEGER AS max_basket_size
FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM p) GROUP BY chunk_id
"""

ITEM_SUPPORT_SQL = f"SELECT business_id, count(*)::BIGINT AS support FROM ({DISTINCT_PAIRS}) GROUP BY business_id"

DUPLICATE_BASKETS_SQL = f"""
SELECT items, any_value(n_items) AS n_items, count(*)::BIGINT AS n_baskets
FROM ({BUILD_BASKETS_SQL}) WHERE n_items >= 2 GROUP BY items HAVING count(*) >= 2
"""

FREQUENT_ITEMSETS_SQL = plain_itemsets_sql(USER_PAIRS, "20")
FREQUENT_ITEMSETS_TRANSPOSED_SQL = plain_itemsets_sql(BUSINESS_PAIRS, "10")
FREQUENT_ITEMSETS_LARGE_BASKETS_SQL = plain_itemsets_sql(large_basket_pairs(USER_PAIRS, 5), "10")
LINE_FREQUENT_ITEMSETS_SQL = plain_itemsets_sql(LINE_USER_PAIRS, "10")
FREQUENT_ITEMSETS_BY_FRACTION_SQL = plain_itemsets_sql(USER_PAIRS, "(SELECT 0.002 * count(DISTINCT b) FROM e)")

READ_PAIRS_SQL = LINE_PAIRS

LINE_STATUS = f"""
SELECT line_id, file_name, line_no, value,
  CASE WHEN txt = 'user_id,business_id' THEN 'header'
       WHEN txt = '' THEN 'blank'
       WHEN len(f) = 1 THEN 'short'
       WHEN len(f) >= 3 THEN 'extra'
       WHEN f[1] = '' OR f[2] = '' THEN 'empty_field'
       WHEN starts_with(f[1], '"') OR ends_with(f[1], '"') OR starts_with(f[2], '"') OR ends_with(f[2], '"') THEN 'quoted'
       WHEN regexp_matches(f[1], '^[ \\t\\r\\n]') OR regexp_matches(f[1], '[ \\t\\r\\n]$')
         OR regexp_matches(f[2], '^[ \\t\\r\\n]') OR regexp_matches(f[2], '[ \\t\\r\\n]$') THEN 'padded'
       ELSE 'ok' END AS status,
  ends_with(value, chr(13)) AS cr
FROM ({LINE_FIELDS})
"""

PAIR_LINE_STATUS_SQL = f"SELECT line_id, file_name, line_no, status FROM ({LINE_STATUS})"

QUARANTINE_PAIR_LINES_SQL = (
    f"SELECT line_id, file_name, line_no, value, status AS reason FROM ({LINE_STATUS}) WHERE status NOT IN ('ok', 'header')"
)

LINE_FILE_SUMMARY_SQL = f"""
SELECT file_name, count(*)::BIGINT AS n_lines, count(*) FILTER (status = 'ok')::BIGINT AS n_ok,
       count(*) FILTER (status = 'header')::BIGINT AS n_header,
       count(*) FILTER (status NOT IN ('ok', 'header'))::BIGINT AS n_bad, bool_or(cr) AS crlf
FROM ({LINE_STATUS}) GROUP BY file_name
"""

DROP_HEADER_ROWS_SQL = f"SELECT line_id, file_name, line_no, value FROM ({LINE_FIELDS}) WHERE txt <> 'user_id,business_id'"

FREQUENT = f"({FREQUENT_ITEMSETS_SQL})"

MAXIMAL_ITEMSETS_SQL = f"""
WITH fr AS MATERIALIZED {FREQUENT}
SELECT f.* FROM fr f
WHERE NOT EXISTS (SELECT 1 FROM fr g WHERE g.size = f.size + 1 AND list_has_all(g.itemset, f.itemset))
"""

CLOSED_ITEMSETS_SQL = f"""
WITH fr AS MATERIALIZED {FREQUENT}
SELECT f.* FROM fr f
WHERE NOT EXISTS (SELECT 1 FROM fr g
                  WHERE g.size = f.size + 1 AND g.support = f.support AND list_has_all(g.itemset, f.itemset))
"""

ASSOCIATION_RULES_SQL = f"""
WITH fr AS MATERIALIZED {FREQUENT},
n AS (SELECT count(DISTINCT user_id) AS n FROM ({REVIEW_PAIRS_SQL})),
parts AS (SELECT itemset, support, unnest(itemset) AS y FROM fr WHERE size >= 2),
r AS (
  SELECT list_filter(p.itemset, lambda x: x <> p.y) AS antecedent, p.y AS consequent, p.support,
         p.support / a.support AS confidence, s1.support AS ysup
  FROM parts p JOIN fr a ON a.itemset = list_filter(p.itemset, lambda x: x <> p.y)
  JOIN fr s1 ON s1.itemset = [p.y]
)
SELECT antecedent, consequent, support::BIGINT AS support, confidence::DOUBLE AS confidence,
       (confidence / (ysup / (SELECT n FROM n)))::DOUBLE AS lift
FROM r WHERE confidence >= 0.3
"""

PAIR_ROWS = f"""
SELECT a.user_id, a.business_id AS business_a, b.business_id AS business_b
FROM ({DISTINCT_PAIRS}) a JOIN ({DISTINCT_PAIRS}) b ON a.user_id = b.user_id AND a.business_id < b.business_id
"""

PAIR_COUNTS = f"SELECT business_a, business_b, count(*)::BIGINT AS support FROM ({PAIR_ROWS}) GROUP BY business_a, business_b"

BUSINESS_PAIR_SUPPORT_SQL = f"SELECT * FROM ({PAIR_COUNTS}) WHERE support >= 5"

BUSINESS_PAIR_LIFT_SQL = f"""
WITH singles AS (SELECT business_id, count(*) AS n FROM ({DISTINCT_PAIRS}) GROUP BY business_id),
nb AS (SELECT count(DISTINCT user_id) AS n FROM ({DISTINCT_PAIRS}))
SELECT p.business_a, p.business_b, p.support,
       ((SELECT n FROM nb) * p.support / (a.n * b.n))::DOUBLE AS lift,
       (p.support / (a.n + b.n - p.support))::DOUBLE AS jaccard
FROM ({PAIR_COUNTS}) p JOIN singles a ON a.business_id = p.business_a JOIN singles b ON b.business_id = p.business_b
WHERE p.support >= 5
"""

TOP_BUSINESS_PAIRS_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY support DESC, business_a, business_b)::INTEGER AS rank, business_a, business_b, support
  FROM ({PAIR_COUNTS})
) WHERE rank <= 100
"""

APPROX_PAIR_SUPPORT_SQL = (
    f"SELECT business_a, business_b, support::DOUBLE AS approx_support FROM ({PAIR_COUNTS}) WHERE support >= 50"
)

HEAVY_HITTER_BUSINESSES_SQL = f"""
SELECT business_id, (count(*) / (SELECT count(*) FROM ({DISTINCT_PAIRS})))::DOUBLE AS approx_share
FROM ({DISTINCT_PAIRS}) GROUP BY business_id HAVING approx_share >= 0.01
"""

NAMED_FREQUENT_ITEMSETS_SQL = f"""
WITH fr AS {FREQUENT}, cur AS ({LATEST_BUSINESSES_SQL}),
x AS (SELECT itemset, size, support, unnest(itemset) AS item, generate_subscripts(itemset, 1) AS pos FROM fr)
SELECT x.itemset, any_value(x.size) AS size, any_value(x.support) AS support,
       list(cur.name ORDER BY x.pos) AS names, list(cur.city ORDER BY x.pos) AS cities
FROM x LEFT JOIN cur ON cur.business_id = x.item GROUP BY x.itemset
"""

EXPAND_SUBSETS_SQL = f"SELECT user_id, [business_a, business_b] AS itemset FROM ({PAIR_ROWS})"

CHUNK_PAIRS = (
    f"SELECT {CAPITAL_CHUNK} AS g, user_id AS b, business_id AS i FROM reviews "
    "WHERE user_id IS NOT NULL AND business_id IS NOT NULL"
)

CHUNK_LEVELS = itemsets_sql(CHUNK_PAIRS, "10")

APRIORI_CHUNKS_SQL = (
    f"SELECT g::INTEGER AS chunk_id, itemset, size, support AS local_count FROM ({CHUNK_LEVELS})"
)

LOCAL_FREQUENT_SQL = f"SELECT chunk_id, itemset, local_count FROM ({APRIORI_CHUNKS_SQL}) WHERE size = 2"

UNION_CANDIDATES_SQL = f"SELECT DISTINCT itemset, size FROM ({APRIORI_CHUNKS_SQL})"

TRIM_BASKETS_SQL = f"""
WITH p AS (SELECT DISTINCT {CAPITAL_CHUNK} AS chunk_id, user_id, business_id FROM ({REVIEW_PAIRS_SQL})),
alive AS (SELECT chunk_id, business_id FROM p GROUP BY chunk_id, business_id HAVING count(*) >= 10)
SELECT p.chunk_id::INTEGER AS chunk_id, p.user_id, list_sort(list(p.business_id)) AS items
FROM p JOIN alive USING (chunk_id, business_id) GROUP BY p.chunk_id, p.user_id
"""

PRUNE_CANDIDATES_SQL = f"""
WITH l2 AS (SELECT chunk_id, itemset FROM ({LOCAL_FREQUENT_SQL})),
c AS (SELECT a.chunk_id, [a.itemset[1], a.itemset[2], b.itemset[2]] AS itemset
      FROM l2 a JOIN l2 b ON a.chunk_id = b.chunk_id AND a.itemset[1] = b.itemset[1] AND a.itemset[2] < b.itemset[2])
SELECT c.chunk_id::INTEGER AS chunk_id, c.itemset FROM c
JOIN l2 ON l2.chunk_id = c.chunk_id AND l2.itemset = [c.itemset[2], c.itemset[3]]
"""

LINE_CANDIDATES = f"SELECT itemset FROM ({LINE_FREQUENT_ITEMSETS_SQL})"

MATCH_ITEMSETS_SQL = f"""
SELECT b.user_id, c.itemset FROM ({BUILD_BASKETS_SQL}) b JOIN ({LINE_CANDIDATES}) c ON list_has_all(b.items, c.itemset)
"""

COUNT_SUPPORT_SQL = f"""
SELECT itemset, len(itemset)::INTEGER AS size, count(*)::BIGINT AS support FROM ({MATCH_ITEMSETS_SQL}) GROUP BY itemset
"""

VERIFY_CANDIDATES_SQL = f"SELECT * FROM ({COUNT_SUPPORT_SQL}) WHERE support >= 20"


def level_lines_sql(itemsets: str) -> str:
    """Report lines per size of an itemset query."""
    return f"""
SELECT size, count(*)::BIGINT AS n_itemsets,
       string_agg('(''' || array_to_string(itemset, ''', ''') || ''')', ',' ORDER BY itemset) AS line
FROM ({itemsets}) GROUP BY size
"""


USER_BUSINESS_REPORT_SQL = level_lines_sql(LINE_FREQUENT_ITEMSETS_SQL)
BUSINESS_USER_REPORT_SQL = level_lines_sql(
    plain_itemsets_sql(f"SELECT '' AS g, business_id AS b, user_id AS i FROM ({LINE_PAIRS})", "10")
)
LARGE_BASKET_REPORT_SQL = level_lines_sql(plain_itemsets_sql(large_basket_pairs(LINE_USER_PAIRS, 5), "10"))

STATE_PAIRS_EXTRACT_SQL = f"""
SELECT DISTINCT r.user_id, r.business_id FROM reviews r
JOIN ({LATEST_BUSINESSES_SQL}) b ON b.business_id = r.business_id
WHERE r.user_id IS NOT NULL AND upper(trim(b.state)) = 'NV'
"""

STATE_LARGE_BASKET_ITEMSETS_SQL = plain_itemsets_sql(
    large_basket_pairs(f"SELECT '' AS g, user_id AS b, business_id AS i FROM ({STATE_PAIRS_EXTRACT_SQL})", 5), "10"
)

ORDER_ITEMSETS_SQL = f"""
SELECT itemset, size, support, row_number() OVER (ORDER BY size, itemset)::BIGINT AS position FROM {FREQUENT}
"""

GROUP_BY_SIZE_SQL = f"""
SELECT size, count(*)::BIGINT AS n_itemsets, list(itemset ORDER BY itemset) AS itemsets FROM {FREQUENT} GROUP BY size
"""

FORMAT_ITEMSETS_SQL = f"SELECT size, line FROM ({level_lines_sql(FREQUENT_ITEMSETS_SQL)})"

WRITE_REPORT_SQL = f"""
SELECT 'Candidates' AS section, size, line FROM ({level_lines_sql(UNION_CANDIDATES_SQL)})
UNION ALL
SELECT 'Frequent Itemsets' AS section, size, line FROM ({level_lines_sql(FREQUENT_ITEMSETS_SQL)})
"""

ITEMSET_COUNTS_BY_SIZE_SQL = f"""
SELECT size, count(*)::BIGINT AS n_itemsets, sum(support)::BIGINT AS sum_support FROM {FREQUENT} GROUP BY size
"""

CATEGORY_ITEMSETS_SQL = plain_itemsets_sql(
    f"SELECT '' AS g, business_id AS b, category AS i FROM ({BUSINESS_CATEGORIES_SQL})",
    "(SELECT 0.02 * count(DISTINCT b) FROM e)",
)

USER_CATEGORY_ITEMSETS_SQL = plain_itemsets_sql(
    f"SELECT '' AS g, r.user_id AS b, c.category AS i FROM ({REVIEW_PAIRS_SQL}) r "
    f"JOIN ({BUSINESS_CATEGORIES_SQL}) c ON c.business_id = r.business_id",
    "(SELECT 0.2 * count(DISTINCT b) FROM e)",
)

USER_DAY_ITEMSETS_SQL = plain_itemsets_sql(
    "SELECT '' AS g, user_id || chr(1) || CAST(CAST(timezone('UTC', review_ts) AS DATE) AS VARCHAR) AS b, "
    "business_id AS i FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL",
    "5",
)

ITEMSETS_BY_STATE_SQL = f"""
SELECT g AS state, itemset, size, support FROM ({itemsets_sql(
    f"SELECT upper(trim(b.state)) AS g, r.user_id AS b, r.business_id AS i FROM ({REVIEW_PAIRS_SQL}) r "
    f"JOIN ({LATEST_BUSINESSES_SQL}) b ON b.business_id = r.business_id", "10")})
"""

ITEMSETS_BY_MONTH_SQL = f"""
SELECT g AS month, itemset, size, support FROM ({itemsets_sql(
    "SELECT strftime(timezone('UTC', review_ts), '%Y-%m') AS g, user_id AS b, business_id AS i FROM reviews "
    "WHERE user_id IS NOT NULL AND business_id IS NOT NULL", "5")})
"""

HIGH_RATING_ITEMSETS_SQL = plain_itemsets_sql(
    f"SELECT '' AS g, user_id AS b, business_id AS i FROM ({DEDUPE_REVIEWS_SQL}) WHERE stars >= 4", "10"
)

PAIR_SUPPORT_BY_YEAR_SQL = f"""
WITH fp AS (SELECT business_a, business_b FROM ({PAIR_COUNTS}) WHERE support >= 20),
yp AS (SELECT DISTINCT user_id, year(timezone('UTC', review_ts)) AS year, business_id FROM reviews
       WHERE user_id IS NOT NULL AND business_id IS NOT NULL)
SELECT a.business_id AS business_a, b.business_id AS business_b, a.year::INTEGER AS year, count(*)::BIGINT AS support
FROM yp a JOIN yp b ON a.user_id = b.user_id AND a.year = b.year AND a.business_id < b.business_id
JOIN fp ON fp.business_a = a.business_id AND fp.business_b = b.business_id
GROUP BY 1, 2, 3
"""

SUPPORT_SWEEP_SQL = f"""
WITH fr AS ({plain_itemsets_sql(USER_PAIRS, "5")}), s(min_support) AS (VALUES (5), (10), (20), (40), (80))
SELECT s.min_support::BIGINT AS min_support, fr.size, count(*)::BIGINT AS n_itemsets
FROM s JOIN fr ON fr.support >= s.min_support GROUP BY 1, 2
"""

# Final tables of the streaming jobs, once the whole table has arrived.
# Rules of frequent sets ``fr`` (g, itemset, size, support): antecedent, consequent, support, confidence.
RULES_OF_SETS = """
SELECT p.g, list_filter(p.itemset, lambda x: x <> p.y) AS antecedent, p.y AS consequent, p.support,
       p.support / a.support AS confidence
FROM (SELECT g, itemset, support, unnest(itemset) AS y FROM fr WHERE size >= 2) p
JOIN fr a ON a.g = p.g AND a.itemset = list_filter(p.itemset, lambda x: x <> p.y)
"""

BASKET_LISTS = "SELECT user_id, list(DISTINCT business_id) AS held FROM ({pairs}) GROUP BY user_id"

BUSINESS_RECOMMENDATIONS_SQL = f"""
WITH fr AS MATERIALIZED ({itemsets_sql(USER_PAIRS, "20")}),
rules AS (SELECT * FROM ({RULES_OF_SETS}) WHERE confidence >= 0.1),
scored AS (
  SELECT u.user_id, r.consequent AS business_id, max(r.confidence)::DOUBLE AS score
  FROM ({BASKET_LISTS.format(pairs=REVIEW_PAIRS_SQL)}) u
  JOIN rules r ON list_has_all(u.held, r.antecedent) AND NOT list_contains(u.held, r.consequent)
  GROUP BY u.user_id, r.consequent
)
SELECT user_id, rank::INTEGER AS rank, business_id, score
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, business_id) AS rank FROM scored)
WHERE rank <= 5
"""

EARLIER_REVIEW = "timezone('UTC', review_ts) < TIMESTAMP '2021-01-01'"

RULE_HOLDOUT_CHECK_SQL = f"""
WITH fr AS MATERIALIZED ({itemsets_sql(f"{USER_PAIRS} AND {EARLIER_REVIEW}", "10")}),
rules AS (SELECT * FROM ({RULES_OF_SETS}) WHERE confidence >= 0.3),
test AS ({BASKET_LISTS.format(pairs=f"{REVIEW_PAIRS_SQL} AND NOT ({EARLIER_REVIEW})")}),
checked AS (
  SELECT r.antecedent, r.consequent, r.support, r.confidence, count(t.user_id) AS n_antecedent,
         count(t.user_id) FILTER (list_contains(t.held, r.consequent)) AS n_both
  FROM rules r LEFT JOIN test t ON list_has_all(t.held, r.antecedent)
  GROUP BY ALL
)
SELECT antecedent, consequent, support::BIGINT AS train_support, confidence::DOUBLE AS train_confidence,
       n_antecedent::BIGINT AS test_antecedents, n_both::BIGINT AS test_support,
       (n_both / nullif(n_antecedent, 0))::DOUBLE AS test_confidence
FROM checked
"""

STATE_PAIRS = (
    f"SELECT upper(trim(b.state)) AS g, r.user_id AS b, r.business_id AS i FROM ({REVIEW_PAIRS_SQL}) r "
    f"JOIN ({LATEST_BUSINESSES_SQL}) b ON b.business_id = r.business_id"
)

RULE_LIFT_BY_STATE_SQL = f"""
WITH fr AS MATERIALIZED ({itemsets_sql(STATE_PAIRS, "10")}),
n AS (SELECT g, count(DISTINCT b) AS n FROM ({STATE_PAIRS}) GROUP BY g)
SELECT r.g AS state, r.antecedent, r.consequent, r.support::BIGINT AS support, r.confidence::DOUBLE AS confidence,
       (r.confidence / (y.support / n.n))::DOUBLE AS lift
FROM ({RULES_OF_SETS}) r JOIN fr y ON y.g = r.g AND y.itemset = [r.consequent] JOIN n ON n.g = r.g
WHERE r.confidence >= 0.3
"""

FREQUENT_BUSINESS_SEQUENCES_SQL = """
WITH RECURSIVE e AS (
  SELECT user_id AS u, business_id AS i, min(review_ts) AS ts FROM reviews
  WHERE user_id IS NOT NULL AND business_id IS NOT NULL GROUP BY user_id, business_id
),
occ(u, ts, sequence) AS (
  SELECT u, ts, [i] FROM e QUALIFY count(*) OVER (PARTITION BY i) >= 10
  UNION ALL
  SELECT o.u, e.ts, list_append(o.sequence, e.i) FROM occ o JOIN e ON e.u = o.u AND e.ts > o.ts
  QUALIFY count(*) OVER (PARTITION BY o.sequence, e.i) >= 10
)
SELECT sequence, len(sequence)::INTEGER AS length, count(*)::BIGINT AS support FROM occ GROUP BY sequence
"""

COORDINATED_REVIEWERS_SQL = """
WITH e AS (
  SELECT DISTINCT user_id AS u, business_id AS i, review_ts AS ts FROM reviews
  WHERE user_id IS NOT NULL AND business_id IS NOT NULL
),
met AS (
  SELECT DISTINCT a.u AS user_a, b.u AS user_b, a.i
  FROM e a JOIN e b ON a.i = b.i AND a.u < b.u
  AND b.ts BETWEEN a.ts - INTERVAL 168 HOUR AND a.ts + INTERVAL 168 HOUR
)
SELECT user_a, user_b, count(*)::INTEGER AS n_businesses, list(i ORDER BY i) AS businesses
FROM met GROUP BY user_a, user_b HAVING count(*) >= 3
"""

BUSINESS_COMMUNITIES_SQL = f"""
WITH RECURSIVE n AS (SELECT business_id, count(*) AS n FROM ({DISTINCT_PAIRS}) GROUP BY business_id),
link AS MATERIALIZED (
  SELECT p.business_a AS a, p.business_b AS b FROM ({PAIR_COUNTS}) p
  JOIN n x ON x.business_id = p.business_a JOIN n y ON y.business_id = p.business_b
  WHERE p.support >= 5 AND p.support / (x.n + y.n - p.support) >= 0.12
),
reach(a, b) AS (
  SELECT business_id, business_id FROM n
  UNION
  SELECT r.a, l.b FROM reach r JOIN (SELECT a, b FROM link UNION ALL SELECT b, a FROM link) l ON l.a = r.b
)
SELECT a AS business_id, min(b) AS community_id, count(*)::BIGINT AS n_businesses FROM reach GROUP BY a
"""


STREAM_REVIEW_PAIRS_SQL = """
SELECT review_id, user_id, business_id, ingested_ts AS first_ingested_ts FROM (
  SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_ts) = 1
) WHERE user_id IS NOT NULL AND business_id IS NOT NULL
"""

STREAM_LINE_INGEST_SQL = f"SELECT line_id, file_name, user_id, business_id FROM ({LINE_PAIRS})"

STREAM_USER_BASKETS_SQL = """
SELECT user_id, list_sort(list(DISTINCT business_id)) AS items, count(DISTINCT business_id)::INTEGER AS n_items,
       max(ingested_ts) AS last_ingested_ts
FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL GROUP BY user_id
"""

# A row is late when it arrives more than two days after the end of its UTC day.
ON_TIME_DAY_PAIRS = """
SELECT DISTINCT CAST(timezone('UTC', review_ts) AS DATE) AS day, user_id, business_id FROM reviews
WHERE user_id IS NOT NULL AND business_id IS NOT NULL
  AND ingested_ts <= CAST(CAST(timezone('UTC', review_ts) AS DATE) + 3 AS TIMESTAMP) AT TIME ZONE 'UTC'
"""

STREAM_DAILY_PAIR_SUPPORT_SQL = f"""
SELECT a.day, a.business_id AS business_a, b.business_id AS business_b, count(*)::BIGINT AS support
FROM ({ON_TIME_DAY_PAIRS}) a JOIN ({ON_TIME_DAY_PAIRS}) b
  ON a.day = b.day AND a.user_id = b.user_id AND a.business_id < b.business_id
GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

LATE_REVIEW_AUDIT_SQL = """
SELECT review_id, review_ts, ingested_ts,
       (epoch_us(ingested_ts) - epoch_us(CAST(CAST(timezone('UTC', review_ts) AS DATE) + 1 AS TIMESTAMP) AT TIME ZONE 'UTC'))
         / 3600000000.0 AS lateness_hours
FROM reviews
WHERE ingested_ts > CAST(CAST(timezone('UTC', review_ts) AS DATE) + 3 AS TIMESTAMP) AT TIME ZONE 'UTC'
"""


# Every pair of users with a business in common, compared in full.
SIMILAR_USERS_SQL = """
WITH e AS (SELECT DISTINCT user_id AS u, business_id AS i FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL),
n AS (SELECT u, count(*) AS n FROM e GROUP BY u),
c AS (SELECT a.u AS user_a, b.u AS user_b, count(*) AS c FROM e a JOIN e b ON a.i = b.i AND a.u < b.u GROUP BY ALL HAVING count(*) >= 2)
SELECT user_a, user_b, c::INTEGER AS n_common, c / (x.n + y.n - c) AS similarity
FROM c JOIN n x ON x.u = user_a JOIN n y ON y.u = user_b WHERE 2 * c >= x.n + y.n - c
"""

PROFILE_AT_REVIEW_SQL = """
WITH r AS (SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_ts DESC) = 1),
b AS (SELECT * FROM businesses QUALIFY row_number() OVER (PARTITION BY business_id, updated_ts) = 1)
SELECT r.review_id, r.business_id, r.review_ts, r.stars AS review_stars, b.updated_ts AS profile_ts, b.name,
  b.stars AS profile_stars, b.is_open, b.categories
FROM r ASOF LEFT JOIN b ON r.business_id = b.business_id AND r.review_ts >= b.updated_ts
"""

# All itemsets of at least ten baskets, with the votes of their items there.
HIGH_UTILITY_ITEMSETS_SQL = """
WITH RECURSIVE r AS (
  SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_ts DESC) = 1
), e AS (
  SELECT user_id AS b, business_id AS i, sum(greatest(coalesce(useful, 0), 0)) AS v
  FROM r WHERE user_id IS NOT NULL AND business_id IS NOT NULL GROUP BY ALL
), occ(b, tail, itemset, v) AS (
  SELECT b, i, [i], v FROM e QUALIFY count(*) OVER (PARTITION BY i) >= 10
  UNION ALL
  SELECT o.b, e.i, list_append(o.itemset, e.i), o.v + e.v FROM occ o JOIN e ON e.b = o.b AND e.i > o.tail
  QUALIFY count(*) OVER (PARTITION BY o.itemset, e.i) >= 10
)
SELECT itemset, len(itemset)::INTEGER AS size, count(*) AS support, sum(v)::BIGINT AS votes
FROM occ GROUP BY itemset HAVING sum(v) * 1000 >= 2 * (SELECT coalesce(sum(v), 0) FROM e)
"""


# All mixed sets at a tenth of the baskets, those with a business and its own parent taken out at the end.
MIXED_LEVEL_ITEMSETS_SQL = """
WITH RECURSIVE b AS (
  SELECT * FROM businesses QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY updated_ts DESC) = 1
), p AS (
  SELECT DISTINCT 'business:' || business_id AS i, kind || lower(trim(regexp_replace(name, '\\s+', ' ', 'g'))) AS parent
  FROM (SELECT business_id, 'category:' AS kind, unnest(string_split(categories, ',')) AS name FROM b
        UNION ALL SELECT business_id, 'city:', city FROM b) WHERE trim(regexp_replace(name, '\\s+', ' ', 'g')) <> ''
), own AS (
  SELECT DISTINCT user_id AS b, 'business:' || business_id AS i FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL
), e AS (SELECT b, i FROM own UNION SELECT b, parent FROM own JOIN p USING (i)
), th AS (SELECT count(DISTINCT b) AS n FROM own
), occ(b, tail, itemset) AS (
  SELECT b, i, [i] FROM e QUALIFY 10 * count(*) OVER (PARTITION BY i) >= (SELECT n FROM th)
  UNION ALL
  SELECT o.b, e.i, list_append(o.itemset, e.i) FROM occ o JOIN e ON e.b = o.b AND e.i > o.tail
  QUALIFY 10 * count(*) OVER (PARTITION BY o.itemset, e.i) >= (SELECT n FROM th)
), s AS (SELECT itemset, len(itemset)::INTEGER AS size, count(*) AS support FROM occ GROUP BY itemset)
SELECT * FROM s WHERE len(list_distinct(list_transform(itemset, lambda i: string_split(i, ':')[1]))) > 1
AND NOT EXISTS (SELECT 1 FROM p WHERE list_contains(s.itemset, p.i) AND list_contains(s.itemset, p.parent))
"""

# Exact numbers of users; the job's estimates are compared with them.
EXACT_REACH_CUBE_SQL = """
WITH b AS (
  SELECT * FROM businesses QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY updated_ts DESC) = 1
), c AS (
  SELECT business_id, upper(trim(state)) AS state, list_filter(list_transform(string_split(coalesce(categories, ''), ','),
    lambda n: lower(trim(regexp_replace(n, '\\s+', ' ', 'g')))), lambda n: n <> '') AS names FROM b
), d AS (SELECT business_id, state, unnest(CASE WHEN len(names) > 0 THEN names ELSE [''] END) AS category FROM c)
SELECT state, category, year(review_ts)::INTEGER AS year, count(DISTINCT user_id)::DOUBLE AS users
FROM reviews JOIN d USING (business_id) WHERE user_id IS NOT NULL GROUP BY CUBE (state, category, year(review_ts))
"""


STREAM_REVIEW_TRIPS_SQL = """
WITH r AS (
  SELECT DISTINCT user_id, business_id, review_id, review_ts FROM reviews
  WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND ingested_ts <= review_ts + INTERVAL 2 DAY
), m AS (
  SELECT *, CASE WHEN review_ts <= lag(review_ts) OVER (PARTITION BY user_id ORDER BY review_ts) + INTERVAL 6 HOUR THEN 0 ELSE 1 END AS b FROM r
), t AS (SELECT *, sum(b) OVER (PARTITION BY user_id ORDER BY review_ts) AS trip FROM m)
SELECT user_id, min(review_ts) AS trip_start, max(review_ts) AS trip_end, count(DISTINCT review_id) AS n_reviews,
  list_sort(list(DISTINCT business_id)) AS businesses
FROM t GROUP BY user_id, trip
"""


SEGMENT_USERS = """
SELECT user_id, upper(regexp_replace(home_city, '^\\s+|\\s+$', '', 'g')) AS home_city,
  year(timezone('UTC', signup_ts))::INTEGER AS signup_year
FROM users WHERE signup_ts IS NOT NULL AND regexp_matches(home_city, '\\S')
"""

SEGMENT_PAIRS = (
    "SELECT home_city || chr(1) || signup_year AS g, user_id AS b, business_id AS i "
    f"FROM ({DISTINCT_PAIRS}) JOIN ({SEGMENT_USERS}) USING (user_id)"
)

SEGMENT_ITEMSETS_SQL = f"""
WITH sets AS MATERIALIZED ({itemsets_sql(SEGMENT_PAIRS, "5")}),
baskets AS MATERIALIZED ({BASKET_LISTS.format(pairs=REVIEW_PAIRS_SQL)}),
sizes AS (SELECT g, count(DISTINCT b) AS n FROM ({SEGMENT_PAIRS}) GROUP BY g),
held AS (
  SELECT itemset, count(*) AS n FROM (SELECT DISTINCT itemset FROM sets) JOIN baskets ON list_has_all(held, itemset)
  GROUP BY itemset
), shares AS (
  SELECT s.*, s.support / z.n AS share,
    coalesce((h.n - s.support) / nullif((SELECT count(*) FROM baskets) - z.n, 0), 0) AS other_share
  FROM sets s JOIN sizes z ON z.g = s.g JOIN held h ON h.itemset = s.itemset
)
SELECT split_part(g, chr(1), 1) AS home_city, split_part(g, chr(1), 2)::INTEGER AS signup_year,
  itemset, size, support, share, other_share
FROM shares WHERE share >= 2 * other_share
"""


def oracle_queries() -> dict[str, str]:
    """Statement per job name, at the jobs' default parameters."""
    return {
        "build_baskets": BUILD_BASKETS_SQL,
        "build_baskets_transposed": BUILD_BASKETS_TRANSPOSED_SQL,
        "filter_baskets": FILTER_BASKETS_SQL,
        "review_pairs": REVIEW_PAIRS_SQL,
        "dedupe_reviews": DEDUPE_REVIEWS_SQL,
        "latest_businesses": LATEST_BUSINESSES_SQL,
        "business_categories": BUSINESS_CATEGORIES_SQL,
        "basket_size_histogram": BASKET_SIZE_HISTOGRAM_SQL,
        "basket_summary": BASKET_SUMMARY_SQL,
        "profile_chunks": PROFILE_CHUNKS_SQL,
        "item_support": ITEM_SUPPORT_SQL,
        "duplicate_baskets": DUPLICATE_BASKETS_SQL,
        "upsert_reviews": DEDUPE_REVIEWS_SQL,
        "frequent_itemsets": FREQUENT_ITEMSETS_SQL,
        "frequent_itemsets_transposed": FREQUENT_ITEMSETS_TRANSPOSED_SQL,
        "frequent_itemsets_fpgrowth": FREQUENT_ITEMSETS_SQL,
        "frequent_itemsets_large_baskets": FREQUENT_ITEMSETS_LARGE_BASKETS_SQL,
        "line_frequent_itemsets": LINE_FREQUENT_ITEMSETS_SQL,
        "frequent_itemsets_by_fraction": FREQUENT_ITEMSETS_BY_FRACTION_SQL,
        "resumable_level_mining": FREQUENT_ITEMSETS_SQL,
        "son_frequent_itemsets": FREQUENT_ITEMSETS_SQL,
        "frequent_itemsets_sink": FREQUENT_ITEMSETS_SQL,
        "stream_frequent_itemsets": FREQUENT_ITEMSETS_SQL,
        "read_pairs": READ_PAIRS_SQL,
        "pair_line_status": PAIR_LINE_STATUS_SQL,
        "quarantine_pair_lines": QUARANTINE_PAIR_LINES_SQL,
        "line_file_summary": LINE_FILE_SUMMARY_SQL,
        "drop_header_rows": DROP_HEADER_ROWS_SQL,
        "maximal_itemsets": MAXIMAL_ITEMSETS_SQL,
        "closed_itemsets": CLOSED_ITEMSETS_SQL,
        "association_rules": ASSOCIATION_RULES_SQL,
        "business_pair_support": BUSINESS_PAIR_SUPPORT_SQL,
        "top_business_pairs": TOP_BUSINESS_PAIRS_SQL,
        "business_pair_lift": BUSINESS_PAIR_LIFT_SQL,
        "approx_pair_support": APPROX_PAIR_SUPPORT_SQL,
        "heavy_hitter_businesses": HEAVY_HITTER_BUSINESSES_SQL,
        "named_frequent_itemsets": NAMED_FREQUENT_ITEMSETS_SQL,
        "expand_subsets": EXPAND_SUBSETS_SQL,
        "local_frequent": LOCAL_FREQUENT_SQL,
        "apriori_chunks": APRIORI_CHUNKS_SQL,
        "trim_baskets": TRIM_BASKETS_SQL,
        "prune_candidates": PRUNE_CANDIDATES_SQL,
        "union_candidates": UNION_CANDIDATES_SQL,
        "match_itemsets": MATCH_ITEMSETS_SQL,
        "count_support": COUNT_SUPPORT_SQL,
        "verify_candidates": VERIFY_CANDIDATES_SQL,
        "user_business_report": USER_BUSINESS_REPORT_SQL,
        "business_user_report": BUSINESS_USER_REPORT_SQL,
        "large_basket_report": LARGE_BASKET_REPORT_SQL,
        "state_pairs_extract": STATE_PAIRS_EXTRACT_SQL,
        "state_large_basket_itemsets": STATE_LARGE_BASKET_ITEMSETS_SQL,
        "order_itemsets": ORDER_ITEMSETS_SQL,
        "group_by_size": GROUP_BY_SIZE_SQL,
        "format_itemsets": FORMAT_ITEMSETS_SQL,
        "write_report": WRITE_REPORT_SQL,
        "itemset_counts_by_size": ITEMSET_COUNTS_BY_SIZE_SQL,
        "category_itemsets": CATEGORY_ITEMSETS_SQL,
        "user_category_itemsets": USER_CATEGORY_ITEMSETS_SQL,
        "user_day_itemsets": USER_DAY_ITEMSETS_SQL,
        "itemsets_by_state": ITEMSETS_BY_STATE_SQL,
        "itemsets_by_month": ITEMSETS_BY_MONTH_SQL,
        "high_rating_itemsets": HIGH_RATING_ITEMSETS_SQL,
        "pair_support_by_year": PAIR_SUPPORT_BY_YEAR_SQL,
        "support_sweep": SUPPORT_SWEEP_SQL,
        "business_recommendations": BUSINESS_RECOMMENDATIONS_SQL,
        "rule_holdout_check": RULE_HOLDOUT_CHECK_SQL,
        "rule_lift_by_state": RULE_LIFT_BY_STATE_SQL,
        "frequent_business_sequences": FREQUENT_BUSINESS_SEQUENCES_SQL,
        "coordinated_reviewers": COORDINATED_REVIEWERS_SQL,
        "business_communities": BUSINESS_COMMUNITIES_SQL,
        "similar_users": SIMILAR_USERS_SQL,
        "profile_at_review": PROFILE_AT_REVIEW_SQL,
        "high_utility_itemsets": HIGH_UTILITY_ITEMSETS_SQL,
        "mixed_level_itemsets": MIXED_LEVEL_ITEMSETS_SQL,
        "segment_itemsets": SEGMENT_ITEMSETS_SQL,
        "stream_review_pairs": STREAM_REVIEW_PAIRS_SQL,
        "stream_line_ingest": STREAM_LINE_INGEST_SQL,
        "stream_user_baskets": STREAM_USER_BASKETS_SQL,
        "stream_item_support": ITEM_SUPPORT_SQL,
        "stream_daily_pair_support": STREAM_DAILY_PAIR_SUPPORT_SQL,
        "late_review_audit": LATE_REVIEW_AUDIT_SQL,
        "stream_review_trips": STREAM_REVIEW_TRIPS_SQL,
    }
