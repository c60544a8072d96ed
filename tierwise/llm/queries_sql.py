"""Brute-force DuckDB SQL reference implementations for some of the queries."""

_LOWER_CASED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all({_LOWER_CASED}, '[^\x20\x09-\x0D]+') AS w FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 3], ' ') FOR i IN range(1, greatest(len(w) - 2, 2))]) AS s
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
          FROM shingles a JOIN shingles b USING (s) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = one JOIN sizes y ON y.doc_id = other
    WHERE 100 * common >= 85 * (x.n + y.n - common)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, count(*) AS component_size
FROM reach JOIN sizes USING (doc_id) GROUP BY ALL
"""

_WORDS = rf"regexp_extract_all({_LOWER_CASED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP = f"""
WITH words AS (SELECT doc_id, {_WORDS} AS w FROM documents),
items AS (SELECT item_id, {_WORDS} AS w, least(len(w), 10) AS n FROM benchmark WHERE len(w) > 0),
windows AS (
    SELECT item_id, n, unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS run
    FROM items
), runs AS (
    SELECT doc_id, unnest(range(1, len(w) - n + 2)) AS place,
           unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS run
    FROM words, (SELECT DISTINCT n FROM items)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + n)) AS word FROM runs JOIN windows USING (run)
), found AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS ids FROM hits GROUP BY ALL
)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, ids IS NOT NULL AS contaminated
FROM words LEFT JOIN found USING (doc_id)
"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE orders AS (
    SELECT '' AS filter_order
    UNION ALL SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) t(letter)
    WHERE NOT contains(filter_order, letter)
), texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS t, regexp_extract_all(t, '[^\x20\x09-\x0D]+') AS w
    FROM documents
), judged AS (
    SELECT doc_id, part, [letter FOR letter IN [
        if(len(w) < 100, 'A', NULL), if(100 * list_unique(w) < 80 * len(w), 'B', NULL),
        if(100 * len(regexp_extract_all(t, '[A-Z]')) > 10 * length(t), 'C', NULL),
        if(regexp_matches(t, '[#$%&*|]'), 'D', NULL),
        if(doc_id IS DISTINCT FROM first_id, 'E', NULL)] IF letter IS NOT NULL] AS fails
    FROM (SELECT *, min(doc_id) OVER (PARTITION BY t) AS first_id FROM texts)
), fates AS (
    SELECT part, filter_order, step::INT AS step, fails, list_contains(fails, filter_order[step]) AS fails_here,
           coalesce(list_min([instr(filter_order, letter) FOR letter IN fails]), 6) AS removed_at,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM judged, orders, range(1, 6) s(step) WHERE length(filter_order) = 5
)
SELECT part, filter_order, step, count(*) FILTER (removed_at > step) AS kept,
       count(*) FILTER (removed_at = step) AS removed, count(*) FILTER (fails_here AND removed_at < step) AS redundant,
       count(*) FILTER (fails_here AND len(fails) = 1) AS unique_fails,
       count(*) FILTER (removed_at = step AND good) AS good_lost,
       count(*) FILTER (removed_at = step AND toxic) AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley
FROM fates GROUP BY part, filter_order, step
"""

PHRASE_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array({_LOWER_CASED}, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS w
    FROM documents
), frequent AS (
    SELECT lang, words, count(*) AS f
    FROM (SELECT lang, unnest([w[i:i + k - 1] FOR i IN range(1, len(w) - k + 2)]) AS words FROM pieces, range(1, 6) t(k))
    GROUP BY ALL HAVING f >= 100
), candidates AS (
    SELECT lang, words, array_to_string(words, ' ') AS phrase, f AS a FROM frequent WHERE len(words) > 1
), weakest AS (
    SELECT c.lang, phrase, a, x.f AS l, y.f AS r, n, (1000 * a::HUGEINT * n // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) c
    JOIN frequent x ON x.lang = c.lang AND x.words = c.words[:k]
    JOIN frequent y ON y.lang = c.lang AND y.words = c.words[k + 1:]
    JOIN (SELECT lang, sum(len(w))::BIGINT AS n FROM pieces GROUP BY ALL) totals ON totals.lang = c.lang
    WHERE NOT EXISTS (
        FROM candidates longer WHERE longer.lang = c.lang AND len(longer.words) > len(c.words) AND longer.a >= c.a
        AND contains(' ' || longer.phrase || ' ', ' ' || c.phrase || ' ')
    )
    QUALIFY row_number() OVER (PARTITION BY c.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM weakest QUALIFY rank <= 2000
"""
