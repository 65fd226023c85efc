"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words FROM benchmark),
item_windows AS (
    SELECT item_id, least(len(words), 10) AS n,
           unnest([array_to_string(words[i : i + 9], ' ')
                   FOR i IN range(1, greatest(len(words) - 9, 1) + 1)]) AS phrase
    FROM items WHERE len(words) > 0),
doc_words AS (SELECT doc, unnest(words) AS word, unnest(range(len(words))) AS start FROM docs),
doc_windows AS (
    SELECT doc, start, n, array_to_string(next_ten[1 : n], ' ') AS phrase
    FROM (SELECT doc, start, list(word) OVER (
              PARTITION BY doc ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next_ten
          FROM doc_words),
         (SELECT DISTINCT n FROM item_windows)),
hit_words AS (
    SELECT doc, item_id::VARCHAR AS item, unnest(range(start, start + n)) AS word
    FROM doc_windows JOIN item_windows USING (n, phrase)),
hits AS (
    SELECT doc, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words GROUP BY doc)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.doc IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits ON docs.doc = hits.doc
"""

EMBEDDING_GROUPS = """
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS node, vec_id, label, embedding::DOUBLE[] AS v FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM vectors
    WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x <> 0]) > 0),
links AS MATERIALIZED (
    SELECT a.node, b.node AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.node <> b.node
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.98 END),
reached(node, id) AS (
    SELECT node, vec_id FROM vectors
    UNION SELECT links.other, reached.id FROM reached JOIN links USING (node)),
components AS (SELECT node, min(id) AS component_id FROM reached GROUP BY node)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.node = vectors.node) AS n_links,
       component_id, vec_id IS NOT DISTINCT FROM component_id AS kept
FROM vectors JOIN components USING (node)
"""

TOP_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT lang, unnest(regexp_split_to_array(
              translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
              '[.,;:!?\x0A-\x0D]')) AS piece FROM documents)),
places AS MATERIALIZED (
    SELECT lang, unnest(words) AS x, unnest(words[2:]) AS y, unnest(words[3:]) AS z FROM pieces),
counts AS MATERIALIZED (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS a
    FROM (SELECT lang, unnest([x, x || ' ' || y, x || ' ' || y || ' ' || z]) AS phrase FROM places)
    WHERE phrase IS NOT NULL GROUP BY ALL HAVING a >= 10),
cuts AS (SELECT *, unnest(range(1, len(words))) AS k FROM counts),
scored AS (
    SELECT c.lang, c.phrase, c.words, c.a, head.a AS l, tail.a AS r,
           (1000000::HUGEINT * c.a * c.a // (head.a::HUGEINT * tail.a))::BIGINT AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1),
longer AS (
    SELECT lang, unnest([words[:2], words[2:]]) AS words, a FROM counts WHERE len(words) = 3),
kept AS (
    SELECT s.* FROM scored s
    ANTI JOIN longer ON longer.lang = s.lang AND longer.words = s.words AND 2 * longer.a >= s.a)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM kept JOIN (SELECT lang, count(*) AS n FROM places GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
