"""Brute-force DuckDB SQL reference implementations of the corpus queries, used by the tests."""

_WORDS_SQL = r"""
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
"""

_VALID_VECTORS_SQL = """
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
"""

# Connected components. Requires the CTEs ``links`` (a, b), with edges in both directions, and ``nodes`` (id).
_COMPONENTS_SQL = """
    reached(id, other) AS (SELECT id, id FROM nodes UNION SELECT id, b FROM reached JOIN links ON other = a),
    grouped AS (
        SELECT id, min(other) AS smallest, (SELECT count(*) FROM links WHERE a = id) AS n_links FROM reached GROUP BY id
    )
"""

DEDUPLICATED_LINES = r"""
    WITH lines AS (
        SELECT doc_id, unnest(parts) AS line, {'doc': doc_id, 'no': generate_subscripts(parts, 1)} AS place
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
    ),
    firsts AS (SELECT line, min(place) AS place FROM lines WHERE regexp_matches(line, '[^\s\v]') GROUP BY line),
    variants AS (
        SELECT place, md5(left(line, gap) || chr(10) || substr(line, gap + 1 + deleted)) AS variant
        FROM (SELECT *, unnest(range(length(line) + 1)) AS gap FROM firsts), range(2) AS edits(deleted)
        WHERE length(line) >= 10
    ),
    staying AS (
        SELECT place FROM firsts
        EXCEPT SELECT place FROM variants QUALIFY place > min(place) OVER (PARTITION BY variant)
    ),
    judged AS (SELECT *, place IN (FROM staying) OR NOT regexp_matches(line, '[^\s\v]') AS stays FROM lines)
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (stays), left(any_value(text), 0)) AS text,
           count(line) AS n_lines, count(line) FILTER (NOT stays) AS n_removed
    FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_CLASSES = f"""
    WITH RECURSIVE shingles AS (
        SELECT DISTINCT doc_id, unnest(list_transform(
            range(1, greatest(len(words) - 4, 1) + 1), lambda start: array_to_string(words[start:start + 4], ' ')
        )) AS shingle
        FROM ({_WORDS_SQL}) WHERE len(words) > 0
    ),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS (
        SELECT x.doc_id AS a, y.doc_id AS b FROM sized x JOIN sized y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id
        GROUP BY a, b, x.size, y.size HAVING 5 * count(*) >= 4 * (x.size + y.size - count(*))
    ),
    nodes AS (SELECT doc_id AS id FROM documents),
    {_COMPONENTS_SQL}
    SELECT id AS doc_id, smallest AS class_id, n_links, id = smallest AS kept FROM grouped
"""

BEST_INNER_PRODUCTS = f"""
    WITH quantised AS (
        SELECT vec_id, list_transform(vector, lambda x: floor(256 * x)) AS vector FROM ({_VALID_VECTORS_SQL})
    ),
    scored AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
        FROM quantised q JOIN quantised c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
    )
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM scored QUALIFY rank <= 5
"""

DEDUPLICATED_PASSAGES = f"""
    WITH docs AS ({_WORDS_SQL}),
    windows AS (
        SELECT doc_id, unnest(starts) AS start,
               unnest(list_transform(starts, lambda s: md5(array_to_string(words[s:s + 49], ' ')))) AS content
        FROM (SELECT *, range(1, len(words) - 48) AS starts FROM docs)
    ),
    removed AS (
        SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place
        FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content))
    ),
    kept AS (
        SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
        ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
           sha256(coalesce(text, '')) AS kept_sha256
    FROM docs LEFT JOIN kept USING (doc_id)
"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
    WITH RECURSIVE usable AS (FROM ({_VALID_VECTORS_SQL}) WHERE len(list_filter(vector, lambda x: x <> 0)) > 0),
    links AS (
        SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y ON x.vec_id <> y.vec_id
        WHERE list_cosine_similarity(x.vector, y.vector) >= 0.95
    ),
    nodes AS (SELECT vec_id AS id FROM embeddings),
    {_COMPONENTS_SQL}
    SELECT id AS vec_id, n_links, smallest AS component_id, id = smallest AS kept FROM grouped
"""
