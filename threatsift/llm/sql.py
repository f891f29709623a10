"""DuckDB SQL for the built-in queries. Most compare all pairs, so they only suit small tables."""

from __future__ import annotations

# Connected components of ``nodes``, labelled by smallest id. ``links`` must list both directions.
_COMPONENTS = """
    reached(node, other) AS (
        SELECT node, node FROM nodes
        UNION SELECT node, b FROM reached JOIN links ON other = a
    ), components AS (
        SELECT node, min(other) AS component_id,
            (SELECT count(*) FROM links WHERE a = node) AS n_links
        FROM reached GROUP BY node
    )"""

NGRAM_JACCARD_CLASSES = rf"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ), nodes AS (
        SELECT doc_id AS node, list_distinct([
            array_to_string(words[i + 1 : i + 5], ' ')
            FOR i IN range(greatest(len(words) - 4, least(len(words), 1)))]) AS shingles
        FROM split
    ), entries AS (
        SELECT node, len(shingles) AS size, unnest(shingles) AS shingle FROM nodes
    ), links AS (
        SELECT x.node AS a, y.node AS b
        FROM entries x JOIN entries y ON x.shingle = y.shingle AND x.node != y.node
        GROUP BY x.node, y.node, x.size, y.size
        HAVING 100 * count(*) >= 75 * (x.size + y.size - count(*))
    ), {_COMPONENTS}
    SELECT node AS doc_id, len(shingles) AS n_shingles, component_id
    FROM nodes JOIN components USING (node)
"""

EMBEDDING_CLASSES = f"""
    WITH RECURSIVE nodes AS (
        SELECT vec_id AS node, embedding::DOUBLE[] AS vector FROM embeddings
    ), usable AS MATERIALIZED (
        SELECT * FROM nodes
        WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector)
            AND len([x FOR x IN vector IF x != 0]) > 0
    ), links AS (
        SELECT x.node AS a, y.node AS b
        FROM usable x JOIN usable y ON len(x.vector) = len(y.vector) AND x.node != y.node
        WHERE list_cosine_similarity(x.vector, y.vector) >= 0.95
    ), {_COMPONENTS}
    SELECT node AS vec_id, n_links, component_id, node = component_id AS kept FROM components
"""

REPEATED_PASSAGES = """
    WITH encoded AS (
        SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits FROM documents
    ), windows AS (
        SELECT doc_id, unnest(range(length(digits) // 2)) AS place,
            unnest([substr(digits, 2 * i + 1, 100) FOR i IN range(length(digits) // 2)]) AS content
        FROM encoded
    ), judged AS (
        SELECT *, length(content) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY content) AS seen
        FROM windows
    ), covered AS (
        SELECT *,
            bool_or(seen) OVER (in_text ROWS 49 PRECEDING) AS removed,
            bool_or(seen) OVER (in_text ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS continues
        FROM judged WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
    )
    SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed,
        count(*) FILTER (removed AND continues IS NOT TRUE) AS n_spans,
        sha256(unhex(coalesce(
            string_agg(left(content, 2), '' ORDER BY place) FILTER (NOT removed), ''
        ))) AS kept_sha256
    FROM encoded LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

# Embeddings with only finite values, quantized to integers so their products are exact as doubles.
_SCALED = """
    scaled AS MATERIALIZED (
        SELECT vec_id, label, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
        FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    )"""

NEAREST_VECTORS = f"""
    WITH {_SCALED}, scores AS (
        SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
        FROM scaled q JOIN scaled v ON q.vec_id != v.vec_id
        WHERE q.vec_id % 100 = 0
    )
    SELECT query_id,
        row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
        vec_id, score
    FROM scores QUALIFY rank <= 10
"""

# The ``_`` wildcard stands for zero or one letter. Words are one edit apart if they share a pattern
# that at least one of them produces by replacing a letter with the wildcard.
SPELLING_VARIANTS = r"""
    WITH RECURSIVE runs AS (
        SELECT unnest(regexp_extract_all(text, '[A-Za-z\x{C0}-\x{FF}]+')) AS run FROM documents
    ), words AS MATERIALIZED (
        SELECT translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word,
            count(*) AS n
        FROM runs WHERE length(run) >= 5 GROUP BY word HAVING n >= 3
    ), patterns AS MATERIALIZED (
        SELECT word, n, cut, unnest([
            left(word, i) || '_' || substr(word, i + 1 + cut)
            FOR i IN range(length(word) + 1 - cut)]) AS pattern
        FROM words, (VALUES (0), (1)) AS cuts(cut)
    ), near AS (
        SELECT DISTINCT a.word, b.word AS other, b.n AS other_n
        FROM patterns a JOIN patterns b USING (pattern)
        WHERE a.word != b.word AND a.cut + b.cut > 0
    ), formed AS MATERIALIZED (
        SELECT word, n, count(other) AS n_near,
            first(other ORDER BY other_n DESC, other) FILTER (other_n >= 2 * n) AS form,
            max(other_n) FILTER (other_n >= 2 * n) AS form_n
        FROM words LEFT JOIN near USING (word) GROUP BY word, n
    ), rooted(word, root) AS (
        SELECT word, word FROM formed WHERE form IS NULL
        UNION ALL SELECT formed.word, root FROM formed JOIN rooted ON form = rooted.word
    )
    SELECT word, form, root, n, n_near, form_n FROM formed JOIN rooted USING (word)
"""

_ASSIGNMENT = """
    assigned_{0} AS MATERIALIZED (
        SELECT vec_id, label, part, point, entry, (list_dot_product(point, point)
            - 2 * list_dot_product(point, centre) + list_dot_product(centre, centre)) AS error
        FROM parts JOIN books_{0} USING (part)
        QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY error, entry) = 1
    )"""

_MOVE = """
    books_{1} AS MATERIALIZED (
        SELECT part, entry, if(points IS NULL, centre, [
            floor(list_sum([point[i + 1] FOR point IN points]) / len(points))
            FOR i IN range(len(centre))]) AS centre
        FROM books_{0} LEFT JOIN (
            SELECT part, entry, list(point) AS points FROM assigned_{0} GROUP BY part, entry
        ) USING (part, entry)
    )"""

VECTOR_CODES = f"""
    WITH {_SCALED}, parts AS MATERIALIZED (
        SELECT vec_id, label, part,
            vector[part * len(vector) // 4 + 1 : (part + 1) * len(vector) // 4] AS point
        FROM scaled, range(4) AS places(part)
    ), books_0 AS MATERIALIZED (
        SELECT part, row_number() OVER (PARTITION BY part ORDER BY vec_id) - 1 AS entry,
            point AS centre
        FROM parts QUALIFY entry < 256
    ), {", ".join(f"{_ASSIGNMENT}, {_MOVE}".format(step, step + 1) for step in range(4))},
    {_ASSIGNMENT.format(4)}
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
        sum(error)::BIGINT AS error,
        (sum(sum(error)) OVER (PARTITION BY label))::BIGINT AS label_error,
        (SELECT sha256(string_agg(array_to_string(centre::BIGINT[], ','), ',' ORDER BY part, entry))
            FROM books_4) AS codebooks_sha256
    FROM assigned_4 GROUP BY vec_id, label
"""
