"""DuckDB reference SQL for corpus query outputs not determined by hashing or a trained model."""

_LOWER_TEXT = """
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
"""
_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+')"

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE shingles AS (
        SELECT DISTINCT doc_id, array_to_string(words[place:place + 3], ' ') AS shingle
        FROM (SELECT doc_id, {_WORDS} AS words FROM documents),
             unnest(generate_series(1, greatest(len(words) - 3, least(len(words), 1)))) t(place)
    ),
    sizes AS (
        SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id)
        GROUP BY doc_id
    ),
    links AS (
        SELECT a, b
        FROM (
            SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
            FROM shingles x JOIN shingles y USING (shingle)
            GROUP BY ALL
        ) JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * shared >= 85 * (x.n + y.n - shared)
    ),
    reached AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION
        SELECT doc_id, b FROM reached JOIN links ON a = other
    )
    SELECT doc_id, n AS n_shingles, min(other) AS component_id
    FROM sizes JOIN reached USING (doc_id)
    GROUP BY ALL
"""

EXACT_DEDUP_DECISIONS = r"""
    SELECT doc_id,
           first(doc_id) OVER (PARTITION BY bare ORDER BY size DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY bare) AS group_size,
           doc_id = keep_id AS kept,
           sha256(bare) AS text_sha256
    FROM (
        SELECT doc_id, length(coalesce(text, '')) AS size,
               regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
        FROM documents
    )
"""

BASE_LICENCE_POSITIONS = rf"""
    WITH split AS (
        SELECT doc_id,
               regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM documents
    ),
    places AS (
        SELECT doc_id, place,
               CASE WHEN words[place + 1:place + 4] = ['under', 'the', 'mit', 'license'] THEN 'mit'
                    WHEN words[place + 1:place + 4] = ['apache', 'license', 'version', '2']
                        THEN 'apache-2'
                    WHEN words[place + 1:place + 3] = ['cc', 'by', 'nc'] THEN 'cc-by-nc'
               END AS label
        FROM split, unnest(range(len(words))) t(place)
    )
    SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base,
           min(place) AS first_word, max(place) AS last_word,
           coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM split LEFT JOIN (FROM places WHERE label IS NOT NULL) USING (doc_id)
    GROUP BY doc_id
"""

ARCHIVED_PAGES = """
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           if(payload_bytes >= 1000 AND page_id < newest, 'revisit', 'response') AS record_type,
           if(record_type = 'revisit', newest, NULL) AS refers_to
    FROM (
        SELECT page_id, coalesce(html, '') AS payload,
               max(page_id) OVER (PARTITION BY coalesce(html, '')) AS newest
        FROM pages
    )
"""
