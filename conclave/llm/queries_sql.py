"""DuckDB reference queries for the parts of the query results that can be expressed in SQL."""

_WORDS_SQL = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')".format
_LOWER_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')".format
)
_TEXT_SQL = "coalesce(text, '')"

TEXT_MEASUREMENTS = rf"""
WITH split AS (
    SELECT doc_id, {_TEXT_SQL} AS text, {_WORDS_SQL(_TEXT_SQL)} AS words,
           [line FOR line IN string_split({_TEXT_SQL}, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, start, count(*) OVER (PARTITION BY doc_id, words[start:start + 7]) AS uses
    FROM (SELECT doc_id, words, unnest(range(1, len(words) - 6)) AS start FROM split)),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS covered
    FROM (SELECT doc_id, unnest(range(start, start + 8)) AS place FROM windows WHERE uses > 1) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)"""

UNIGRAM_SCORES_SQL = f"""
WITH RECURSIVE register(doc_id, done, crc) AS (
    SELECT doc_id, 0, 4294967295 FROM documents
    UNION ALL
    SELECT doc_id, done + 1,
           xor(crc >> 1, (xor(crc, ascii((doc_id::varchar)[done // 8 + 1]) >> (done % 8)) & 1) * 3988292384)
    FROM register WHERE done < 8 * length(doc_id::varchar)),
sides AS (
    SELECT doc_id, xor(max_by(crc, done), 4294967295) % 7 = 2 AS held_out FROM register GROUP BY doc_id),
tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_WORDS_SQL(_LOWER_SQL(_TEXT_SQL))}, ' ')) AS token
    FROM documents JOIN sides USING (doc_id)),
counts AS (SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT sum(uses)::bigint AS train_tokens, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known, train_tokens,
       sum(log10((coalesce(uses, 0) + 1) / (train_tokens + kinds + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, train_tokens"""

LISTED_PAGES_SQL = f"""
WITH parts AS (
    SELECT page_id, {_LOWER_SQL("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
sites(site, prefix) AS (VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/'))
SELECT page_id, host, path, max_by(site || prefix, length(site || prefix)) AS rule
FROM parts LEFT JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
GROUP BY page_id, host, path"""

SHINGLE_COMPONENTS_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, words[start:start + 2] AS shingle
    FROM (SELECT doc_id, words, unnest(range(1, greatest(len(words) - 1, 2))) AS start
          FROM (SELECT doc_id, {_WORDS_SQL(_LOWER_SQL(_TEXT_SQL))} AS words FROM documents) WHERE len(words) > 0)),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id GROUP BY ALL),
links AS (
    SELECT shared.doc_id, other_id
    FROM shared JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * common >= 90 * (a.n_shingles + b.n_shingles - common)),
reached(doc_id, root) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT other_id, root FROM reached JOIN links USING (doc_id))
SELECT doc_id, n_shingles, min(root) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles"""

SECRET_COUNTS_SQL = f"""
SELECT doc_id,
       len([value FOR value IN regexp_extract_all({_LOWER_SQL(_TEXT_SQL)},
            '(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([a-z0-9+/_.=-]+)', 2)
            IF length(value) >= 8]) AS n_assign,
       len([run FOR run IN regexp_extract_all({_TEXT_SQL}, 'AKIA[A-Z0-9]+') IF length(run) >= 16]) AS n_access,
       len([run FOR run IN regexp_extract_all({_TEXT_SQL}, '[0-9a-f]+') IF length(run) >= 32]) AS n_hex
FROM documents"""
