"""Brute-force DuckDB SQL reference queries for some of the corpus plans.

The queries read views named after the input tables. Tests compare plan output with their results.
"""

from string import ascii_lowercase, ascii_uppercase

from gaugeline.llm.quality_rules import STOP_WORDS

_STOP_WORD_FORMS = (*STOP_WORDS, *(word.capitalize() for word in STOP_WORDS))
_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

QUALITY_RULE_REPORT = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, {_WORDS_SQL} AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), repeats AS (
    SELECT doc_id, place
    FROM (SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
                 unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS phrase
          FROM texts)
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeat_words
    FROM repeats, range(3) AS steps(step) GROUP BY doc_id
), counts AS (
    SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines,
           length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(whole, '[^\pL\pM\x20\x09-\x0D]')) AS n_non_letters,
           len(regexp_extract_all(whole, '\p{{Lu}}')) AS n_capitals,
           len([w FOR w IN words IF w IN {_STOP_WORD_FORMS}]) AS n_stop_words,
           len(lines) - list_unique(lines)::BIGINT AS n_dup_lines,
           len([l FOR l IN lines IF regexp_matches(l, '^\s*[-*•‣◦]\s')]) AS n_bullet_lines,
           len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)[ \t\r]*$')]) AS n_ellipsis_lines,
           coalesce(repeat_words, 0) AS n_repeat_words
    FROM texts LEFT JOIN covered USING (doc_id)
), verdicts AS (
    SELECT *, concat_ws(',',
        if(n_words < 50, 'too_short', NULL),
        if(2 * n_repeat_words > n_words, 'repeated_phrases', NULL),
        if(word_chars NOT BETWEEN 3 * n_words AND 12 * n_words, 'word_length', NULL),
        if(10 * n_symbols > n_words, 'symbols', NULL),
        if(10 * n_non_letters > 4 * word_chars, 'non_letters', NULL),
        if(2 * n_capitals > word_chars, 'capitals', NULL),
        if(50 * n_stop_words < n_words, 'stop_words', NULL),
        if(2 * n_dup_lines > n_lines, 'repeated_lines', NULL),
        if(n_words < 3 * n_lines, 'short_lines', NULL),
        if(10 * n_bullet_lines > 9 * n_lines, 'bullet_lines', NULL),
        if(10 * n_ellipsis_lines > 3 * n_lines, 'ellipsis_lines', NULL)) AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       failed_rules = '' AS kept, failed_rules
FROM verdicts
"""

REPEATED_PASSAGE_REPORT = f"""
WITH texts AS (
    SELECT doc_id, {_WORDS_SQL} AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word,
           unnest([array_to_string(words[i:i + 49], ' ') FOR i IN range(1, len(words) - 48)]) AS run
    FROM texts
), judged AS (
    SELECT doc_id, place, word,
           run IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY run) AS starts_repeat
    FROM placed
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT * FROM judged
          QUALIFY NOT bool_or(starts_repeat)
                  OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS levels
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.levels, v.levels)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, {_WORDS_SQL} AS words
    FROM (SELECT doc_id, translate(text, '{ascii_uppercase}', '{ascii_lowercase}') AS text
          FROM documents)
), sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i:i + 4], ' ')
        FOR i IN range(1, greatest(len(words) - 3, least(len(words) + 1, 2)))]) AS shingles
    FROM texts
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM members a JOIN members b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(other) FROM reached WHERE doc_id = sets.doc_id) AS component_id
FROM sets
"""

EXACT_DUPLICATE_REPORT = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first(doc_id) OVER (PARTITION BY text_sha256 ORDER BY size DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size, doc_id = keep_id AS kept, text_sha256
FROM texts
"""
