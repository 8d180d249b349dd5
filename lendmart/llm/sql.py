"""DuckDB reference implementations of the corpus queries expressible in plain SQL, used for cross-checking."""

WORD_CTES = r"""
texts AS (SELECT doc_id, source, coalesce(text, '') AS text,
                 regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
          FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
lines AS (SELECT doc_id, source, line, place, regexp_matches(line, '[^\x20\x09-\x0D]') AS has_word
          FROM (SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
                       generate_subscripts(string_split(text, chr(10)), 1) AS place
                FROM texts))
"""

TEXTS_WITHOUT_BOILERPLATE = f"""WITH {WORD_CTES},
bare AS (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content FROM lines),
judged AS (SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, content) AS pages,
                  has_word AND pages >= 3 AND pages / count(DISTINCT doc_id) OVER (PARTITION BY source) > 0.02
                    AS dropped
           FROM bare)
SELECT doc_id, source, count(*) FILTER (has_word) AS n_lines, count(*) FILTER (dropped) AS n_dropped_lines,
       coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS text
FROM judged GROUP BY doc_id, source
"""

WORDS_OUTSIDE_REPEATS = f"""WITH {WORD_CTES},
windows AS (SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase FROM words
            WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
            QUALIFY count(*) OVER ahead = 35),
removed AS (SELECT DISTINCT doc_id, place + unnest(range(35)) AS place, true AS gone
            FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY phrase) > 1))
SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN removed USING (doc_id, place) GROUP BY doc_id
"""

TEXT_METRICS = f"""WITH {WORD_CTES},
triples AS (SELECT doc_id, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS phrase
            FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (SELECT doc_id, place + unnest([0, 1, 2]) AS place
             FROM (FROM triples QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1))
SELECT doc_id, len(words) AS n_words,
       (SELECT coalesce(sum(length(word)), 0)::BIGINT FROM words w WHERE w.doc_id = t.doc_id) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       (SELECT count(*) - count(DISTINCT line) FROM lines l WHERE l.doc_id = t.doc_id AND has_word) AS n_dup_lines,
       (SELECT count(DISTINCT place) FROM repeated r WHERE r.doc_id = t.doc_id) AS n_repeat_words
FROM texts t
"""
