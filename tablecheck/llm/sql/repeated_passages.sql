WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), passages AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - 49)) AS start,
        unnest([array_to_string(words[n:n + 49], ' ') FOR n IN generate_series(1, len(words) - 49)]) AS passage
    FROM split
), repeated AS (
    SELECT doc_id, start FROM passages QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), removed AS (
    SELECT DISTINCT doc_id, unnest(generate_series(start, start + 49)) AS place, true AS gone FROM repeated
)
SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN numbered USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
