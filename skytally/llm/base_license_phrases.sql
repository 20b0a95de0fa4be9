-- The columns of license_notices that concern the three base phrases.
WITH
texts AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM documents
),
phrases(phrase, label) AS (
    VALUES (['cc', 'by'], 'cc-by'),
           (['general', 'public', 'license'], 'gpl'),
           (['all', 'rights', 'reserved'], 'reserved')
),
numbered AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts),
onward AS (
    SELECT doc_id, place, [word, lead(word) OVER in_text, lead(word, 2) OVER in_text] AS words
    FROM numbered
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
),
places AS (
    SELECT doc_id, place, label FROM onward JOIN phrases ON words[1] = phrase[1] AND words[:len(phrase)] = phrase
)
SELECT doc_id,
       len(words) AS n_words,
       count(place) AS n_base,
       min(place) AS first_word,
       max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id)
GROUP BY ALL
