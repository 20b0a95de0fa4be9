WITH
{{facts}}
SELECT year,
       month,
       count(*) AS flights,
       count(*) FILTER (leaves) AS from_scope,
       count(*) FILTER (enters) AS to_scope,
       count(*) FILTER (leaves AND enters) AS both_ends,
       count(*) FILTER (in_scope) AS either_end,
       100 * either_end / count(*) AS either_pct,
       count(*) FILTER (
           NOT in_scope AND (regexp_full_match(origin, ' *([Jj][Ff][Kk]|[Ll][Gg][Aa]|[Ee][Ww][Rr]) *')
                             OR regexp_full_match(dest, ' *([Jj][Ff][Kk]|[Ll][Gg][Aa]|[Ee][Ww][Rr]) *'))
       ) AS near_misses
FROM facts
GROUP BY year, month
