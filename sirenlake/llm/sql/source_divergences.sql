-- Every kept term's share in every source and language, and the distances between those shares.
WITH texts AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS lowered
    FROM documents
), occurrences AS (
    SELECT doc, lang, source,
           unnest(regexp_extract_all(lowered, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), vocabulary AS (
    SELECT lang, term,
           1 + 1000000000 * (count(*) + 2)::HUGEINT // sum(count(*) + 2) OVER (PARTITION BY lang)
               AS q
    FROM occurrences
    GROUP BY lang, term
    HAVING count(DISTINCT doc) >= 10
), shares AS (
    SELECT lang, source, term, q, count(doc) AS uses,
           1 + 1000000000 * (count(doc) + 2)::HUGEINT
               // sum(count(doc) + 2) OVER (PARTITION BY lang, source) AS p
    FROM (SELECT DISTINCT lang, source FROM texts)
    LEFT JOIN vocabulary USING (lang)
    LEFT JOIN occurrences USING (lang, source, term)
    GROUP BY lang, source, term, q
), valued AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
           sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a
    JOIN shares b ON a.lang = b.lang AND a.term IS NOT DISTINCT FROM b.term AND a.source <> b.source
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q)
    FROM shares WHERE uses > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM valued
QUALIFY part = 'pair' OR rank <= 10
