WITH texts AS (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang,
           coalesce(source, '') AS source, coalesce(text, '') AS text
    FROM documents
), occurrences AS (
    SELECT document, lang, source,
           unnest(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), kept AS (
    SELECT lang, term,
           1 + 1000000000::HUGEINT * (count(*) + 1) // sum(count(*) + 1) OVER (PARTITION BY lang)
               AS q
    FROM occurrences
    GROUP BY lang, term
    HAVING count(DISTINCT document) >= 3
), frequencies AS (
    SELECT lang, source, term, q, count(document) AS n,
           1 + 1000000000::HUGEINT * (n + 1) // sum(n + 1) OVER (PARTITION BY lang, source) AS p
    FROM (SELECT DISTINCT lang, source FROM texts)
    LEFT JOIN kept USING (lang)
    LEFT JOIN occurrences USING (lang, source, term)
    GROUP BY lang, source, term, q
), findings AS (
    SELECT own.lang, own.source, 'pair' AS part, other.source AS item,
           sum((own.p - other.p) * (own.p - other.p) // other.p) AS value
    FROM frequencies own
    JOIN frequencies other ON own.lang = other.lang AND own.term IS NOT DISTINCT FROM other.term
    WHERE own.source <> other.source
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM frequencies WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM findings
QUALIFY part = 'pair' OR rank <= 200
