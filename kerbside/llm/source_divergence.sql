-- Distances between the sources of each language, and the ten terms that each source overuses most.
WITH doc AS (
    SELECT row_number() OVER () AS doc, ifnull(lang, '') AS lang, ifnull(source, '') AS source,
        regexp_extract_all(translate(ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
),
word AS (SELECT doc, lang, source, unnest(terms) AS term FROM doc),
kept AS (SELECT lang, term, count(*)::HUGEINT AS uses FROM word GROUP BY ALL HAVING count(DISTINCT doc) >= 10),
size AS (SELECT lang, count(*) AS terms, sum(uses) AS total FROM kept GROUP BY lang),
uses AS (SELECT lang, source, term, count(*)::HUGEINT AS uses FROM word SEMI JOIN kept USING (lang, term) GROUP BY ALL),
groups AS (SELECT DISTINCT lang, source FROM doc),
totals AS (SELECT lang, source, sum(uses) AS total FROM uses GROUP BY ALL),
p AS (
    SELECT g.lang, g.source, k.term, ifnull(u.uses, 0) AS uses,
        1 + (1000000000 * (ifnull(u.uses, 0) + 2)) // (ifnull(t.total, 0) + 2 * size.terms) AS p,
        1 + (1000000000 * (k.uses + 2)) // (size.total + 2 * size.terms) AS q
    FROM groups g JOIN kept k USING (lang) JOIN size USING (lang)
    LEFT JOIN uses u ON u.lang = g.lang AND u.source = g.source AND u.term = k.term
    LEFT JOIN totals t ON t.lang = g.lang AND t.source = g.source
),
distance AS (
    SELECT a.lang, a.source, b.source AS item, sum(((a.p - b.p) * (a.p - b.p)) // (a.p + b.p)) AS value
    FROM p a JOIN p b ON a.lang = b.lang AND a.term = b.term AND a.source != b.source
    GROUP BY ALL
),
found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, ifnull(value, 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source != b.source
    LEFT JOIN distance d ON d.lang = a.lang AND d.source = a.source AND d.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, ((p - q) * (p - q)) // (p + q) FROM p WHERE uses > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM found
QUALIFY part = 'pair' OR rank <= 10
