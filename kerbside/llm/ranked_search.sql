-- The twenty documents that match each benchmark item best.
WITH doc AS (
    SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
),
sums AS (SELECT count(*) AS docs, sum(len(terms))::HUGEINT AS terms FROM doc WHERE len(terms) > 0),
held AS (SELECT doc_id, len(terms) AS n, unnest(terms) AS term FROM doc),
counted AS (SELECT doc_id, n, term, count(*) AS tf FROM held GROUP BY ALL),
weight AS (
    SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counted, sums GROUP BY term, docs
),
wanted AS (
    SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
),
scored AS (
    SELECT item_id, doc_id,
        sum(w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * docs) // sums.terms))))::BIGINT AS score
    FROM wanted JOIN counted USING (term) JOIN weight USING (term), sums
    GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scored WHERE score > 0
QUALIFY rank <= 20
