-- Every benchmark item's 20 best documents by BM25 in whole numbers.
WITH occurrences AS (
    SELECT side, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT 'document' AS side, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)
), counted AS (
    SELECT side, id, term, count(*) AS tf FROM occurrences GROUP BY ALL
), postings AS (
    SELECT id AS doc_id, term, tf, count(*) OVER (PARTITION BY term) AS df, sum(tf) OVER (PARTITION BY id) AS n,
           count(DISTINCT id) OVER () AS all_documents, sum(tf) OVER () AS all_terms
    FROM counted WHERE side = 'document'
), scored AS (
    SELECT item.id AS item_id, doc_id, sum(
        item.tf * floor(1000 * ln((2 * all_documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * postings.tf // (1000 * postings.tf + 12 * (75 + 25 * n * all_documents // all_terms)))
    )::BIGINT AS score
    FROM counted AS item JOIN postings USING (term)
    WHERE item.side = 'item'
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scored WHERE score > 0
QUALIFY rank <= 20
