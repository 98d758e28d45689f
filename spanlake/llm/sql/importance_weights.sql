-- Every document's importance weight towards the benchmark, on single words, and the tenth of them that is drawn.
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
    FROM (SELECT doc_id, text FROM documents UNION ALL SELECT NULL, text FROM benchmark)
), bits AS (
    SELECT word, flatten([[('0x' || byte)::BIGINT >> place & 1 FOR place IN range(8)]
                          FOR byte IN regexp_extract_all(hex(word), '..')]) AS bits
    FROM (SELECT DISTINCT word FROM words)
), hashed AS (
    -- CRC-32, bit by bit.
    SELECT word, xor(4294967295, list_reduce(
        [4294967295] || bits, lambda crc, bit: xor(crc >> 1, xor(crc & 1, bit) * 3988292384))) % 10000 AS bucket
    FROM bits
), buckets AS (
    SELECT bucket, count(doc_id)::DOUBLE AS s, (count(*) - count(doc_id))::DOUBLE AS t
    FROM words JOIN hashed USING (word) GROUP BY bucket
), gains AS (
    SELECT bucket,
           floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000))))::BIGINT AS gain
    FROM buckets
), weighed AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight
    FROM documents LEFT JOIN (words JOIN hashed USING (word) JOIN gains USING (bucket)) USING (doc_id)
    GROUP BY doc_id
), scored AS (
    SELECT *, n_features >= 20 AS eligible, weight + floor(-1000 * ln(-ln(
        (('0x' || sha256('2024:' || doc_id)[:8])::BIGINT::DOUBLE + 0.5) / 4294967296)))::BIGINT AS score
    FROM weighed
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY eligible ORDER BY score DESC, doc_id) AS place,
           count(*) OVER (PARTITION BY eligible) AS rivals
    FROM scored
)
SELECT doc_id, n_features, weight, score, CASE WHEN eligible AND place <= 10 * rivals // 100 THEN place END AS rank
FROM ranked
