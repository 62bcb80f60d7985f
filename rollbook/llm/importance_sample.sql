WITH texts AS (
    SELECT doc_id, text, false AS is_target FROM documents
    UNION ALL
    SELECT NULL, text, true FROM benchmark
), words AS (
    SELECT doc_id, is_target, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    )) AS word
    FROM texts
), buckets AS (
    SELECT word, {{crc32_of_word}} % 10000 AS bucket FROM (SELECT DISTINCT word FROM words)
), counts AS (
    SELECT bucket, count_if(NOT is_target)::DOUBLE AS s, count_if(is_target)::DOUBLE AS t
    FROM words JOIN buckets USING (word)
    GROUP BY bucket
), gains AS (
    SELECT bucket, floor(1000 * ln(
        (t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000))
    ))::BIGINT AS gain
    FROM counts
), weights AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight
    FROM documents
    LEFT JOIN (words JOIN buckets USING (word) JOIN gains USING (bucket)) USING (doc_id)
    GROUP BY doc_id
), scores AS (
    SELECT *, weight + floor(-1000 * ln(-ln(
        (('0x' || left(sha256('2024:' || doc_id), 8))::BIGINT::DOUBLE + 0.5) / 4294967296
    )))::BIGINT AS score
    FROM weights
), drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank
    FROM scores
    WHERE n_features >= 20
    QUALIFY rank <= 10 * count(*) OVER () // 100
)
SELECT doc_id, n_features, weight, score, rank FROM scores LEFT JOIN drawn USING (doc_id)
