WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
           xor(4294967295, list_reduce(
               [ord(digit)::BIGINT FOR digit IN split(doc_id::VARCHAR, '')],
               lambda crc, byte: list_reduce(
                   range(8), lambda bits, step: xor(bits >> 1, (bits & 1) * 3988292384),
                   xor(crc, byte)),
               4294967295)) % 5 = 1 AS held_out
    FROM documents
), tokens AS (
    SELECT doc_id, held_out,
           unnest(list_append(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM texts
), counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known,
       (SELECT coalesce(sum(n), 0) FROM counts)::BIGINT AS train_tokens,
       sum(log10((coalesce(n, 0) + 0.5)
                 / (SELECT coalesce(sum(n), 0) + 0.5 * (count(*) + 1) FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
