WITH kept AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS whole, len(embedding) // 16 AS width
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), cells AS (
    SELECT vec_id, i // width AS part, i % width AS place, whole[i + 1] AS x
    FROM (SELECT *, unnest(range(len(whole))) AS i FROM kept)
), books0 AS (
    SELECT part, dense_rank() OVER (ORDER BY vec_id) - 1 AS entry, place, x AS y FROM cells QUALIFY entry < 64
), nearest0 AS (
    SELECT vec_id, part, entry, sum((x - y) * (x - y)) AS error FROM cells JOIN books0 USING (part, place)
    GROUP BY vec_id, part, entry QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY error, entry) = 1
), books1 AS (
    SELECT part, entry, place, coalesce(floor(sum(x) / count(x))::BIGINT, y) AS y
    FROM books0 LEFT JOIN (cells JOIN nearest0 USING (vec_id, part)) USING (part, entry, place)
    GROUP BY part, entry, place, books0.y
), nearest1 AS (
    SELECT vec_id, part, entry, sum((x - y) * (x - y)) AS error FROM cells JOIN books1 USING (part, place)
    GROUP BY vec_id, part, entry QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY error, entry) = 1
), books2 AS (
    SELECT part, entry, place, coalesce(floor(sum(x) / count(x))::BIGINT, y) AS y
    FROM books1 LEFT JOIN (cells JOIN nearest1 USING (vec_id, part)) USING (part, entry, place)
    GROUP BY part, entry, place, books1.y
), nearest2 AS (
    SELECT vec_id, part, entry, sum((x - y) * (x - y)) AS error FROM cells JOIN books2 USING (part, place)
    GROUP BY vec_id, part, entry QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY error, entry) = 1
), coded AS (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(error)::BIGINT AS error
    FROM nearest2 GROUP BY vec_id
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(string_agg(y, ',' ORDER BY part, entry, place)) FROM books2) AS codebooks_sha256
FROM coded JOIN kept USING (vec_id)
