-- Most frequent type of every word of each kind of event (signature, indexed fields, data length).
WITH l AS (SELECT DISTINCT * EXCLUDE (ingested_at) FROM logs WHERE topic0 IS NOT NULL),
kinds AS (
    SELECT topic0, list_filter([hex(topic1), hex(topic2), hex(topic3)], lambda t: t IS NOT NULL) AS t, octet_length(data) AS data_length, hex(data) AS h FROM l
), words AS (
    SELECT topic0, len(t) AS topics, data_length, unnest(generate_series(1, len(t) + data_length // 32)) AS position,
           unnest(t || list_transform(generate_series(1, data_length // 32), lambda i: h[64 * (i - 1) + 1 : 64 * i])) AS w
    FROM kinds
), typed AS (
    SELECT topic0, topics, data_length, position, CASE
        WHEN regexp_full_match(w, '0{63}[01]') THEN 0
        WHEN w <= lpad(format('{:X}', 999999999999999999), 64, '0') THEN 1
        WHEN regexp_full_match(w, '([2-6][0-9A-F]|7[0-9A-E])*(00)*') THEN 2
        WHEN w[:24] = repeat('0', 24) THEN 3 ELSE 4 END AS type, count(*) AS n
    FROM words GROUP BY ALL
)
SELECT topic0, topics, data_length, position, ['bool', 'int', 'string', 'address', 'bytes32'][max_by(type, (n, -type)) + 1] AS data_type,
       max(n) / sum(n) AS share, sum(n) AS logs
FROM typed GROUP BY topic0, topics, data_length, position
