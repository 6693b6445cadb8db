WITH pieces AS (
    SELECT
        coalesce(lang, 'und') AS lang,
        unnest(regexp_split_to_array(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]'
        )) AS piece
    FROM documents
),
occurrences AS (
    SELECT lang, size,
           unnest([array_to_string(words[place:place + size - 1], ' ') FOR place IN range(1, len(words) - size + 2)])
               AS phrase
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words, unnest([1, 2, 3, 4]) AS size FROM pieces)
),
counts AS MATERIALIZED (
    SELECT lang, size, phrase, count(*) AS a FROM occurrences GROUP BY ALL
),
candidates AS MATERIALIZED (
    SELECT *, string_split(phrase, ' ') AS words FROM counts WHERE size >= 2 AND a >= 30
),
contained AS (
    SELECT lang, size, a, array_to_string(unnest([words[1:2], words[2:3], words[3:4], words[1:3], words[2:4]]), ' ') AS phrase
    FROM candidates
),
cuts AS (
    SELECT *, unnest(range(1, size)) AS cut
    FROM candidates
    WHERE NOT EXISTS (
        FROM contained longer
        WHERE longer.lang = candidates.lang AND longer.phrase = candidates.phrase AND longer.size > candidates.size
          AND 100 * longer.a >= 80 * candidates.a
    )
),
weakest AS (
    SELECT cuts.lang, cuts.phrase, cuts.a, head.a AS l, rest.a AS r,
           (2000000 * cuts.a::HUGEINT // (head.a + rest.a))::BIGINT AS score
    FROM cuts
    JOIN counts head ON head.lang = cuts.lang AND head.phrase = array_to_string(words[:cut], ' ')
    JOIN counts rest ON rest.lang = cuts.lang AND rest.phrase = array_to_string(words[cut + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM weakest JOIN (SELECT lang, sum(a)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
