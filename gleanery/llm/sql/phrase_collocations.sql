WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS words
    FROM documents
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), counts AS (
    SELECT lang, phrase, count(*) AS f
    FROM (
        SELECT lang, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS phrase
        FROM pieces, range(1, 6) AS sizes(size)
    )
    GROUP BY ALL HAVING count(*) >= 100
), cuts AS (
    SELECT own.lang, own.phrase, own.f AS a, unnest(range(1, len(own.phrase))) AS k
    FROM counts AS own
    WHERE NOT EXISTS (
        SELECT 1 FROM counts AS longer
        WHERE longer.lang = own.lang AND longer.f >= own.f AND len(longer.phrase) > len(own.phrase)
            AND contains(
                ' ' || array_to_string(longer.phrase, ' ') || ' ', ' ' || array_to_string(own.phrase, ' ') || ' '
            )
    )
), weakest AS (
    SELECT cuts.lang, array_to_string(cuts.phrase, ' ') AS phrase, a, head.f AS l, tail.f AS r, n,
        (1000 * a::HUGEINT * n // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts
    JOIN totals ON totals.lang = cuts.lang
    JOIN counts AS head ON head.lang = cuts.lang AND head.phrase = cuts.phrase[:k]
    JOIN counts AS tail ON tail.lang = cuts.lang AND tail.phrase = cuts.phrase[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest
QUALIFY rank <= 2000
