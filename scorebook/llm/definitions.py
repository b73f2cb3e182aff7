"""Reference implementations of the source audit and infilling digests, as DuckDB SQL over ``documents``.

The queries are written for clarity, not speed. The tests compare the Spark results against them.
"""

SOURCE_DIVERGENCES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), words AS MATERIALIZED (
    SELECT document, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), counts AS MATERIALIZED (
    SELECT lang, source, term, coalesce(occurrences, 0)::HUGEINT AS n
    FROM sources
    JOIN (SELECT lang, term FROM words GROUP BY ALL HAVING count(DISTINCT document) >= 10) USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS occurrences FROM words GROUP BY ALL) USING (lang, source, term)
), shares AS MATERIALIZED (
    SELECT *, (1 + 1000000000 * (n + 2) // sum(n + 2) OVER (PARTITION BY lang, source))::BIGINT AS p FROM counts
), overall AS (
    SELECT lang, term, (1 + 1000000000 * (sum(n) + 2) // sum(sum(n) + 2) OVER (PARTITION BY lang))::BIGINT AS q
    FROM counts GROUP BY lang, term
), differences AS (
    SELECT lang, own.source, 'pair' AS part, other.source AS item, 0 AS f
    FROM sources AS own JOIN sources AS other USING (lang) WHERE own.source != other.source
    UNION ALL
    SELECT lang, own.source, 'pair', other.source, (own.p - other.p) * (own.p - other.p) // (own.p + other.p)
    FROM shares AS own JOIN shares AS other USING (lang, term) WHERE own.source != other.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q)
    FROM shares JOIN overall USING (lang, term) WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, sum(f)::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY sum(f) DESC, item))::INT AS rank
FROM differences
GROUP BY lang, source, part, item
QUALIFY part = 'pair' OR rank <= 10
"""

INFILLING_DIGESTS_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[A-Za-z]+|[^A-Za-z]') AS tokens,
           [('0x' || substr(sha256(concat('1:', doc_id)), place, 8))::BIGINT FOR place IN [1, 9, 17, 25]] AS draws
    FROM documents
), cut AS (
    SELECT *, len(tokens) AS n, list_sort([draws[1] % (n + 1), draws[2] % (n + 1)]) AS cuts,
           CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') OR draws[3] % 100 >= 90 THEN 'plain'
                WHEN draws[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
), parts AS (
    SELECT doc_id, whole, n, form,
           coalesce(array_to_string(tokens[1 : cuts[1]], ''), '') AS head,
           coalesce(array_to_string(tokens[cuts[1] + 1 : cuts[2]], ''), '') AS middle,
           coalesce(array_to_string(tokens[cuts[2] + 1 : n], ''), '') AS tail
    FROM cut
)
SELECT doc_id, n, form,
       if(form = 'plain', NULL, length(head)) AS prefix_chars, if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM parts
"""
