-- Each document without the lines under a later occurrence of three consecutive filled lines.
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
),
filled AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(13)) AS content
    FROM lines
    WHERE content <> ''
),
passages AS (
    SELECT doc_id, number AS first_line, lead(number, 2) OVER down AS last_line,
        [content, lead(content) OVER down, lead(content, 2) OVER down] AS passage
    FROM filled
    WINDOW down AS (PARTITION BY doc_id ORDER BY number)
),
repeats AS (
    SELECT doc_id, first_line, last_line
    FROM passages
    WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, first_line) > 1
),
covered AS (
    SELECT DISTINCT doc_id, unnest(range(first_line, last_line + 1)) AS number, true AS removed
    FROM repeats
),
spans AS (
    SELECT doc_id, list(span ORDER BY span) AS spans
    FROM (
        SELECT doc_id, {'start': min(number)::INT - 1, 'end': max(number)::INT} AS span
        FROM (
            SELECT *, number - row_number() OVER (PARTITION BY doc_id ORDER BY number) AS run
            FROM covered
        )
        GROUP BY doc_id, run
    )
    GROUP BY doc_id
)
SELECT doc_id,
    CASE WHEN count(line) > 0 THEN
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (removed IS NULL), '')
    END AS text,
    count(line) AS n_lines, count(removed) AS n_removed,
    coalesce(any_value(spans), []) AS removed_spans
FROM documents
LEFT JOIN lines USING (doc_id)
LEFT JOIN covered USING (doc_id, number)
LEFT JOIN spans USING (doc_id)
GROUP BY doc_id
