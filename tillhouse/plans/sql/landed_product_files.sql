-- Each JSON file's elements, or null if it is malformed. Invalid UTF-8 is replaced in the escaped
-- form of the bytes, where an empty pair of markers is left in place of each broken sequence.
WITH marked AS (
    SELECT file_name, regexp_replace(
        content::VARCHAR,
        '(\\x[CD].\\x[89AB].|\\xE.(?:\\x[89AB].){2}|\\xF[0-4](?:\\x[89AB].){3})'
            || '|\\x(?:E.|F[0-4])(?:\\x[89AB].)+|\\x[89A-F].',
        chr(1) || '\1' || chr(2),
        'g'
    ) AS escaped
    FROM landing_product
), texts AS (
    SELECT file_name, decode(
        translate(replace(escaped, chr(1) || chr(2), '\xEF\xBF\xBD'), chr(1) || chr(2), '')::BLOB
    ) AS text
    FROM marked
)
SELECT
    file_name,
    CASE json_type(document)
        WHEN 'ARRAY' THEN json_extract(document, '$[*]')
        WHEN 'OBJECT' THEN [document]
    END AS elements
FROM (SELECT file_name, try_cast(text AS JSON) AS document FROM texts)
