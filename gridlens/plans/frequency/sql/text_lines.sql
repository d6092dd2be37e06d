-- The non-empty lines of the text files, numbered from 1. Casting bytes to text spells line ends as \x0A.
WITH split AS (
    SELECT * EXCLUDE (file_bytes),
           list_filter(string_split(replace(file_bytes::VARCHAR, '\x0D\x0A', '\x0A'), '\x0A'),
                       lambda l: l <> '') AS lines
    FROM landing_files
    WHERE file_kind IN ('frequency_raw', 'frequency_csv', 'price_csv')
)
SELECT * EXCLUDE (lines), len(lines) AS n_lines, unnest(lines) AS line, generate_subscripts(lines, 1) AS number
FROM split
