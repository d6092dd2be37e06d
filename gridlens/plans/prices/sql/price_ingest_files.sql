WITH fields AS (
    SELECT *, trim(split_part(line, ';', 1), ' ') AS time_text, trim(split_part(line, ';', 2), ' ') AS value_text
    FROM text_lines
    WHERE file_kind = 'price_csv' AND area_id IS NOT NULL AND number > 1
)
SELECT area_id, try_cast(time_text AS TIMESTAMPTZ) AS ts,
       CASE WHEN regexp_full_match(value_text, '-?\d+(,\d+)?')
            THEN try_cast(replace(value_text, ',', '.') AS DOUBLE) END AS price_eur_mwh,
       file_id
FROM fields
WHERE regexp_full_match(time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d[+-]\d\d:[0-5]\d') AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY area_id, ts ORDER BY file_id DESC, number DESC) = 1
