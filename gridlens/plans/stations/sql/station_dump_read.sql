WITH entries AS (
    SELECT file_id, unnest(range(json_array_length(document)::BIGINT))::INT AS position,
           unnest(json_extract(document, '$[*]')) AS e
    FROM station_responses
    WHERE verdict = 'ok'
)
SELECT file_id, position,
       CASE WHEN json_type(e, '$.ID') IN ('BIGINT', 'UBIGINT') THEN try_cast(e ->> '$.ID' AS BIGINT) END AS station_id,
       CASE WHEN json_type(e, '$.CountryCode') = 'VARCHAR' THEN e ->> '$.CountryCode' END AS country_code,
       CASE WHEN json_type(e, '$.AddressInfo.Title') = 'VARCHAR' THEN e ->> '$.AddressInfo.Title' END AS title,
       CASE WHEN json_type(e, '$.AddressInfo.AddressLine1') = 'VARCHAR'
            THEN e ->> '$.AddressInfo.AddressLine1' END AS address_line1,
       CASE WHEN json_type(e, '$.AddressInfo.Latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(e ->> '$.AddressInfo.Latitude' AS DOUBLE) END AS latitude,
       CASE WHEN json_type(e, '$.AddressInfo.Longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(e ->> '$.AddressInfo.Longitude' AS DOUBLE) END AS longitude
FROM entries
