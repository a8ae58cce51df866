SELECT lower(regexp_replace('bu_' || coalesce(business_unit, 'null'), '[^A-Za-z0-9_]', '_', 'g'))
           AS db_name,
       lower(regexp_replace(protocol_version, '[^A-Za-z0-9_]', '_', 'g')) AS table_name,
       count(*) AS row_count
FROM envelopes
WHERE reason IS NULL
GROUP BY ALL
