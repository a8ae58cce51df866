-- Every event record decoded, with the reason to reject it.
SELECT *,
       doc ->> 'businessUnit' AS business_unit,
       doc ->> 'protocolName' AS protocol_name,
       doc ->> 'version' AS version,
       coalesce(protocol_name, 'null') || '_v' || coalesce(version, 'null') AS protocol_version,
       coalesce(business_unit, 'null') || '_' || protocol_version AS out_topic,
       doc ->> 'keys' AS key_list,
       doc ->> 'data' AS value_list,
       CASE WHEN key_list = '' THEN [] ELSE string_split(key_list, ',') END AS names,
       CASE WHEN value_list = '' THEN [] ELSE string_split(value_list, chr(9)) END AS items,
       CASE WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'blank'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
            WHEN names IS NULL OR items IS NULL THEN 'missing_member'
            WHEN len(names) > len(items) THEN 'too_few_values' END AS reason
FROM (SELECT *, TRY_CAST(body AS JSON) AS doc FROM event_envelopes)
