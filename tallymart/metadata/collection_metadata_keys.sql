WITH objects AS (
    SELECT entry_id, cmetadata FROM collection_entries
    WHERE CASE WHEN json_valid(cmetadata) THEN json_type(cmetadata) = 'OBJECT' END
),
members AS (
    SELECT member.key AS json_key, member.type AS stored_type
    FROM objects, json_each(cmetadata) AS member
    QUALIFY row_number() OVER (PARTITION BY entry_id, member.key ORDER BY member.id DESC) = 1
)
SELECT json_key,
       CASE WHEN stored_type = 'VARCHAR' THEN 'string'
            WHEN stored_type IN ('BOOLEAN', 'ARRAY', 'OBJECT', 'NULL') THEN lower(stored_type)
            ELSE 'number' END AS value_type,
       count(*) AS entry_count
FROM members
GROUP BY ALL
