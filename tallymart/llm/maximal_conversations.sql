WITH turns AS (
    SELECT *, row_number() OVER (
               PARTITION BY conv_id ORDER BY turn NULLS FIRST, role, sha256(text)) AS position
    FROM (SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role,
                 coalesce(text, '') AS text
          FROM conversations WHERE conv_id IS NOT NULL)
), histories AS (
    SELECT min(conv_id) AS conv_id, history
    FROM (SELECT conv_id, string_agg(md5(role) || md5(text), '' ORDER BY position) AS history
          FROM turns GROUP BY conv_id)
    GROUP BY history
), maximal AS (
    SELECT conv_id FROM histories AS shorter
    WHERE NOT EXISTS (
        SELECT 1 FROM histories AS longer
        WHERE longer.history[:64] = shorter.history[:64] AND longer.conv_id <> shorter.conv_id
          AND starts_with(longer.history, shorter.history))
), rendered AS (
    SELECT *, (position - 1) // 1000 AS part,
           text || '<|im_end|>' || chr(10) AS message,
           '<|im_start|>' || role || chr(10) || message AS whole
    FROM turns JOIN maximal USING (conv_id)
), placed AS (
    SELECT *, sum(length(whole)) OVER (PARTITION BY conv_id, part ORDER BY position) AS span_end
    FROM rendered
)
SELECT conv_id, part, count(*) AS n_turns, string_agg(whole, '' ORDER BY position) AS text,
       coalesce(string_agg(concat(span_end - length(message), ':', span_end), ',' ORDER BY position)
                FILTER (role = 'assistant'), '') AS trained_spans
FROM placed GROUP BY conv_id, part
