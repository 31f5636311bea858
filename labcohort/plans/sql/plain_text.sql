-- Comments without markup. A text is cut into pieces that each begin at a brace; a header group
-- reaches from its opening piece to the first later closing brace that leaves its depth.
WITH pieces AS (
    SELECT long_text_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
    FROM (SELECT long_text_id, regexp_extract_all(long_text, '\}|\{[^{}]*|[^{}]+') AS parts
          FROM text_store WHERE starts_with(long_text, '{\rtf'))
), nested AS (
    SELECT *, sum(starts_with(piece, '{')::INT - (piece = '}')::INT)
                  OVER (PARTITION BY long_text_id ORDER BY place) AS depth
    FROM pieces
), headers AS (
    SELECT o.long_text_id, o.place AS opens, min(c.place) AS closes
    FROM nested o
    LEFT JOIN nested c ON c.long_text_id = o.long_text_id AND c.place > o.place AND c.depth < o.depth
    WHERE regexp_matches(o.piece, '^\{\\(fonttbl|colortbl|stylesheet|info|\*)')
    GROUP BY ALL
), bodies AS (
    SELECT long_text_id, string_agg(piece, '' ORDER BY place) AS body
    FROM pieces p
    WHERE NOT EXISTS (SELECT 1 FROM headers h WHERE h.long_text_id = p.long_text_id
                      AND place >= opens AND (closes IS NULL OR place <= closes))
    GROUP BY long_text_id
)
SELECT long_text_id,
       nullif(coalesce(
           trim(translate(regexp_replace(body, '\\[A-Za-z]+(-?[0-9]+)? ?', '', 'g'), '{}', ''),
                ' ' || chr(9) || chr(10) || chr(13)),
           long_text), '') AS note
FROM text_store
LEFT JOIN bodies USING (long_text_id)
