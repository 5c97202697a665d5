-- The non-blank values in the column "text" of the enclosing statement's "texts", folded.
SELECT DISTINCT text, trim(regexp_replace(lower(text), '[^\pL\pN]+', ' ', 'g'), ' ') AS folded
FROM texts
WHERE NOT list_contains(${null_tokens}, text) AND trim(text, ' ') NOT IN ('', '-0-')
