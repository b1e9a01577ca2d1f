-- The description that applies to each table and column.
SELECT DISTINCT ON (table_name, column_name) table_name, column_name, description
FROM column_notes
WHERE replace(description, ' ', '') <> ''
ORDER BY revised_on DESC NULLS LAST, note_id DESC
