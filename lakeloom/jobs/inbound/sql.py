"""DuckDB reference query used by tests to verify inbound file readiness."""

READINESS_SQL = r"""
WITH entities(entity, extension) AS (
    VALUES ('flow', 'csv'), ('stock', 'txt'), ('equipment', 'json'), ('member', 'xml'), ('hospital', 'xlsx'),
           ('academy', 'zip'), ('account', 'csv'), ('opportunity', 'csv')
), expected AS (
    SELECT *, unnest(range(20240924, 20240931))::varchar AS file_date FROM entities
), counted AS (
    SELECT entity, file_date, count(file_path) AS data_files,
           count(file_path) FILTER (
               entity NOT IN ('flow', 'stock')
               OR regexp_replace(file_path, '\w+$', 'ok') IN (SELECT file_path FROM inbound_files)) AS ready_files
    FROM expected LEFT JOIN inbound_files
      ON regexp_replace(file_path, '^([a-z/]+_)\d+_(\d+\.)', '\1\2')
         = format('inbound/{0}/{0}_{1}.{2}', entity, file_date, extension)
    GROUP BY ALL
)
SELECT *, CASE WHEN ready_files > 0 THEN 'ready' WHEN data_files > 0 THEN 'waiting' ELSE 'missing' END AS state
FROM counted
"""
