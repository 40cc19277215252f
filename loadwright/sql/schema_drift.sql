WITH e AS (
  SELECT DISTINCT ON (contract_name, column_name) contract_name, target_table, column_name, nullable,
         CASE lower(logical_type) WHEN 'string' THEN 'nvarchar' WHEN 'int' THEN 'int' WHEN 'float' THEN 'float'
              WHEN 'date' THEN 'date' WHEN 'datetime' THEN 'datetime' ELSE 'nvarchar' END AS expected_type
  FROM contract_columns WHERE role IN ('key', 'attribute', 'measure')
),
cat AS (SELECT DISTINCT ON (table_schema, table_name, column_name) * FROM catalog_columns WHERE table_schema IN ('stg', 'dbo')),
tables AS (SELECT DISTINCT table_schema, table_name FROM cat),
checks AS (
  SELECT e.contract_name, t.table_schema, e.column_name,
         CASE WHEN c.column_name IS NULL THEN 'missing'
              WHEN lower(c.data_type) <> e.expected_type THEN 'type'
              WHEN c.is_nullable IS DISTINCT FROM CASE WHEN e.nullable THEN 'YES' ELSE 'NO' END THEN 'nullability'
         END AS finding
  FROM e JOIN tables t ON t.table_name = e.target_table
  LEFT JOIN cat c ON c.table_schema = t.table_schema AND c.table_name = t.table_name AND c.column_name = e.column_name
)
SELECT * FROM checks WHERE finding IS NOT NULL
