-- The available observations with their derived figures; repeated rows count once.
SELECT DISTINCT * FROM {{valid_records}}
