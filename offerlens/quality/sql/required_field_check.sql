-- Holds where every required column is present; SQL cannot name an absent one.
WITH nulls AS (
    UNPIVOT (
        SELECT 'observations' AS table_name, count(*) AS n_rows,
               count(*) - count(COLUMNS(* EXCLUDE (run_id, error_message, full_address,
                   price_product, service_fee, screenshot_path, loaded_at)))
        FROM observations
        UNION ALL BY NAME
        SELECT 'addresses' AS table_name, count(*) AS n_rows,
               count(*) - count(COLUMNS('^(address_id|city|zone|zone_type|full_address)$'))
        FROM addresses
        UNION ALL BY NAME
        SELECT 'products' AS table_name, count(*) AS n_rows,
               count(*) - count(COLUMNS(* EXCLUDE (pos, search_terms, notes)))
        FROM products
    ) ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME column_name VALUE n_null
)
SELECT table_name, column_name, true AS is_present, n_rows, n_null FROM nulls
