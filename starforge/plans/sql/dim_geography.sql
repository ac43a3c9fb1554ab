-- Distinct places of staged customers and vendors; NULL is a value of its own.
SELECT md5(concat_ws('-', coalesce(country_code, '_dbt_utils_surrogate_key_null_'),
                     coalesce(region_code, '_dbt_utils_surrogate_key_null_'),
                     coalesce(city, '_dbt_utils_surrogate_key_null_'))) AS geography_key,
       country_code, region_code, city
FROM (SELECT country_code, region_code, city FROM stg_customers
      UNION
      SELECT country_code, region_code, city FROM stg_vendors) g
