-- Final type-2 customer history: per customer and day the latest load, then a new version
-- whenever the tracked attributes differ from the previous day's (NULL equal to NULL).
WITH r AS (
    SELECT left(kunnr, 10) AS customer_id, erdat, left(name1, 100) AS customer_name,
           left(name2, 100) AS customer_name_2, left(land1, 3) AS country_code,
           left(regio, 3) AS region_code, left(ort01, 35) AS city, left(pstlz, 10) AS postal_code,
           left(stras, 60) AS street, left(ktokd, 4) AS account_group, left(brsch, 4) AS industry_code,
           left(spras, 2) AS language_key, _loaded_at
    FROM kna1 WHERE loevm = false AND erdat IS NOT NULL
),
d AS (
    SELECT * FROM (SELECT *, row_number() OVER (
        PARTITION BY customer_id, erdat
        ORDER BY _loaded_at DESC, customer_name DESC NULLS LAST, customer_name_2 DESC NULLS LAST,
                 country_code DESC NULLS LAST, region_code DESC NULLS LAST, city DESC NULLS LAST,
                 postal_code DESC NULLS LAST, street DESC NULLS LAST, account_group DESC NULLS LAST,
                 industry_code DESC NULLS LAST, language_key DESC NULLS LAST) AS rn FROM r) t
    WHERE rn = 1
),
f AS (
    SELECT *, lag(erdat) OVER w AS prev_erdat,
           (customer_name IS DISTINCT FROM lag(customer_name) OVER w
            OR customer_name_2 IS DISTINCT FROM lag(customer_name_2) OVER w
            OR country_code IS DISTINCT FROM lag(country_code) OVER w
            OR region_code IS DISTINCT FROM lag(region_code) OVER w
            OR city IS DISTINCT FROM lag(city) OVER w
            OR postal_code IS DISTINCT FROM lag(postal_code) OVER w
            OR street IS DISTINCT FROM lag(street) OVER w
            OR account_group IS DISTINCT FROM lag(account_group) OVER w
            OR industry_code IS DISTINCT FROM lag(industry_code) OVER w
            OR language_key IS DISTINCT FROM lag(language_key) OVER w) AS changed
    FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY erdat)
),
o AS (SELECT * FROM f WHERE prev_erdat IS NULL OR changed)
SELECT customer_id, CAST(row_number() OVER v AS INTEGER) AS version_number, erdat AS valid_from,
       coalesce(CAST(lead(erdat) OVER v - INTERVAL 1 DAY AS DATE), DATE '9999-12-31') AS valid_to,
       lead(erdat) OVER v IS NULL AS is_current,
       customer_name, customer_name_2, country_code, region_code, city, postal_code, street,
       account_group, industry_code, language_key
FROM o WINDOW v AS (PARTITION BY customer_id ORDER BY erdat)
