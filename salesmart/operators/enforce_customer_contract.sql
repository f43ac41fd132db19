, lengths AS (
    SELECT 'region' AS column_name, count_if(length(region) > 25) AS n FROM dim_customers
    UNION ALL SELECT 'name', count_if(length(name) > 25) FROM dim_customers
    UNION ALL SELECT 'address', count_if(length(address) > 40) FROM dim_customers
    UNION ALL SELECT 'nation', count_if(length(nation) > 25) FROM dim_customers
    UNION ALL SELECT 'phone_number', count_if(length(phone_number) > 15) FROM dim_customers
    UNION ALL SELECT 'market_segment', count_if(length(market_segment) > 10) FROM dim_customers
    UNION ALL SELECT 'is_high_value', count_if(length(is_high_value) > 1) FROM dim_customers
    UNION ALL SELECT 'is_mid_value', count_if(length(is_mid_value) > 1) FROM dim_customers
    UNION ALL SELECT 'is_low_value', count_if(length(is_low_value) > 1) FROM dim_customers)
SELECT column_name, 'length' AS rule, CAST(n AS BIGINT) AS violations FROM lengths WHERE n > 0
