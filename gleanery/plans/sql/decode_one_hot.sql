SELECT row_id,
    CASE greatest(0, payment_method_credit_card, payment_method_paypal)
        WHEN 0 THEN 'Bank Transfer' WHEN payment_method_credit_card THEN 'credit_card' ELSE 'paypal'
    END AS payment_method,
    CASE greatest(0, region_north, region_south, region_west)
        WHEN 0 THEN 'East' WHEN region_north THEN 'north' WHEN region_south THEN 'south' ELSE 'west'
    END AS region
FROM subscribers
