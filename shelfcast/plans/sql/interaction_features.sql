-- Raw sales rows with the products of units and price, promotion and units, and their combination.
SELECT store_id, product_id, date, units_sold, unit_price, on_promo,
       units_sold * CASE WHEN isnan(CAST(CAST(unit_price AS VARCHAR) AS DOUBLE)) THEN NULL ELSE unit_price END AS units_sold_x_unit_price,
       CAST(on_promo AS BIGINT) * units_sold AS on_promo_x_units_sold,
       units_sold * CASE WHEN isnan(CAST(CAST(unit_price AS VARCHAR) AS DOUBLE)) THEN NULL ELSE unit_price END * CAST(on_promo AS BIGINT) AS units_sold_x_unit_price_x_on_promo
FROM store_product_daily
