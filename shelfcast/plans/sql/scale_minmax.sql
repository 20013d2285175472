-- Temperature, fuel price and CPI of the weekly store conditions rescaled to [0, 1].
WITH r AS (SELECT store, date, CASE WHEN isnan(CAST(CAST(temperature AS VARCHAR) AS DOUBLE)) THEN NULL ELSE temperature END AS t, CASE WHEN isnan(CAST(CAST(fuel_price AS VARCHAR) AS DOUBLE)) THEN NULL ELSE fuel_price END AS f, CASE WHEN isnan(CAST(CAST(cpi AS VARCHAR) AS DOUBLE)) THEN NULL ELSE cpi END AS c FROM store_weekly_features),
s AS (SELECT min(t) AS t0, max(t) AS t1, min(f) AS f0, max(f) AS f1, min(c) AS c0, max(c) AS c1 FROM r)
SELECT store, date,
       CASE WHEN t1 = t0 THEN t - t0 ELSE (t - t0) / (t1 - t0) END AS temperature,
       CASE WHEN f1 = f0 THEN f - f0 ELSE (f - f0) / (f1 - f0) END AS fuel_price,
       CASE WHEN c1 = c0 THEN c - c0 ELSE (c - c0) / (c1 - c0) END AS cpi
FROM r, s
