-- Weekly store conditions with missing markdowns as zero.
SELECT store, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) AS date,
       coalesce(CASE WHEN isnan(CAST(CAST(markdown1 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown1 END, 0.0) AS markdown1, coalesce(CASE WHEN isnan(CAST(CAST(markdown2 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown2 END, 0.0) AS markdown2,
       coalesce(CASE WHEN isnan(CAST(CAST(markdown3 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown3 END, 0.0) AS markdown3, coalesce(CASE WHEN isnan(CAST(CAST(markdown4 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown4 END, 0.0) AS markdown4,
       coalesce(CASE WHEN isnan(CAST(CAST(markdown5 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown5 END, 0.0) AS markdown5, temperature, cpi
FROM store_weekly_features
