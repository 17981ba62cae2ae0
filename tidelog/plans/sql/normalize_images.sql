SELECT id,
  CASE WHEN before_data IN ('', 'null') THEN NULL ELSE before_data END AS before_data,
  CASE WHEN after_data IN ('', 'null') THEN NULL ELSE after_data END AS after_data
FROM cdc_log
