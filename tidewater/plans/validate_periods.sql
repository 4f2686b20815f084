-- validate_periods: whether each requested period is well formed and a real date
WITH v AS (
    SELECT request_id, period,
           COALESCE(regexp_full_match(period, '[0-9]{4}-[0-9]{2}(-[0-9]{2})?')
                    AND TRY_CAST(substr(period, 1, 4) AS INTEGER) BETWEEN 2010 AND 2024
                    AND TRY_CAST(substr(period, 6, 2) AS INTEGER) BETWEEN 1 AND 12
                    AND try_strptime(CASE WHEN length(period) = 7 THEN period || '-01' ELSE period END,
                                     '%Y-%m-%d') IS NOT NULL, false) AS is_valid
    FROM load_requests
)
SELECT request_id, period, is_valid,
       CASE WHEN is_valid THEN CASE WHEN length(period) = 10 THEN 'day' ELSE 'month' END END AS kind
FROM v
