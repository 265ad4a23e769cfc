SELECT series, period, count(*) AS bars, count(DISTINCT date_trunc('minute', ts)) AS active_minutes
FROM bronze_bars, unnest([strftime(ts, '%Y-%m'), 'all']) AS periods(period)
WHERE ts IS NOT NULL AND volume > 0
GROUP BY ALL
