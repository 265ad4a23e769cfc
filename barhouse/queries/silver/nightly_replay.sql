-- uses: day_summary_versions, bronze_days
SELECT series, trade_date, seen.daily_high, seen.daily_low, seen.avg_price, seen.total_volume,
       known_from AS run_date, seen.bars AS bars_seen, bronze_days.bars - seen.bars AS bars_missed
FROM day_summary_versions AS seen JOIN bronze_days USING (series, trade_date)
WHERE version = 1 AND trade_date > DATE '1900-01-01'
  AND NOT EXISTS (
      SELECT 1
      FROM day_summary_versions AS newer
      WHERE newer.series = seen.series AND newer.trade_date > seen.trade_date AND newer.known_from < seen.known_from
  )
