-- uses: cleaned_lines
SELECT series, ts::DATE AS trade_date, count(*) AS bars,
       count(volume) FILTER (NOT volume_reported) AS filled_bars,
       coalesce(sum(volume) FILTER (volume_reported), 0) AS reported_volume,
       coalesce(sum(volume) FILTER (NOT volume_reported), 0) AS copied_volume,
       100 * copied_volume::DOUBLE / nullif(reported_volume, 0) AS inflation_pct
FROM cleaned_lines
GROUP BY series, trade_date
