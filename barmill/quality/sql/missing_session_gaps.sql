SELECT symbol, min(date) AS gap_start, max(date) AS gap_end, count(*)::INT AS sessions
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) - sessions_stale AS gap
      FROM {fill_missing_sessions})
WHERE sessions_stale > 0
GROUP BY symbol, gap
