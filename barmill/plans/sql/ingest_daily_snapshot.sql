SELECT (SELECT max(run_date) FROM vendor_bars) AS run_date, * FROM {adjusted_vendor_bars}
