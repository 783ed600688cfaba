SELECT symbol, date, unnest(['mom_5d', 'mom_10d', 'mom_20d']) AS feature, unnest([mom_5d, mom_10d, mom_20d]) AS value
FROM {daily_features}
