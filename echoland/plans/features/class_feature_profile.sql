SELECT
    classification,
    feature,
    count(amount) AS value_count,
    avg(amount) AS mean_value,
    stddev_samp(amount) AS std_value,
    min(amount) AS min_value,
    max(amount) AS max_value
FROM ${feature_values}
GROUP BY ALL
