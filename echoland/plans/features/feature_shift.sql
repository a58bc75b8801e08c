WITH described AS (
    SELECT split, feature, count(amount) AS found, avg(amount) AS mean, stddev_samp(amount) AS std
    FROM ${feature_values}
    GROUP BY ALL
),
wanted AS (SELECT unnest(['val', 'test']) AS split, feature FROM ${feature_names})
SELECT
    wanted.split,
    wanted.feature,
    coalesce(own.found, 0) AS value_count,
    own.mean AS mean_value,
    train.mean AS train_mean,
    train.std AS train_std,
    (own.mean - train.mean) / nullif(train.std, 0) AS shift
FROM wanted
LEFT JOIN described AS own ON own.split = wanted.split AND own.feature = wanted.feature
LEFT JOIN described AS train ON train.split = 'train' AND train.feature = wanted.feature
