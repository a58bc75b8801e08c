FROM ${feature_values} QUALIFY count(amount) OVER (PARTITION BY point_id) = 21
