SELECT row_id
FROM ${converted_values}
GROUP BY row_id
HAVING bool_and(amount IS NOT NULL AND NOT isnan(amount))
