SELECT origin_country, observations, airborne, {{airborne_share}} AS utilization_pct
FROM {{ordered_result}} WHERE observations >= 5
