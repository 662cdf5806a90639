SELECT prefix, observations, aircraft FROM {{airline_names}} WHERE observations >= 2
