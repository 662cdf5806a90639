SELECT * EXCLUDE (sensors, squawk, spi) FROM {{unnest_states}}
