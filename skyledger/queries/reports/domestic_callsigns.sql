SELECT observation_key, icao24, callsign FROM {{domestic_observations}}
