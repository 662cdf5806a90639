SELECT * FROM staged_states WHERE latitude BETWEEN 45 AND 62 AND longitude BETWEEN -80 AND -57
