-- The percentage of observations that are airborne, rounded half up.
((2000 * airborne + observations) // nullif(2 * observations, 0) / 10)::DECIMAL(5, 1)
