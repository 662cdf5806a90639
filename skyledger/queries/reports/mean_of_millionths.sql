-- The mean of the column "millionths" in whole units, rounded half away from zero to one decimal.
(sign(sum(millionths)) * (
    (abs(sum(millionths)) + 50000 * count(millionths)) // nullif(100000 * count(millionths), 0)
) / 10)::DECIMAL(10, 1)
