SELECT band_order, band, count(altitude) AS observations
FROM {{band_edges}} LEFT JOIN {{airborne_altitudes}} ON altitude > low AND altitude <= high
GROUP BY band_order, band ORDER BY band_order
