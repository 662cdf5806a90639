SELECT * FROM (VALUES
    (1, '0-1k', 0, 1000), (2, '1-3k', 1000, 3000), (3, '3-6k', 3000, 6000),
    (4, '6-9k', 6000, 9000), (5, '9-12k', 9000, 12000), (6, '12k+', 12000, 20000)
) AS bands(band_order, band, low, high)
