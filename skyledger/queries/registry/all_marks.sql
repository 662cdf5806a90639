-- Every mark with its address, by counting through them in alphabetical order.
WITH letters AS (SELECT chr(range::INTEGER) AS letter FROM range(65, 91))
SELECT p.letter || a.letter || b.letter || c.letter AS bare_mark,
    printf('%06x', 12582912 + row_number() OVER (ORDER BY bare_mark)) AS address
FROM letters p, letters a, letters b, letters c WHERE p.letter IN ('F', 'G')
