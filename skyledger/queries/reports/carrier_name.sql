CASE prefix
    WHEN 'ACA' THEN 'Air Canada' WHEN 'WJA' THEN 'WestJet' WHEN 'JZA' THEN 'Jazz' WHEN 'TSC' THEN 'Air Transat'
    WHEN 'POE' THEN 'Porter' WHEN 'ROU' THEN 'Air Canada Rouge' WHEN 'PVL' THEN 'Pivot' ELSE prefix
END
