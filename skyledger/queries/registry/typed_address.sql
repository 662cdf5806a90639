-- The hex digits of the column "icao24" without their decoration; empty if it is not a hex number.
ltrim(replace(regexp_extract(
    lower(regexp_replace(icao24, {{outer_space}}, '', 'g')), '^\+?(?:0x)?([0-9a-f]+(?:_[0-9a-f]+)*)$', 1
), '_', ''), '0')
