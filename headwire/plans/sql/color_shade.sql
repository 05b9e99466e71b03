-- An expression: color with each channel lowered by 40.
CASE WHEN regexp_full_match(color, '#?[0-9a-fA-F]{6}') THEN printf(
       '#%02x%02x%02x',
       greatest(('0x' || color[-6:-5])::INT - 40, 0),
       greatest(('0x' || color[-4:-3])::INT - 40, 0),
       greatest(('0x' || color[-2:])::INT - 40, 0))
END
