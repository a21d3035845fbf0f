-- The characters that trimming removes: every code point with the Unicode White_Space property.
SELECT string_agg(chr(code::INT), '') AS characters
FROM range(1, 12289) AS points(code)
WHERE regexp_matches(chr(code::INT), '[\t-\r\x{85}\pZ]')
