-- Values in use that are no key, with the least key that differs only in case or spaces.
WITH sheets AS ${sheet_rows}
SELECT u.lookup, u.lookup_key AS source_value, source_rows, min(s.lookup_key) AS near_match
FROM (FROM ${keys_in_use} ANTI JOIN sheets USING (lookup, lookup_key)) u
LEFT JOIN sheets s ON s.lookup = u.lookup
    AND translate(s.lookup_key, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', 'abcdefghijklmnopqrstuvwxyz')
      = translate(u.lookup_key, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', 'abcdefghijklmnopqrstuvwxyz')
GROUP BY ALL
