-- The verdict on every standardised or suggested number.
-- uses: nino_stages
SELECT number,
       CASE WHEN NOT regexp_full_match(number, '[A-Z]{2} [0-9]{6}[A-Z]')
                THEN 'Invalid format - must be 2 letters, 6 numbers, 1 letter'
            WHEN contains('DFIQUV', number[1]) THEN 'Invalid prefix - first letter cannot be D, F, I, Q, U, or V'
            WHEN contains('DFIOQUV', number[2]) THEN 'Invalid prefix - second letter cannot be D, F, I, O, Q, U, or V'
            WHEN number[1:2] IN ('BG', 'GB', 'KN', 'NK', 'NT', 'TN', 'ZZ')
                THEN 'Invalid prefix combination - BG, GB, KN, NK, NT, TN, ZZ not allowed'
            WHEN number[1:2] IN ('NC', 'PZ', 'PY') OR number LIKE 'PP 999999_'
                THEN 'Administrative number - not a valid NINO for benefits'
            WHEN number[10] > 'D' THEN 'Invalid suffix - must be A, B, C, or D'
            ELSE 'Valid UK NINO' END AS message,
       upper(split_part(message, ' ', 1)) AS status
FROM (SELECT standard_nino AS number FROM nino_stages UNION SELECT suggested_nino FROM nino_stages)
WHERE number <> ''
