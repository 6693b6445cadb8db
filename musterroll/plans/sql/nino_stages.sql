-- Each stored number in compact and standard form, with the suggestion and hints for a typo.
WITH compacted AS (
    SELECT *, upper(replace(national_identifier, ' ', '')) AS nino, nino[3:8] AS middle,
           regexp_full_match(nino, '[A-Z]{2}[0-9OSI]{6}[A-Z]') AND regexp_matches(middle, '[OSI]') AS has_typo
    FROM per_all_people_f
)
SELECT *,
       CASE WHEN regexp_full_match(nino, '[A-Z]{2}[0-9]{6}[A-Z]') THEN nino[1:2] || ' ' || nino[3:] ELSE nino END
           AS standard_nino,
       CASE WHEN has_typo THEN nino[1:2] || ' ' || translate(middle, 'OSI', '051') || nino[9] END AS suggested_nino,
       CASE WHEN has_typo THEN concat_ws(' ',
           CASE WHEN contains(middle, 'O') THEN '(Possible typo: letter O instead of zero)' END,
           CASE WHEN contains(middle, 'S') THEN '(Possible typo: letter S instead of 5)' END,
           CASE WHEN contains(middle, 'I') THEN '(Possible typo: letter I instead of 1)' END) END AS hints
FROM compacted
