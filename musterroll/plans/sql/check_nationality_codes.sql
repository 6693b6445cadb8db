SELECT nationality, count(*) AS record_count
FROM workers
WHERE NOT list_contains(string_split('US UK CA AU FR DE IT ES PT NL BE CH AT SE NO DK FI IE NZ', ' '), nationality)
GROUP BY ALL
