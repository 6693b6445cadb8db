-- uses: real_dates
SELECT text AS effective_to FROM real_dates WHERE day > DATE '2025-01-15'
