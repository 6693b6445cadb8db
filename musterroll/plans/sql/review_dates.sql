-- Today and the same day of each of the five months before.
SELECT (DATE '2025-01-15' - to_months(back::INTEGER))::DATE AS today FROM range(6) AS months (back)
