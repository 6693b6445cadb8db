SELECT contact_type, count(*) AS total_contacts, count(*) FILTER (primary_flag = 'Y') AS primary_contacts,
       (20000 * primary_contacts // total_contacts + 1) // 2 / 100 AS primary_percentage
FROM communications
GROUP BY contact_type
