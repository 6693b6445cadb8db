SELECT worker_unique_id, contact_type, count(*) AS total_contacts,
       count(*) FILTER (primary_flag = 'Y') AS primary_contacts
FROM communications
GROUP BY ALL
HAVING primary_contacts > 1
