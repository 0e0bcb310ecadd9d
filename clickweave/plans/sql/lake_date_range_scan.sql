WITH {lake}
SELECT * FROM lake WHERE event_date BETWEEN '2024-02-20' AND '2024-02-26'
