-- Position named by each catalogue description, first matching side phrase wins.
SELECT PartNumber, Position,
       CASE WHEN Description IS NULL THEN NULL
            WHEN contains(lower(Description), 'front passenger side') THEN 'Front passenger side'
            WHEN contains(lower(Description), 'rear passenger side') THEN 'Rear passenger side'
            WHEN contains(lower(Description), 'rear driver side') THEN 'Rear driver side'
            WHEN contains(lower(Description), 'front driver side') THEN 'Front driver side'
            WHEN contains(lower(Description), 'driver or passenger side') THEN 'Driver or passenger side'
            WHEN contains(lower(Description), 'driver side or passenger side') THEN 'Driver or passenger side'
            WHEN contains(lower(Description), 'driver and passenger side') THEN 'Driver and passenger side'
            WHEN contains(lower(Description), 'passenger side') THEN 'Passenger side'
            WHEN contains(lower(Description), 'driver side') THEN 'Driver side'
            ELSE Position END AS inferred_position
FROM catalogue
