-- Each request once, as its earliest delivery.
SELECT * FROM registration_requests
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1
