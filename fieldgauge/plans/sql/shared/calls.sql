SELECT *, try_cast(body AS JSON) AS json FROM (SELECT DISTINCT * FROM service_calls)
