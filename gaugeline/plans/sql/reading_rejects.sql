SELECT * FROM request_faults
