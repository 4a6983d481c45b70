SELECT * EXCLUDE (element) FROM typed_elements ANTI JOIN request_faults USING (batch_id, pos)
