SELECT * EXCLUDE (element), batch_id IN (SELECT batch_id FROM valid_envelopes) AS batch_valid
FROM typed_elements ANTI JOIN request_faults USING (batch_id, pos)
