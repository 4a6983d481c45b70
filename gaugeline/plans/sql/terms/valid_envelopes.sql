-- The requests without a fault.
SELECT batch_id, bridge_id, received_at FROM envelopes ANTI JOIN request_faults USING (batch_id)
