-- needs: silver
SELECT trip_id, store_and_fwd_flag, store_and_fwd_label, payment_type_id, payment_type_label FROM silver
