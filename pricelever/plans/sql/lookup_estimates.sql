SELECT request_id, estimates.* FROM whatif_requests JOIN ($estimate_elasticities) AS estimates USING (product)
