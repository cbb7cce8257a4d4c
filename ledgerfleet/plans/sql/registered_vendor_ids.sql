-- Registered vendor codes.
SELECT DISTINCT vendor_id FROM vendor_registry
