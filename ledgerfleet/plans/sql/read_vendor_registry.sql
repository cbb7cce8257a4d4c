-- One row per vendor code with its smallest name and row count.
WITH {registry}
SELECT vendor_id, vendor_name AS name, registry_rows FROM registry
