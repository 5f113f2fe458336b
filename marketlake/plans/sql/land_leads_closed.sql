SELECT * FROM land_leads_closed WHERE updated_at_timestamp < TIMESTAMP '2025-08-27 00:00:00'
