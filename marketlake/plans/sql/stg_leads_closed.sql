SELECT * FROM stg_leads_closed
