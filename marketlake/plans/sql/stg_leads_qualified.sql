SELECT * FROM stg_leads_qualified
