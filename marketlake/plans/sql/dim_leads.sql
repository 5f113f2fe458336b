SELECT * FROM dim_leads
