SELECT coalesce(origin, 'unknown') AS origin, count(*) AS leads,
       count(*) FILTER (WHERE won_date IS NOT NULL) AS closed,
       100.0 * count(*) FILTER (WHERE won_date IS NOT NULL) / count(*) AS conversion_pct,
       avg(date_diff('day', first_contact_date, won_date)) FILTER (WHERE won_date IS NOT NULL) AS avg_days_to_close,
       sum(declared_monthly_revenue) FILTER (WHERE won_date IS NOT NULL) AS declared_revenue
FROM dim_leads GROUP BY 1
